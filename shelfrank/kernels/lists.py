"""Merge the packed lists that Spark has grouped by owner.

Input rows are sorted by ``owner`` and ``slice`` and hold ``size`` entries each, in ``items`` and
parallel arrays. Output rows use the same packed layout.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Owners are merged in blocks of about this many entries so that the working set fits in the CPU cache.
BLOCK_ENTRIES = 131_072


class MergedBlock(NamedTuple):
    """The entries of a block, grouped by owner and item."""

    block: pa.RecordBatch
    order: np.ndarray
    starts: np.ndarray
    entry: np.ndarray
    row: np.ndarray
    owner: np.ndarray

    def per_entry(self, name: str) -> np.ndarray:
        """Return one value per entry by flattening an array column or repeating a scalar column."""
        column = self.block[name]
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy()
        return np.repeat(
            column.to_numpy(zero_copy_only=False), self.block["size"].to_numpy()
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry values within each group."""
        return np.add.reduceat(values[self.order], self.starts)


def weighted_sums(
    batches: Batches, k: int | None, max_size: int, scale: float
) -> Batches:
    """Sum ``weight * value`` by owner and item, excluding items in the owner's ``veto`` rows.

    If ``k`` is given, keep each owner's top ``k`` sums in descending order, compared after multiplying by
    ``scale`` and rounding. Otherwise return all sums, in rows of at most ``max_size`` entries.
    """
    for merged in _merge_blocks(batches):
        weights = merged.per_entry("weight")
        values = merged.per_entry("values")
        totals = merged.total(weights * values)
        is_integer = totals.dtype.kind == "i"
        if (
            is_integer
            and float(weights.max()) * np.abs(values).max() * len(values) >= 2.0**63
        ):
            if np.abs(merged.total(weights * values.astype(float))).max() >= 2.0**63:
                raise OverflowError("a weighted sum does not fit in 64 bits")
        selected = np.arange(len(totals))
        if pc.any(merged.block["veto"]).as_py():
            selected = selected[merged.total(merged.per_entry("veto")) == 0]
        if k is not None:
            selected = _top_k_groups(
                merged, selected, totals if is_integer else np.rint(totals * scale), k
            )
        yield _pack_batch(merged, selected, k or max_size, values=totals)


def top_k_similarities(batches: Batches, k: int, scale: float) -> Batches:
    """Find each rater's ``k`` nearest neighbors from the rater lists of the books they rated.

    Two raters share one book per ``counted`` list in which they co-occur, plus one per bit set in both masks.
    """
    for merged in _merge_blocks(batches):
        owner_masks, owner_row_counts = (
            merged.block[name].to_numpy()[merged.row] for name in ("mask", "n_rows")
        )
        masks, row_counts = (
            merged.per_entry(name)[merged.entry] for name in ("masks", "row_counts")
        )
        n_shared = merged.total(merged.per_entry("counted")) + np.bitwise_count(
            owner_masks & masks
        )
        similarity = n_shared / np.sqrt(owner_row_counts.astype(float) * row_counts)

        # Take k + 1 to allow for the self-match, since raters appear in their own lists.
        selected = _top_k_groups(
            merged, np.arange(len(n_shared)), np.rint(similarity * scale), k + 1
        )
        is_other_rater = pc.not_equal(
            _take_items(merged, selected),
            merged.block["owner"].take(merged.row[selected]),
        )
        selected = selected[is_other_rater.to_numpy(zero_copy_only=False)]
        selected = selected[_positions_in_runs(merged.owner[selected]) < k]
        yield _pack_batch(
            merged,
            selected,
            k,
            values=similarity,
            shared=n_shared,
            row_counts=row_counts,
        )


def on_shared_lists(batches: Batches, kernel: Callable[[Batches], Batches]) -> Batches:
    """Run a kernel on unsorted rows that store each list once, along with all of its ``readers`` in this task."""
    return kernel(_explode_readers(batches))


def _explode_readers(batches: Batches) -> Batches:
    if not (lists := list(filter(len, batches))):
        return
    lists = pa.concat_batches(lists)
    readers = lists["readers"].flatten()
    parents = pc.list_parent_indices(lists["readers"]).to_numpy()
    order = pc.sort_indices(readers.field("owner")).to_numpy()
    lists = lists.drop_columns(["readers"])
    block_numbers = np.cumsum(lists["size"].to_numpy()[parents[order]]) // BLOCK_ENTRIES
    for indices in np.split(order, _run_starts(block_numbers)[1:]):
        reader_rows = pa.RecordBatch.from_struct_array(readers.take(indices))
        list_rows = lists.take(parents[indices])
        yield pa.record_batch(
            reader_rows.columns + list_rows.columns,
            reader_rows.schema.names + list_rows.schema.names,
        )


def _merge_blocks(batches: Batches) -> Iterator[MergedBlock]:
    for batch in _rebatch_by_owner(batches):
        sizes = batch["size"].to_numpy()
        owner_starts = _owner_start_indices(batch)
        owners = np.repeat(
            np.arange(len(owner_starts)), np.diff(owner_starts, append=len(batch))
        )
        block_numbers = (np.cumsum(sizes) - sizes)[owner_starts] // BLOCK_ENTRIES
        boundaries = [*owner_starts[_run_starts(block_numbers)], len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            block = batch.slice(start, end - start)
            row_indices = np.repeat(np.arange(len(block)), sizes[start:end])
            items = block["items"].flatten()
            codes = (
                items
                if pa.types.is_int32(items.type)
                else items.dictionary_encode().indices
            )
            keys = owners[start:end][row_indices] << 32 | codes.to_numpy().view(
                np.uint32
            )
            order = np.argsort(keys)
            starts = _run_starts(keys[order])
            first_entries = order[starts]
            yield MergedBlock(
                block,
                order,
                starts,
                first_entries,
                row_indices[first_entries],
                keys[first_entries] >> 32,
            )


def _rebatch_by_owner(batches: Batches) -> Batches:
    """Buffer the tail of each batch so that rows with the same ``(owner, slice)`` key stay in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = _owner_start_indices(batch)[-1]
        if last_start or (
            buffered and _first_owner_key(buffered[0]) != _first_owner_key(batch)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _first_owner_key(batch: pa.RecordBatch) -> tuple[pa.Scalar, pa.Scalar]:
    return batch["owner"][0], batch["slice"][0]


def _owner_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    key_changed = reduce(
        pc.or_,
        (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("owner", "slice")
        ),
    )
    return np.flatnonzero(np.append(True, key_changed.to_numpy(zero_copy_only=False)))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    starts = _run_starts(sorted_values)
    return np.arange(len(sorted_values)) - np.repeat(
        starts, np.diff(starts, append=len(sorted_values))
    )


def _take_items(merged: MergedBlock, selected: np.ndarray) -> pa.Array:
    return merged.block["items"].flatten().take(merged.entry[selected])


def _top_k_groups(
    merged: MergedBlock, selected: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each owner's top ``k`` groups by descending score. Ties go to the bytewise smaller item."""
    values = scores[selected]
    starts = _run_starts(merged.owner[selected])
    ends = np.append(starts[1:], len(selected))
    is_candidate = np.ones(len(selected), dtype=bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start > 2 * k:
            is_candidate[start:end] = (
                values[start:end] >= np.partition(values[start:end], -k)[-k]
            )
    selected = selected[is_candidate]
    sort_keys = pa.record_batch(
        {
            "owner": merged.owner[selected],
            "loss": -scores[selected],
            "item": _take_items(merged, selected),
        }
    )
    selected = selected[
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        ).to_numpy()
    ]
    return selected[_positions_in_runs(merged.owner[selected]) < k]


def _pack_batch(
    merged: MergedBlock, selected: np.ndarray, max_size: int, **columns: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(_positions_in_runs(merged.owner[selected]) % max_size == 0)
    offsets = np.append(starts, len(selected)).astype(np.int32)
    arrays = {"items": _take_items(merged, selected)} | {
        name: values[selected] for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "owner": merged.block["owner"].take(merged.row[selected[starts]]),
            "size": np.diff(offsets),
        }
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in arrays.items()
        }
    )
