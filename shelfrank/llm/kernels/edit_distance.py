"""Approximate substring search with the bit-parallel algorithm of Myers (1999)."""

from collections.abc import Hashable, Iterator, Sequence


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the closest substring, or None if it exceeds ``max_distance``.

    Ties are broken by earliest end, then shortest length. ``pattern`` and ``text`` must be non-empty.
    """
    distance, end = min(
        (distance, end)
        for end, distance in enumerate(_iter_edit_distances(pattern, text), 1)
    )
    if distance > max_distance:
        return None
    reverse_distances = _iter_edit_distances(pattern[::-1], text[:end][::-1])
    length = next(
        length
        for length, reverse_distance in enumerate(reverse_distances, 1)
        if reverse_distance == distance
    )
    return distance, end - length, end


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Iterator[int]:
    """Yield the minimum edit distance between the pattern and a substring ending at each text position.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    distance = len(pattern)
    all_rows_mask = (1 << distance) - 1
    last_row_mask = 1 << (distance - 1)
    vertical_pos, vertical_neg = all_rows_mask, 0
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        yield distance
