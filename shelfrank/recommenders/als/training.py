"""Block-partitioned alternating least squares (ALS) with skew handling.

Ratings are partitioned twice, into user blocks and book blocks. In each half-step, a block receives the factors
its ratings reference, solves for its own IDs, and sends the resulting factors to the other side's blocks.
The replicated factors are many times larger than the ratings, so on large tables they are kept for one half-step
only: each half-step checkpoints its factors once, with their destination blocks, and releases earlier intermediate
data. Only the models remain after a fit. When blocks outnumber cores they are processed in waves, and each wave's
replicated factors are released before the next wave starts.

Spark ML's ALS processes all ratings for an ID in one task, which a hot key such as a book with a third of all
ratings would overload. Here a hot key's ratings are distributed across all blocks. Its normal equations are sums,
so the partial sums are merged and solved once: the factors do not depend on how the ratings are partitioned.
"""

import math
from collections.abc import Collection
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.kernels.factors import (
    MESSAGE,
    RESULT_BLOCK,
    deliver,
    solve_partial_systems,
    fit_block,
    unpack_vectors,
)
from shelfrank.operators.ratings import (
    filter_complete_ratings,
    build_id_dictionary,
    count_ratings,
    sole_rater,
)
from shelfrank.operators.skew import spread_join
from shelfrank.recommenders.als.model import (
    BOOK_VECTORS_SCHEMA,
    USER_VECTORS_SCHEMA,
    Settings,
    TasteModel,
)
from shelfrank.schemas import PAIR
from shelfrank.session import run_concurrently, create_local_df
from shelfrank.sources.scratch import (
    RollingCheckpoint,
    materialize,
    measured,
    scratch_scope,
)

MIN_PAIRS_PER_BLOCK = 10_000
MAX_PAIRS_PER_BLOCK = 2_000_000
# IDs with more rows than this are hot keys and are split across all blocks.
MAX_ROWS_IN_ONE_BLOCK = 200_000
MIN_BLOCKS_PER_WAVE = 8
# Every wave scans all factors, so capping the number of waves keeps the total work linear.
MAX_WAVES = 4

_MESSAGE = from_arrow_schema(MESSAGE)


@dataclass(frozen=True)
class _RatingBlocks:
    """Ratings partitioned by user or book, one row of arrays per block. Each wave checkpoints its latest messages."""

    blocks: DataFrame
    waves: dict[range, RollingCheckpoint]
    has_split_ids: bool

    def fit(
        self, messages: DataFrame | None, settings: Settings, *, write: bool
    ) -> DataFrame:
        """Solve for this side's factors given the other side's ``messages``, and return them as messages.

        The result is valid until the next fit. With ``write`` it is checkpointed eagerly and no longer
        depends on the input messages.
        """
        rank = settings.rank
        solve_block = partial(
            fit_block, rank=rank, reg=settings.reg, seed=settings.seed
        )

        def group_by_block(df: DataFrame, wave: range):
            return (
                df.toDF(*df.columns)
                .repartitionById(len(wave), "block")
                .groupBy("block")
            )

        def solve_hot_key(partial_systems: pa.Table) -> pa.Table:
            return solve_partial_systems(partial_systems, rank)

        def fit_wave(wave: range) -> DataFrame:
            blocks = group_by_block(
                self.blocks.where(F.col("block").between(wave[0], wave[-1])), wave
            )
            if messages is None:
                return blocks.applyInArrow(
                    lambda ratings: solve_block(ratings, None), _MESSAGE
                )
            incoming = group_by_block(
                messages.mapInArrow(partial(deliver, rank=rank, wave=wave), _MESSAGE),
                wave,
            )
            return blocks.cogroup(incoming).applyInArrow(
                lambda ratings, received: solve_block(ratings, received), _MESSAGE
            )

        write = write or self.has_split_ids or len(self.waves) > 1
        results = [
            checkpoint.advance(fit_wave(wave)) if write else fit_wave(wave)
            for wave, checkpoint in self.waves.items()
        ]
        outgoing = reduce(DataFrame.union, results)
        if not self.has_split_ids:
            return outgoing
        hot_key_messages = (
            outgoing.where(F.col("block").isNull())
            .groupBy("ids")
            .applyInArrow(solve_hot_key, _MESSAGE)
        )
        return outgoing.where(F.col("block").isNotNull()).union(hot_key_messages)

    def clear(self) -> None:
        """Delete the checkpointed messages from the last fit."""
        for checkpoint in self.waves.values():
            checkpoint.clear()


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed ratings, reusable across fits. Zero ratings and duplicate pairs count as ordinary rows."""

    ratings: DataFrame
    pairs: DataFrame
    users: DataFrame
    books: DataFrame
    n_rows: int
    mean: float | None
    n_pairs: int
    most_rows: dict[str, int]

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        """Drop incomplete ratings, index the users and books, and aggregate by user-book pair."""
        valid_ratings = filter_complete_ratings(ratings).select(
            *PAIR, F.col("rating").cast("double")
        )
        book_counts = valid_ratings.groupBy("book_id").agg(
            F.count("*").alias("n_ratings"), sole_rater()
        )
        users, books = run_concurrently(
            valid_ratings.sparkSession,
            lambda: build_id_dictionary(
                count_ratings(valid_ratings, "user_id"), "user_id"
            ),
            lambda: build_id_dictionary(book_counts, "book_id"),
        )
        indexed = valid_ratings
        for side, dictionary in (("book", books), ("user", users)):
            index_lookup = dictionary.select(f"{side}_id", "idx", "n_ratings").toDF(
                f"{side}_id", side, f"{side}_rows"
            )
            indexed = spread_join(
                indexed, index_lookup, f"{side}_id", skew_of=valid_ratings
            )
        # The last join already partitioned the rows by user_id, so grouping by it avoids another shuffle.
        by_pair = indexed.groupBy("user_id", "user", "user_rows", "book", "book_rows")
        pairs = by_pair.agg(
            F.count("*").alias("n_rows"), F.sum("rating").alias("total")
        )
        pairs, (n_rows, rating_sum, n_pairs, max_user_rows, max_book_rows) = measured(
            pairs.drop(*PAIR),
            F.sum("n_rows"),
            F.sum("total"),
            F.count("*"),
            F.max("user_rows"),
            F.max("book_rows"),
        )
        mean = rating_sum / n_rows if n_rows else None
        return cls(
            valid_ratings,
            pairs,
            users,
            books,
            n_rows or 0,
            mean,
            n_pairs,
            {"user": max_user_rows, "book": max_book_rows},
        )

    def fit(self, settings: Settings = Settings()) -> TasteModel:
        """Train a model. Its user factors are the exact optimum given its book factors."""
        return self.snapshots(settings, [settings.iterations])[0]

    def snapshots(
        self, settings: Settings, iterations: Collection[int]
    ) -> list[TasteModel]:
        """Train once and return a model snapshot at each of the given iteration counts, in ascending order."""
        spark = self.pairs.sparkSession
        if not self.n_rows:
            empty_factors = create_local_df(
                spark, [], USER_VECTORS_SCHEMA
            ), create_local_df(spark, [], BOOK_VECTORS_SCHEMA)
            return [
                TasteModel(*empty_factors, replace(settings, iterations=n))
                for n in sorted(iterations)
            ]

        offset = self.mean if settings.centered else 0.0
        book_checkpoint = RollingCheckpoint()
        user_checkpoint = RollingCheckpoint()
        book_blocks, user_blocks = run_concurrently(
            spark,
            partial(self._layout, "book", "user", offset, book_checkpoint),
            partial(self._layout, "user", "book", offset, user_checkpoint),
        )
        models, user_messages = [], None
        for iteration in range(1, max(iterations) + 1):
            should_checkpoint = (
                self.n_pairs > MAX_PAIRS_PER_BLOCK or iteration in iterations
            )
            book_messages = book_blocks.fit(
                user_messages, settings, write=should_checkpoint
            )
            if should_checkpoint:
                user_blocks.clear()
            user_messages = user_blocks.fit(book_messages, settings, write=True)
            if iteration in iterations:
                factors = _decode_factors(
                    self.users, user_messages, settings
                ), _decode_factors(self.books, book_messages, settings)
                models.append(
                    TasteModel(
                        *map(materialize, factors),
                        replace(settings, iterations=iteration),
                        offset,
                    )
                )
            book_blocks.clear()
        for intermediate in (book_checkpoint, user_checkpoint, user_blocks):
            intermediate.clear()
        return models

    def _layout(
        self, own: str, other: str, offset: float, checkpoint: RollingCheckpoint
    ) -> _RatingBlocks:
        n_cores = self.pairs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            min(n_cores, self.n_pairs // MIN_PAIRS_PER_BLOCK),
            self.n_pairs // MAX_PAIRS_PER_BLOCK + 2,
        )
        is_hot_key = {
            side: F.col(f"{side}_rows") > MAX_ROWS_IN_ONE_BLOCK for side in (own, other)
        }
        block, next_block = (
            F.pmod(
                F.when(is_hot_key[side], F.hash("user", "book")).otherwise(
                    F.hash(side)
                ),
                F.lit(n_blocks),
            )
            for side in (own, other)
        )
        fields = {
            "own": F.col(own),
            "other": F.col(other),
            "n_rows": F.col("n_rows"),
            "total": F.col("total") - offset * F.col("n_rows"),
            "next_block": next_block,
            "split": is_hot_key[own],
        }
        entries = F.collect_list(
            F.struct(*(value.alias(name) for name, value in fields.items()))
        )
        blocks = self.pairs.groupBy(block.alias("block")).agg(entries.alias("entries"))
        block_arrays = blocks.select("block", *(f"entries.{name}" for name in fields))
        wave_size = n_cores * math.ceil(
            max(MIN_BLOCKS_PER_WAVE, n_blocks / MAX_WAVES) / n_cores
        )
        waves = {
            range(start, min(start + wave_size, n_blocks)): RollingCheckpoint()
            for start in range(0, n_blocks, wave_size)
        }
        return _RatingBlocks(
            checkpoint.advance(block_arrays),
            waves,
            self.most_rows[own] > MAX_ROWS_IN_ONE_BLOCK,
        )


def train(ratings: DataFrame, settings: Settings = Settings()) -> TasteModel:
    """Train a model on all complete ratings and delete the intermediate data from disk."""
    run_in_caller_context = copy_context().run
    with scratch_scope(ratings.sparkSession):
        return run_in_caller_context(TrainingSet.of(ratings).fit, settings)


def _decode_factors(
    dictionary: DataFrame, messages: DataFrame, settings: Settings
) -> DataFrame:
    results = messages.where(F.col("block") == RESULT_BLOCK)
    factors = results.mapInArrow(
        partial(unpack_vectors, rank=settings.rank), "idx int, factors array<float>"
    )
    return dictionary.join(factors, "idx").drop("idx")
