"""Low-cost approximate statistics for the rating matrix, computed from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ratings import (
    filter_complete_ratings,
    filter_nonzero_ratings,
    count_ratings,
)
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import PAIR

PERCENTILES = (25, 50, 75, 90, 99)

# Base-2 logarithms of HyperLogLog sizes, for standard errors of about 0.8% and 1.6%.
PROFILE_PRECISION = 14
REACH_PRECISION = 12


def _distinct_sketch(columns: Sequence[str], precision: int) -> Column:
    # Hash first so the sketch can count composite keys, as well as empty strings, which it would otherwise skip.
    return F.hll_sketch_agg(F.xxhash64(*columns), precision)


def _merged_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct raters, books and pairs for all, zero and non-zero ratings.

    Requires a single scan and shuffles only sketches.
    """
    metrics = {"n_raters": ["user_id"], "n_books": ["book_id"], "n_pairs": PAIR}
    sketches = [
        _distinct_sketch(columns, PROFILE_PRECISION).alias(name)
        for name, columns in metrics.items()
    ]
    grouped = filter_complete_ratings(ratings).groupBy(
        (F.col("rating") == 0).alias("is_zero")
    )

    def build_summary(subset: str, condition: Column) -> Column:
        return F.struct(
            F.lit(subset).alias("subset"),
            F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0)).alias(
                "n_rows"
            ),
            *(
                _merged_estimate(F.when(condition, F.col(name))).alias(name)
                for name in metrics
            ),
        )

    subsets = {
        "all": F.lit(True),
        "zero": F.col("is_zero"),
        "nonzero": ~F.col("is_zero"),
    }
    summaries = F.array(*(build_summary(*subset) for subset in subsets.items()))
    group_sketches = grouped.agg(F.count("*").alias("n_rows"), *sketches)
    return group_sketches.agg(summaries.alias("summaries")).select(
        F.inline("summaries")
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the rating counts per book and per rater, with a relative rank error of at most 0.01%."""
    per_book, per_user = (
        count_ratings(ratings, f"{entity}_id").select(
            F.lit(entity).alias("side"), "n_ratings"
        )
        for entity in ("book", "user")
    )
    summary = (
        per_book.union(per_user)
        .groupBy("side")
        .agg(
            F.count("*").alias("n_ids"),
            F.max("n_ratings").alias("max_ratings"),
            F.percentile_approx(
                "n_ratings", [percentile / 100 for percentile in percentiles]
            ).alias("n_ratings"),
        )
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(percentiles)), "n_ratings")).alias(
        "percentile", "n_ratings"
    )
    exploded = summary.select("side", "n_ids", "max_ratings", quantiles)
    return exploded.select("side", "percentile", "n_ids", "max_ratings", "n_ratings")


def estimate_co_reader_reach(history: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each user, count the books browsed and the ratings of those books, and estimate their distinct raters.

    Each book's raters are aggregated into one small sketch, which avoids joining users to individual raters.
    """
    rater_sketches = (
        filter_nonzero_ratings(ratings)
        .groupBy("book_id")
        .agg(
            F.count("*").alias("n_ratings"),
            _distinct_sketch(["user_id"], REACH_PRECISION).alias("raters"),
        )
    )
    visits = history.filter(F.col("user_id").isNotNull())
    visit_counts = visits.groupBy(PAIR).agg(F.count("*").alias("n_rows"))
    return (
        spread_join(visit_counts, rater_sketches, "book_id", "left", skew_of=visits)
        .groupBy("user_id")
        .agg(
            F.count("book_id").alias("n_books"),
            F.coalesce(F.sum(F.col("n_rows") * F.col("n_ratings")), F.lit(0)).alias(
                "total_weight"
            ),
            _merged_estimate("raters").alias("n_peers"),
        )
    )
