"""A single ALS half-step: solve for user or book factors while holding the other side fixed."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.vectors import solve_normal_equations
from shelfrank.operators.merge import matching_rows
from shelfrank.operators.ratings import filter_complete_ratings
from shelfrank.operators.sifting import apply_bloom_filter, split_by_bloom_filter
from shelfrank.operators.skew import repartition_skew_aware, spread_join
from shelfrank.recommenders.als.model import Settings, TasteModel
from shelfrank.schemas import PAIR
from shelfrank.sources.scratch import materialize


def solve_factors(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: Settings
) -> DataFrame:
    """Compute ``n_ratings`` and the ``factors`` that minimise the regularised error for each value of ``key``.

    The normal equations are sums over rows, so partial aggregation reduces each ID to one small
    linear system regardless of its row count.
    """
    (join_key,) = set(PAIR) - {key}
    dims = range(settings.rank)
    gram = ", ".join(f"sum(x{i} * x{j})" for i in dims for j in dims[i:])
    moments = ", ".join(f"sum(x{i} * rating)" for i in dims)

    joined = spread_join(ratings, fixed_factors.select(join_key, "factors"), join_key)
    repartitioned = repartition_skew_aware(
        joined.select(*PAIR, "rating", "factors"), [key], skew_of=ratings
    )
    normal_equations = (
        repartitioned.selectExpr(
            key, "rating", *(f"double(factors[{i}]) AS x{i}" for i in dims)
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("n_ratings"),
            F.expr(f"array({gram}) AS gram"),
            F.expr(f"array({moments}) AS moments"),
        )
    )
    solve = partial(solve_normal_equations, rank=settings.rank, reg=settings.reg)
    return normal_equations.mapInArrow(
        solve, f"{key} string, n_ratings bigint, factors array<float>"
    )


def fold_in(
    model: TasteModel, ratings: DataFrame, target_users: DataFrame
) -> tuple[TasteModel, DataFrame]:
    """Refit the distinct ``target_users``, including new users, on all their ratings of books in the model.

    Book factors stay fixed. Returns the updated model and the refitted users' factor rows.
    """
    centered = filter_complete_ratings(ratings).select(
        *PAIR, (F.col("rating") - model.offset).alias("rating")
    )
    user_ratings = materialize(
        matching_rows(
            apply_bloom_filter(centered, target_users, ["user_id"]),
            target_users,
            ["user_id"],
        )
    )
    refitted = materialize(
        solve_factors(user_ratings, "user_id", model.books, model.settings)
    )
    possible_matches, non_matches = split_by_bloom_filter(
        model.users, refitted, ["user_id"]
    )
    users = (
        possible_matches.join(refitted, "user_id", "left_anti")
        .unionByName(non_matches)
        .unionByName(refitted)
    )
    return replace(model, users=users), refitted
