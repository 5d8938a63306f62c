"""Exact top-k over weighted sums of lists, without scanning long lists in full.

A bestseller's also-read list spans the catalog and contributes to a large share of all users, so scanning
it in full for each of them would be quadratic. This is a batch form of the threshold algorithm (Fagin,
Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001):

1. A long list is truncated at some depth. The value there, its cutoff (``cut``), bounds all later values.
2. That gives every item an upper bound. The items with the highest bounds get their exact sums by lookup.
3. An owner is resolved if ``k`` exact sums rank ahead of every remaining bound. Unresolved owners are retried
   at a greater depth, until eventually no list is truncated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.merge import delete_rows, matching_rows
from shelfrank.operators.packed_lists import (
    descending_sum_order,
    has_integer_values,
    list_lengths,
    materialize_packed_lists,
    sum_lists,
    unpack,
)
from shelfrank.operators.ranking import top_k_per_key
from shelfrank.operators.sifting import apply_bloom_filter
from shelfrank.operators.skew import coalesce_if_small, spread_join
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize, measured

FIRST_DEPTH = 512
# Each pass multiplies the depth by this factor, and truncates only lists longer than GROWTH * depth.
GROWTH = 8
CONTENDERS_PER_PLACE = 4

# Distinct values differ by at least 0.01. Below this weight the difference may be lost when sums are rounded
# for ranking, so list order no longer determines which of two items would win a tie.
_MIN_TELLING_WEIGHT = 1e-6

# Given distinct items, returns ``list_id``, ``item`` and ``value`` for at least those items in all truncated lists.
_LookUp = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TopSums:
    """Computes each owner's top ``k`` items as ``owner``, ``rank``, ``item`` and ``total``, breaking ties by item.

    ``vetoes`` is as in :func:`~shelfrank.operators.packed_lists.sum_lists`. With a ``quality`` below 1 an owner
    is resolved earlier, once each selected item is guaranteed to reach that fraction of any other item's sum.
    """

    k: int
    vetoes: DataFrame | None = None
    positive_only: bool = False
    quality: float = 1.0

    def of_lists(
        self, weights: DataFrame, lists: DataFrame, n_passes: int = 0
    ) -> DataFrame:
        """Return the top sums of packed ``lists`` with positive ``weights``. Both inputs are read several times."""
        depth = FIRST_DEPTH * GROWTH**n_passes
        long_ids, (n_long,) = measured(
            list_lengths(lists).filter(F.col("length") > GROWTH * depth), F.count("*")
        )
        if not n_long:
            return self._of_whole_lists(weights, lists)

        long_entries = unpack(
            matching_rows(lists, long_ids, ["list_id"]),
            "list_id",
            item="items",
            value="values",
        )
        cutoffs, excesses = _truncate_lists(long_entries.drop("rank"), depth)
        pruned_lists = delete_rows(lists, long_ids, ["list_id"]).unionByName(excesses)
        resolved, unresolved = self._settle(
            weights, pruned_lists, cutoffs, lambda _: long_entries, n_passes
        )
        return (
            resolved
            if unresolved is None
            else resolved.unionByName(self.of_lists(unresolved, lists, n_passes + 1))
        )

    def of_summed_lists(
        self,
        weights: DataFrame,
        recipes: DataFrame,
        parts: DataFrame,
        n_entries: int | None,
        depth: int,
    ) -> DataFrame:
        """Like :meth:`of_lists`, where each list is itself a sum of ``parts`` weighted by ``recipes``.

        Only the first ``depth`` entries of a long list are materialized. Exact sums for candidates come from the
        parts, and full lists are computed only for owners that remain unresolved. ``n_entries`` is the
        total size of the parts, if known.
        """
        is_long = F.col("size") > GROWTH * depth
        cutoff_cols = {
            "cut": F.when(is_long, F.greatest(F.get("values", depth - 1), F.lit(0))),
            "last_item": F.when(is_long, F.get("items", depth - 1)),
            "size": F.when(is_long, depth).otherwise(F.col("size")),
        }
        excess = F.transform(
            F.slice("values", 1, depth),
            lambda value: F.greatest(value - F.col("cut"), F.lit(0)),
        )
        array_cols = {
            "items": F.slice("items", 1, F.col("size")),
            "values": F.when(F.col("cut").isNull(), F.col("values")).otherwise(excess),
        }
        summed = sum_lists(
            recipes, parts, GROWTH * depth + 1, None, n_entries
        ).withColumnRenamed("owner", "list_id")
        heads = summed.withColumns(cutoff_cols).withColumns(array_cols)
        heads, (n_long, n_retained) = measured(heads, F.count("cut"), F.sum("size"))
        pruned_lists = heads.drop("cut", "last_item")
        cutoffs = heads.select("list_id", "cut", "last_item").filter("cut >= 0")
        if not n_long:
            return self._of_whole_lists(weights, pruned_lists)

        lookup_values = partial(_sum_entries, recipes, parts, cutoffs)
        resolved, unresolved = self._settle(
            weights, pruned_lists, cutoffs, lookup_values, 0, n_retained
        )
        if unresolved is None:
            return resolved
        part_weights = materialize(
            matching_rows(
                recipes,
                unresolved.select("list_id").distinct().toDF("owner"),
                ["owner"],
            )
        )
        lists = materialize(
            sum_lists(part_weights, parts).withColumnRenamed("owner", "list_id")
        )
        return resolved.unionByName(self.of_lists(unresolved, lists, n_passes=1))

    def _is_wanted(self) -> Column:
        return F.col("total") > 0 if self.positive_only else F.lit(True)

    def _of_whole_lists(self, weights: DataFrame, lists: DataFrame) -> DataFrame:
        return _unpack_sums(sum_lists(weights, lists, self.k, self.vetoes)).filter(
            self._is_wanted()
        )

    def _settle(
        self,
        weights: DataFrame,
        pruned_lists: DataFrame,
        cutoffs: DataFrame,
        lookup_values: _LookUp,
        n_passes: int,
        n_retained: int | None = None,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Run one pass. Return the results of resolved owners and the weights of unresolved owners, if any."""
        n_candidates = CONTENDERS_PER_PLACE * self.k * GROWTH**n_passes
        estimates, cutoff_weights = run_concurrently(
            weights.sparkSession,
            lambda: materialize(
                sum_lists(
                    weights, pruned_lists, n_candidates + 1, self.vetoes, n_retained
                )
            ),
            lambda: materialize(spread_join(weights, cutoffs, "list_id")),
        )
        values = lookup_values(
            coalesce_if_small(estimates)
            .select(F.explode("items").alias("item"))
            .distinct()
        )
        candidates = _sums_and_bounds(
            estimates, cutoff_weights, values, self.k, n_candidates
        ).filter(self._is_wanted())
        value = F.col("total")
        if self.quality < 1:
            value = value * F.when(
                F.col("is_bound") & (value > 0), self.quality
            ).otherwise(1)
        order = [
            descending_sum_order(value, has_integer_values(pruned_lists)),
            "item",
            "is_bound",
        ]
        ranked, (n_bounds,) = measured(
            top_k_per_key(candidates, ["owner"], order, self.k), F.count_if("is_bound")
        )
        results = ranked.select("owner", "rank", "item", "total")
        if not n_bounds:
            return results, None
        unresolved = ranked.filter("is_bound")
        unresolved_weights = materialize(
            matching_rows(weights, unresolved.select("owner").distinct(), ["owner"])
        )
        return results.join(unresolved, "owner", "left_anti"), unresolved_weights


def _sum_entries(
    recipes: DataFrame, parts: DataFrame, list_ids: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the ``value`` of the given items in the given lists as the weighted sum of their parts.

    Only a small fraction of lists and items is needed, so Bloom filters prune the inputs before the joins.
    """
    owners = materialize(list_ids.select(F.col("list_id").alias("owner")))
    items = materialize(items)
    part_weights = materialize(
        matching_rows(apply_bloom_filter(recipes, owners, ["owner"]), owners, ["owner"])
    )
    entries = apply_bloom_filter(
        unpack(parts, "list_id", item="items", value="values"), items, ["item"]
    )
    terms = spread_join(
        part_weights,
        matching_rows(entries, items, ["item"]),
        "list_id",
        right_repeats=True,
    )
    terms = terms.groupBy(F.col("owner").alias("list_id"), "item")
    return materialize(
        terms.agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
    )


def _unpack_sums(sums: DataFrame) -> DataFrame:
    return unpack(sums, "owner", item="items", total="values")


def _truncate_lists(entries: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Return each list's ``cut`` and ``last_item``, and a packed table of its top entries' excess over the cutoff."""
    heads = top_k_per_key(entries, ["list_id"], [F.desc("value"), "item"], depth)
    # A list contributes zero for a missing item, so the upper bound cannot be negative.
    cutoff = F.greatest(F.min("value").over(Window.partitionBy("list_id")), F.lit(0))
    heads = materialize(heads.withColumn("cut", cutoff))
    cutoffs = heads.filter(F.col("rank") == depth).select(
        "list_id", "cut", F.col("item").alias("last_item")
    )
    excess = F.greatest(F.col("value") - F.col("cut"), F.lit(0))
    return cutoffs, materialize_packed_lists(
        heads.withColumn("excess", excess), "list_id", "item", values="excess"
    )


def _sums_and_bounds(
    estimates: DataFrame,
    cutoff_weights: DataFrame,
    values: DataFrame,
    k: int,
    n_candidates: int,
) -> DataFrame:
    """Return each owner's exact candidate sums and, if any of its lists is truncated, two bounds on other items."""
    last_item = F.when(F.min("weight") >= _MIN_TELLING_WEIGHT, F.min("last_item"))
    slack = F.sum(F.col("weight") * F.col("cut"))
    owner_slack = (
        coalesce_if_small(cutoff_weights)
        .groupBy("owner")
        .agg(last_item.alias("last_item"), slack.alias("slack"))
    )

    def build_entry(item: Column, total: Column, is_bound: bool) -> Column:
        return F.struct(
            item.alias("item"), total.alias("total"), F.lit(is_bound).alias("is_bound")
        )

    partial_sums = F.zip_with(
        "items", "values", lambda item, total: build_entry(item, total, False)
    )
    next_bound = build_entry(
        F.get("items", n_candidates),
        F.get("values", n_candidates) + F.col("slack"),
        True,
    )
    entry_array = F.array_append(F.slice(partial_sums, 1, n_candidates), next_bound)
    entry_array = F.when(
        F.col("slack").isNull(), F.slice(partial_sums, 1, k)
    ).otherwise(entry_array)
    entries = estimates.join(owner_slack, "owner", "left").select(
        "owner", F.inline_outer(entry_array)
    )
    above_cutoff = entries.filter("total IS NOT NULL")

    candidates = estimates.select(
        "owner", F.slice("items", 1, n_candidates).alias("items")
    )
    lookups = spread_join(cutoff_weights, candidates, "owner").withColumn(
        "item", F.explode("items")
    )
    term = build_entry(
        F.col("item"), F.col("weight") * F.least("value", "cut"), False
    ).alias("term")
    below_cutoff = (
        spread_join(lookups, values, ["list_id", "item"])
        .select("owner", term)
        .select("owner", "term.*")
    )
    unseen_bounds = owner_slack.select("owner", "last_item", "slack", F.lit(True))
    terms = (
        above_cutoff.unionByName(below_cutoff)
        .union(unseen_bounds)
        .groupBy("owner", "item", "is_bound")
    )
    return terms.agg(
        F.when(F.col("is_bound"), F.max("total"))
        .otherwise(F.sum("total"))
        .alias("total")
    )
