import random
from collections import Counter, defaultdict

from shelfrank.operators import packed_lists, top_sums
from shelfrank.operators.packed_lists import materialize_packed_lists, sum_lists
from shelfrank.session import session_settings
from tests.brute_force import rank_top_k
from tests.spies import spy_on_row_counts
from tests.support import assert_same_rows, create_df


def brute_force_top_sums(weights, entries, k, excluded=()):
    totals = defaultdict(Counter)
    for owner, list_id, weight in weights:
        for _, item, value in (
            entry
            for entry in entries
            if entry[0] == list_id and (owner, entry[1]) not in excluded
        ):
            totals[owner][item] += weight * value
    return [
        (owner, *entry)
        for owner, items in totals.items()
        for entry in rank_top_k(items, k)
    ]


def run(spark, weights, entries, k, excluded=()):
    lists = materialize_packed_lists(
        create_df(spark, "id string, item string, value long", entries),
        "id",
        "item",
        values="value",
    )
    exclusion_lists = (
        materialize_packed_lists(
            create_df(spark, "owner string, item string", excluded), "owner", "item"
        )
        if excluded
        else None
    )
    weights_df = create_df(spark, "owner string, list_id string, weight long", weights)
    return top_sums.TopSums(k, exclusion_lists).of_lists(weights_df, lists)


def check_random_lists(spark, values):
    rng = random.Random(len(values))
    lengths = {
        f"list {n}": length for n, length in enumerate([1, 2, 3, 5, 8, 15, 17, 30, 50])
    }
    entries = [
        (name, f"{n:02d}", rng.choice(values))
        for name in lengths
        for n in rng.sample(range(60), lengths[name])
    ]
    weights = [
        (str(n), name, rng.randint(1, 3))
        for n in range(150)
        for name in rng.sample(list(lengths), n % 4 + 1)
    ]
    excluded = {
        (str(rng.randrange(150)), f"{rng.randrange(20):02d}") for _ in range(600)
    }
    assert_same_rows(
        run(spark, weights, entries, 2, excluded),
        brute_force_top_sums(weights, entries, 2, excluded),
    )


def test_scan_terminates_early_on_long_list_of_tied_values(spark, monkeypatch):
    entries = [("flat", f"{n:05d}", 10) for n in range(10_000)] + [
        ("short", "09999", 1)
    ]
    weights = [("a", "flat", 1), ("b", "flat", 2), ("b", "short", 1)]
    scanned_entry_counts = []

    def spy_sum_lists(weights_df, lists_df, *args):
        scanned_entry_counts.append(
            sum(row.size for row in lists_df.select("size").collect())
        )
        return sum_lists(weights_df, lists_df, *args)

    monkeypatch.setattr(top_sums, "sum_lists", spy_sum_lists)
    assert_same_rows(
        run(spark, weights, entries, 3), brute_force_top_sums(weights, entries, 3)
    )
    assert scanned_entry_counts == [top_sums.FIRST_DEPTH + 1]


def test_only_skewed_owner_is_reranked(spark, monkeypatch):
    monkeypatch.setattr(packed_lists, "MAX_OWNER_ENTRIES", 40)
    entries = [("long", f"{n:03d}", n % 7) for n in range(100)] + [
        ("short", "005", 2),
        ("short", "200", 1),
    ]
    weights = [
        ("heavy", "long", 1),
        ("heavy", "short", 3),
        *((str(n), "short", n) for n in range(1, 20)),
    ]
    reranked_owners = set()
    original_best_of_slices = packed_lists._best_of_slices

    def spy_best_of_slices(slices_df, k):
        reranked_owners.update(row.owner for row in slices_df.select("owner").collect())
        return original_best_of_slices(slices_df, k)

    monkeypatch.setattr(packed_lists, "_best_of_slices", spy_best_of_slices)
    assert_same_rows(
        run(spark, weights, entries, 3), brute_force_top_sums(weights, entries, 3)
    )
    assert reranked_owners == {"heavy"}


def test_candidate_lookup_joins_only_requested_lists_and_items(spark, monkeypatch):
    weights_df = create_df(
        spark,
        "owner string, list_id string, weight long",
        [(str(n), "shelf", 2) for n in range(300)],
    )
    entries_df = create_df(
        spark, "id string, item int, value long", [("shelf", n, n) for n in range(300)]
    )
    lookup_dfs = create_df(spark, "list_id string", [("5",)]), create_df(
        spark, "item int", [(7,)]
    )
    join_row_counts = spy_on_row_counts(monkeypatch, top_sums, "matching_rows")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = top_sums._sum_entries(
            weights_df,
            materialize_packed_lists(entries_df, "id", "item", values="value"),
            *lookup_dfs,
        )
    assert_same_rows(result_df, [("5", 7, 14)])
    assert max(join_row_counts) < 15


def test_short_lists_of_skewed_owner_are_fetched_in_single_join(spark, monkeypatch):
    entries_df = create_df(
        spark,
        "id string, item int, value long",
        [(str(n % 3), n, 2 * n) for n in range(9)],
    )
    owner_lists_df = create_df(
        spark,
        "owner string, list_id string, n_slices long",
        [("heavy", "0", 2), ("heavy", "1", 2)],
    )
    join_row_counts = spy_on_row_counts(monkeypatch, packed_lists, "spread_join")
    slices_df = packed_lists._explode_into_slices(
        owner_lists_df,
        materialize_packed_lists(entries_df, "id", "item", values="value"),
    )
    assert_same_rows(
        slices_df.select("items", "values"),
        [([n], [2 * n]) for n in range(9) if n % 3 < 2],
    )
    assert join_row_counts == [2]
