import math
import random
from collections import Counter

import pytest

from shelfrank.operators import components, ratings, sketches
from shelfrank.queries import statistics
from shelfrank.sources.site import Site
from tests import brute_force
from tests.support import EXAMPLE_RATINGS, to_multiset, skewed_ratings, to_tuples


@pytest.fixture(scope="module")
def rating_rows(spark, data_dir):
    return to_tuples(Site(spark, data_dir)["ratings"])


def test_candidate_set_sizes_match_brute_force(table):
    rows = skewed_ratings(1)
    valid_ratings = brute_force.drop_incomplete_ratings(rows)
    expected = []
    for user, user_ratings in brute_force.group_ratings_by_user(rows).items():
        own = set(user_ratings)
        others = {book for rater, book, _ in valid_ratings if rater != user}
        n_own = sum(map(len, user_ratings.values()))
        expected.append(
            (
                user,
                n_own,
                len(valid_ratings) - n_own,
                len(own),
                len(others),
                len(others - own),
                len(others ^ own),
            )
        )
    assert to_multiset(
        ratings.candidate_set_sizes(table("ratings", rows))
    ) == to_multiset(expected)


def test_ratings_added_after_initial_load_sort_last(table):
    rows = [(None, "9", "B", 5), (None, "9", "A", 5), *EXAMPLE_RATINGS[:3]]
    assert to_tuples(ratings.get_earliest_ratings(table("ratings", rows), 3)) == [
        rows[2],
        rows[4],
        rows[1],
    ]


def test_samples_and_id_dictionaries_are_independent_of_row_order(table):
    rows = skewed_ratings(2)
    forward_df, reversed_df = (
        ratings.count_ratings(table("ratings", ordered_rows), "user_id")
        for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(ratings.sample_users(forward_df)) == to_multiset(
        ratings.sample_users(reversed_df.repartition(5))
    )
    assert to_multiset(ratings.sample_users(forward_df)) != to_multiset(
        ratings.sample_users(forward_df, seed=7)
    )
    assert to_multiset(
        ratings.build_id_dictionary(forward_df, "user_id")
    ) == to_multiset(ratings.build_id_dictionary(reversed_df.repartition(5), "user_id"))


def test_connected_components_span_long_chains(table):
    user_ids = [str(n) for n in random.Random(1).sample(range(150), 150)]
    chain = [
        (0, user, f"LINK {n + step}", 1)
        for n, user in enumerate(user_ids)
        for step in (0, 1)
    ]
    rows = [*chain, *skewed_ratings(3), (0, "OWN", "hermit", 1)]
    assert to_multiset(
        components.co_reading_groups(table("ratings", rows))
    ) == to_multiset(brute_force.co_reading_groups(rows))


def test_connected_components_with_one_book_per_user(table):
    rows = [(1, "b", "A", 0), (2, "a", "A", 0), (3, "c", "B", 0)]
    assert to_multiset(
        components.co_reading_groups(table("ratings", rows))
    ) == to_multiset(brute_force.co_reading_groups(rows))


def test_rating_profile_is_within_five_percent(spark, data_dir, rating_rows):
    valid_ratings = brute_force.drop_incomplete_ratings(rating_rows)
    subsets = {
        "all": valid_ratings,
        "zero": [row for row in valid_ratings if not row[2]],
        "nonzero": [row for row in valid_ratings if row[2]],
    }
    for subset, n_rows, *estimates in statistics.approx_rating_profile(
        spark, data_dir
    ).collect():
        users, books, _ = zip(*subsets.pop(subset))
        assert n_rows == len(users)
        assert estimates == pytest.approx(
            [len(set(ids)) for ids in (users, books, zip(users, books))], rel=0.05
        )
    assert not subsets


def test_profile_reports_zeros_for_empty_subset(table):
    profile_df = sketches.profile_ratings(
        table("ratings", [(1, "", "", 5), (2, None, "A", 0)])
    )
    assert to_tuples(profile_df) == [
        ("all", 1, 1, 1, 1),
        ("zero", 0, 0, 0, 0),
        ("nonzero", 1, 1, 1, 1),
    ]


def test_approx_quantiles_match_nearest_rank_percentiles(spark, data_dir, rating_rows):
    users, books, _ = zip(*brute_force.drop_incomplete_ratings(rating_rows))
    counts = {
        "user": sorted(Counter(users).values()),
        "book": sorted(Counter(books).values()),
    }
    expected = [
        (
            side,
            percentile,
            len(values),
            values[-1],
            values[math.ceil(len(values) * percentile / 100) - 1],
        )
        for side, values in counts.items()
        for percentile in sketches.PERCENTILES
    ]
    assert to_multiset(
        statistics.approx_activity_quantiles(spark, data_dir)
    ) == to_multiset(expected)


def test_reach_counts_are_exact_and_peer_estimates_are_within_tolerance(
    spark, data_dir, rating_rows
):
    history = [
        row[:2]
        for row in to_tuples(Site(spark, data_dir)["stored_recs"])
        if row[0] is not None
    ]
    nonzero_ratings = [
        row for row in brute_force.drop_incomplete_ratings(rating_rows) if row[2]
    ]
    reach = statistics.approx_co_reader_reach(spark, data_dir).collect()
    assert sorted(row.user_id for row in reach) == sorted({user for user, _ in history})
    for user, n_books, total_weight, n_peers in reach:
        book_counts = Counter(
            book for viewer, book in history if viewer == user and book is not None
        )
        assert (n_books, total_weight) == (
            len(book_counts),
            sum(book_counts[book] for _, book, _ in nonzero_ratings),
        )
        assert n_peers == pytest.approx(
            len({rater for rater, book, _ in nonzero_ratings if book in book_counts}),
            rel=0.1,
        )
