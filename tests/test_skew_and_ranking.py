import random

import pytest
from pyspark.sql import functions as F
from shelfrank.operators import ranking, skew
from shelfrank.operators.as_of import with_latest_event
from shelfrank.session import session_settings
from tests.support import timestamp_at, to_multiset, create_df, to_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows (mostly duplicates) share one key, and a sixth have null keys."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 200
        + [None] * 100
        + ["only left"] * 60
        + [str(n % 80) for n in range(240)]
    )
    rng.shuffle(keys)
    return create_df(
        spark,
        "key string, value int",
        [(key, rng.choice([None, 1, 1, 1, *range(9)])) for key in keys],
    )


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError):
        skew.spread_join(lopsided, lopsided, "key", "full")


def test_number_rows_handles_empty_input(lopsided):
    assert ranking.number_rows(lopsided.limit(0), ["key"], "n").count() == 0


def test_as_of_join_matches_across_hours_and_on_equal_timestamps(spark):
    rng = random.Random(1)
    events = [
        ("a", None, -1),
        *(
            (rng.choice("ab"), timestamp_at(900 * rng.randrange(40)), n)
            for n in range(12)
        ),
    ]
    lookups = [(key, timestamp_at(900 * step)) for key in "abc" for step in range(40)]
    result_df = with_latest_event(
        create_df(spark, "key string, ts timestamp", lookups),
        create_df(spark, "key string, ts timestamp, n int", events),
        "key",
    )

    def get_latest_event_id(key, as_of):
        candidates = [
            (ts or timestamp_at(-1), n)
            for event_key, ts, n in events
            if event_key == key and (ts is None or ts <= as_of)
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        (key, as_of.timestamp(), get_latest_event_id(key, as_of))
        for key, as_of in lookups
    ]
    assert to_multiset(
        result_df.select("key", F.unix_seconds("ts"), "latest.n")
    ) == to_multiset(expected)


def test_get_page_matches_paginate(lopsided):
    page_df = ranking.paginate(lopsided).filter("page = 2").orderBy("position")
    assert to_tuples(page_df) == [
        (2, n, *row)
        for n, row in enumerate(to_tuples(ranking.get_page(lopsided, 2)), 1)
    ]


def test_top_k_per_key_is_unchanged_above_window_group_limit_threshold(spark, lopsided):
    expected = to_multiset(ranking.top_k_per_key(lopsided, ["key"], ["value"], 50))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        assert (
            to_multiset(ranking.top_k_per_key(lopsided, ["key"], ["value"], 50))
            == expected
        )
