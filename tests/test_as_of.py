"""The as-of join matches each row to its key's latest event, bucketing only hot keys by hour."""

import pytest

from shelfrank.operators import skew
from shelfrank.operators.as_of import with_latest_event
from shelfrank.session import session_settings
from tests.support import timestamp_at, to_multiset, create_df


@pytest.mark.parametrize("piece_rows", [20, 1000], ids=["hot key", "no hot key"])
def test_non_skewed_keys_are_shuffled_once(spark, monkeypatch, capsys, piece_rows):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", piece_rows)
    lookups = [*(("A", 500 * n) for n in range(60)), ("B", 0), ("B", 9000), ("C", 5)]
    events = [("A", 1000), ("A", 20_100), ("B", 10)]
    lookups_df, events_df = (
        create_df(
            spark,
            "key string, ts timestamp, second int",
            [(key, timestamp_at(second), second) for key, second in entries],
        )
        for entries in (lookups, events)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = with_latest_event(lookups_df, events_df, "key").select(
            "key", "second", "latest.second"
        )
        result_df.explain()
    assert (capsys.readouterr().out.count("Exchange") == 1) == (piece_rows == 1000)
    latest = [
        max(
            (ts for event_key, ts in events if event_key == key and ts <= as_of),
            default=None,
        )
        for key, as_of in lookups
    ]
    assert to_multiset(result_df) == to_multiset(
        (*row, second) for row, second in zip(lookups, latest)
    )
