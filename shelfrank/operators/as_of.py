"""As-of join: look up the latest event for a key at a given time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.merge import union_by_name
from shelfrank.operators.skew import find_hot_keys

PERIOD_SECONDS = 3600


def with_latest_event(df: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add a ``latest`` struct to each row, holding the latest event for its ``key`` at or before its ``ts``.

    ``events`` has the key, ``ts`` and any further columns, which break ties in column order. A null ``ts`` sorts
    first. Rather than joining rows to events, this unions them and takes a running maximum per key. For a hot key
    the maximum is taken within each hour and then across hours, so even a key with most of the rows is distributed
    across tasks. Both inputs are scanned more than once.
    """
    event = F.struct("ts", *events.drop(key, "ts").columns).alias("latest")
    combined = union_by_name(
        df.withColumn("_asks", F.lit(True)), events.select(key, "ts", event)
    )

    running_max = F.max("latest").over(Window.partitionBy(key).orderBy("ts"))
    keyed = combined.filter(F.col(key).isNotNull())
    if hot_keys := find_hot_keys(keyed, [key]):
        is_hot = F.xxhash64(key).isin(list(hot_keys))
        with_latest = (
            keyed.filter(~is_hot)
            .withColumn("latest", running_max)
            .unionByName(_as_of_by_period(keyed.filter(is_hot), key))
        )
    else:
        with_latest = keyed.withColumn("latest", running_max)
    return with_latest.filter("_asks").select(*df.columns, "latest")


def _as_of_by_period(combined: DataFrame, key: str) -> DataFrame:
    combined = combined.withColumn(
        "_period",
        F.coalesce(F.floor(F.unix_seconds("ts") / PERIOD_SECONDS), F.lit(-(2**62))),
    )

    earlier_periods = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_period = combined.groupBy(key, "_period").agg(
        F.max("latest").alias("latest")
    )
    carryover = latest_per_period.select(
        key, "_period", F.max("latest").over(earlier_periods).alias("_carried")
    )
    running_max = F.max("latest").over(Window.partitionBy(key, "_period").orderBy("ts"))
    with_latest = combined.join(carryover, [key, "_period"]).withColumn(
        "latest", F.coalesce(running_max, "_carried")
    )
    return with_latest.drop("_period", "_carried")
