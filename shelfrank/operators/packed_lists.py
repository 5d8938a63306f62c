"""Sparse matrix products whose rows travel as arrays.

Both neighbourhood recommenders come down to one step: every *owner* (a user) adds up a few *lists*
(the raters of a book, the books of a rater) item by item. Done as a join and a ``groupBy``, that
shuffles one row per owner and item. Here a list moves as a handful of array rows, and the additions
happen inside the task that holds the owner, which is several times faster.

A packed table has ``list_id``, ``size``, ``items`` and further arrays parallel to ``items``. No row
holds more than ``MAX_ROW_ENTRIES``, and no merge takes in much more than ``MAX_OWNER_ENTRIES``.

A copy of each list for every owner who reads it can be far more than the disks hold. Unless the lists are very
short, owners with the same longest list therefore share a task, which receives each list only once. Such owners
tend to have other lists in common too. Owners are also served in waves, and one wave's copies are freed before
the next one's are made.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from shelfrank.functions.scores import RANKING_SCALE, score_sort_key
from shelfrank.kernels.lists import on_shared_lists, weighted_sums
from shelfrank.operators.merge import delete_rows
from shelfrank.operators.ranking import top_k_per_key
from shelfrank.operators.skew import (
    find_hot_keys,
    coalesce_if_small,
    is_broadcastable,
    repartition_with_salt,
    spread_join,
    choose_task_count,
    with_salt_counts,
)
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import materialize, measured

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAX_ROW_ENTRIES = 4096
MAX_OWNER_ENTRIES = 1_000_000
ENTRIES_PER_TASK = 8_000_000
MIN_WAVE_ENTRIES = 128_000_000
# Every wave reads all the lists. Letting it copy this multiple of them keeps the total work linear.
COPIES_PER_WAVE = 3
# For more waves than this, the lists are partitioned once and kept so. That takes the room of a few shuffles.
MAX_SHUFFLES_OF_LISTS = 3
# Rows that hold no more entries than this on average are cheaper to copy than to share.
MAX_UNSHARED_ENTRIES = 8
GROUPS_PER_TASK = 8


def materialize_packed_lists(
    entries: DataFrame, list_id: str, items: str, **arrays: str
) -> DataFrame:
    """The materialised form of :func:`packed`."""
    return materialize(pack_lists(entries, list_id, items, **arrays))


def pack_lists(
    entries: DataFrame,
    list_id: str,
    items: str,
    skew_of: DataFrame | None = None,
    **arrays: str,
) -> DataFrame:
    """Pack rows into lists. Each further keyword names an array and the column that fills it.

    A long list is dealt among several tasks and into several rows, so it is never held whole. ``skew_of`` is as
    in :func:`~shelfrank.operators.skew.spread_join`.
    """
    sources = {"items": items, **arrays}
    rows = repartition_with_salt(
        entries.select(list_id, *sources.values()), [list_id], skew_of=skew_of
    )
    entry = F.struct(*(F.col(column).alias(name) for name, column in sources.items()))
    pieces = rows.groupBy(list_id, "_salt").agg(F.collect_list(entry).alias("piece"))
    starts = F.sequence(F.lit(1), F.size("piece"), F.lit(MAX_ROW_ENTRIES))
    parts = F.explode_outer(
        F.transform(starts, lambda start: F.slice("piece", start, MAX_ROW_ENTRIES))
    )
    cut = pieces.select(F.col(list_id).alias("list_id"), parts.alias("part"))
    return cut.select(
        "list_id", F.size("part").alias("size"), *(f"part.{name}" for name in sources)
    )


def may_be_longer_than(length: int) -> Column:
    """Whether a packed row is longer than that, or is full and so may be just one part of its list."""
    return F.col("size") >= min(length + 1, MAX_ROW_ENTRIES)


def unpack(lists: DataFrame, key: str, **columns: str) -> DataFrame:
    """One row per entry, with its ``rank`` within the packed row. Keywords name columns and their arrays."""
    entries = lists.select(key, F.posexplode(F.arrays_zip(*columns.values())))
    values = [F.col("col")[array].alias(name) for name, array in columns.items()]
    return entries.select(key, (F.col("pos") + 1).alias("rank"), *values)


def list_lengths(lists: DataFrame) -> DataFrame:
    """The ``length`` of each list, over all of its rows."""
    return (
        coalesce_if_small(lists.select("list_id", "size"))
        .groupBy("list_id")
        .agg(F.sum("size").alias("length"))
    )


def descending_sum_order(value: Column, is_whole: bool) -> Column:
    """Descending order of sums. Those that are not whole numbers compare to nine decimal places."""
    return (value if is_whole else score_sort_key(value)).desc()


def has_integer_values(lists: DataFrame) -> bool:
    """Whether the ``values`` of a packed table are integers."""
    return isinstance(lists.schema["values"].dataType.elementType, IntegralType)


def merge_lists(
    readings: DataFrame,
    lists: DataFrame,
    kernel: Kernel,
    arrays: str,
    k: int | None,
    n_entries: int | None = None,
) -> DataFrame:
    """Bring each owner's lists together and reduce them with ``kernel``.

    ``readings`` has ``owner``, ``list_id`` and whatever else the kernel needs. ``arrays`` declares the
    kernel's output after ``owner``, ``size`` and ``items``. If the kernel keeps only the ``k`` highest
    ``values``, the result has one row per owner, best first.

    An owner with too many entries is cut into slices by item. Equal items share a slice, so the slices
    can be reduced apart. A caller who measured the lists while writing them passes ``n_entries`` to save a job.
    """
    schema = f"owner {dict(readings.dtypes)['owner']}, size int, items {dict(lists.dtypes)['items']}, {arrays}"

    def merged(gathered: DataFrame) -> DataFrame:
        return gathered.sortWithinPartitions("owner", "slice").mapInArrow(
            kernel, schema
        )

    def dealt(gathered: DataFrame, load: int) -> DataFrame:
        return gathered.repartition(_count_tasks(readings, load), "owner", "slice")

    def merged_whole(some: DataFrame, load: int) -> DataFrame:
        return merged(
            dealt(_with_single_slice(spread_join(some, lists, "list_id")), load)
        )

    if (
        is_broadcastable(lists)
        and (n_entries or _count_entries(lists)) <= MAX_OWNER_ENTRIES
    ):
        # So few entries can go to every task, and then no array has to be shuffled.
        owners = readings.repartition(choose_task_count(readings), "owner")
        return merged(_with_single_slice(owners.join(F.broadcast(lists), "list_id")))

    owners, light_load, n_light_rows, heavy_load = _compute_owner_loads(readings, lists)
    n_slices = F.ceil(F.col("load") / MAX_OWNER_ENTRIES).alias("n_slices")
    heavy = (
        materialize(owners.filter("is_heavy").select("owner", n_slices))
        if heavy_load
        else None
    )
    light = readings if heavy is None else delete_rows(readings, heavy, ["owner"])
    n_waves = _count_waves(light_load, lists, n_entries)
    if light_load > MAX_UNSHARED_ENTRIES * n_light_rows:
        result = _merge_shared(
            readings,
            lists,
            owners.filter("NOT is_heavy"),
            kernel,
            schema,
            light_load,
            n_waves,
        )
    elif n_waves == 1:
        result = merged_whole(light, light_load)
    else:
        light, wave = materialize(light), F.pmod(F.xxhash64("owner"), F.lit(n_waves))
        waves = [
            materialize(merged_whole(light.filter(wave == n), light_load // n_waves))
            for n in range(n_waves)
        ]
        result = reduce(DataFrame.union, waves)
    if heavy is None:
        return result
    slices = merged(
        dealt(
            _explode_into_slices(spread_join(readings, heavy, "owner"), lists),
            heavy_load,
        )
    )
    return result.unionByName(_best_of_slices(slices, k) if k else slices)


def _merge_shared(
    readings: DataFrame,
    lists: DataFrame,
    owners: DataFrame,
    kernel: Kernel,
    schema: str,
    load: int,
    n_waves: int,
) -> DataFrame:
    """Merge the lists of these ``owners``, sending each list once to every task that has readers of it."""
    n_tasks = _count_tasks(readings, load // n_waves)
    dealt = spread_join(
        readings, _assign_tasks(owners, n_tasks * n_waves, load), "owner"
    )
    hot = find_hot_keys(readings, ["list_id"])
    keys = ["list_id", "_salt"]
    n_parts = max(n_tasks, get_parallelism(lists.sparkSession))
    every_salt = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_salt")
    offered = (
        with_salt_counts(lists, ["list_id"], hot)
        .select(*lists.columns, every_salt)
        .repartition(n_parts, *keys)
    )

    def merged(some: DataFrame) -> DataFrame:
        asked = with_salt_counts(some, ["list_id"], hot).withColumn(
            "_salt", F.col("task") % F.col("_pieces")
        )
        readers = F.collect_list(F.struct(*readings.drop("list_id").columns)).alias(
            "readers"
        )
        orders = asked.repartition(n_parts, *keys).groupBy(*keys, "task").agg(readers)
        copies = (
            orders.join(offered, keys)
            .repartitionById(n_tasks, "task")
            .drop("_salt", "task")
        )
        return _with_single_slice(copies).mapInArrow(
            partial(on_shared_lists, kernel=kernel), schema
        )

    if n_waves == 1:
        return merged(dealt)
    dealt, wave = materialize(dealt), F.expr(f"task div {n_tasks}")
    try:
        if n_waves > MAX_SHUFFLES_OF_LISTS:
            offered.persist(StorageLevel.DISK_ONLY).count()
        return reduce(
            DataFrame.union,
            [materialize(merged(dealt.filter(wave == n))) for n in range(n_waves)],
        )
    finally:
        offered.unpersist()


def _assign_tasks(owners: DataFrame, n_tasks: int, load: int) -> DataFrame:
    """Each owner's ``task``. Those with the same longest list stay together, in groups far smaller than a task."""
    n_groups = F.ceil(F.sum("load") / (load / n_tasks / GROUPS_PER_TASK)).alias(
        "n_groups"
    )
    # No more lists can be crowded than there are groups in all tasks.
    crowded = F.broadcast(
        owners.groupBy("longest").agg(n_groups).filter("n_groups > 1")
    )
    group = F.xxhash64("longest", F.pmod(F.xxhash64("owner"), "n_groups"))
    task = F.pmod(group, F.lit(n_tasks)).cast("int").alias("task")
    return materialize(owners.join(crowded, "longest", "left").select("owner", task))


def _count_tasks(readings: DataFrame, load: int) -> int:
    n_tasks = choose_task_count(readings)
    return n_tasks * (load // (n_tasks * ENTRIES_PER_TASK) + 1)


def _count_entries(lists: DataFrame) -> int:
    return coalesce_if_small(lists).agg(F.sum("size")).first()[0] or 0


def _count_waves(load: int, lists: DataFrame, n_entries: int | None) -> int:
    if load <= MIN_WAVE_ENTRIES:
        return 1
    return math.ceil(
        load
        / max(MIN_WAVE_ENTRIES, COPIES_PER_WAVE * (n_entries or _count_entries(lists)))
    )


def _compute_owner_loads(
    readings: DataFrame, lists: DataFrame
) -> tuple[DataFrame, int, int, int]:
    """The owners, the entries and packed rows that the light ones read, and the entries that the heavy ones read.

    An owner has its ``load`` in entries, ``is_heavy``, and a code for the ``longest`` list that it reads.
    """
    sizes = lists.select("list_id", "size")
    if is_broadcastable(readings) and is_broadcastable(sizes):
        readings = readings.coalesce(1)
        sizes = sizes.coalesce(1)
    sized = spread_join(readings.select("owner", "list_id"), sizes, "list_id")
    longest = F.max(
        F.shiftleft(F.col("size").cast("long"), 32) + F.hash("list_id")
    ).alias("longest")
    per_owner = sized.groupBy("owner").agg(
        F.sum("size").alias("load"), F.count("*").alias("n_rows"), longest
    )
    sums = "sum(if(is_heavy, 0, load))", "sum(if(is_heavy, 0, n_rows))", "sum(load)"
    owners, totals = measured(
        per_owner.withColumn("is_heavy", F.col("load") > MAX_OWNER_ENTRIES),
        *map(F.expr, sums),
    )
    light_load, n_light_rows, load = (total or 0 for total in totals)
    return owners, light_load, n_light_rows, load - light_load


def _array_column_names(lists: DataFrame) -> list[str]:
    return [
        field.name for field in lists.schema if isinstance(field.dataType, ArrayType)
    ]


def _with_single_slice(gathered: DataFrame) -> DataFrame:
    return gathered.drop("list_id").withColumn("slice", F.lit(0).cast("long"))


def _explode_into_slices(readings: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per entry that a heavy owner reads, in the slice that the entry's item falls into."""
    arrays = _array_column_names(lists)
    keys = ["list_id"]
    if not lists.filter(may_be_longer_than(MAX_ROW_ENTRIES)).isEmpty():
        # A row's first item tells it from the list's other rows, so a long list is joined by many tasks.
        lists = lists.withColumn("part", F.col("items")[0])
        keys = ["list_id", "part"]
        readings = spread_join(readings, lists.select(keys), "list_id")
    singles = spread_join(readings, lists, keys).withColumn(
        "entry", F.explode(F.arrays_zip(*arrays))
    )
    columns = {name: F.array(F.col("entry")[name]) for name in arrays}
    columns |= {
        "size": F.lit(1),
        "slice": F.pmod(F.xxhash64("entry.items"), F.col("n_slices")),
    }
    return singles.withColumns(columns).drop("list_id", "part", "entry", "n_slices")


def _best_of_slices(merged: DataFrame, k: int) -> DataFrame:
    arrays = _array_column_names(merged)
    entries = unpack(merged, "owner", **{name: name for name in arrays}).drop("rank")
    order = [descending_sum_order(F.col("values"), has_integer_values(merged)), "items"]
    in_order = F.sort_array(F.collect_list(F.struct("rank", *arrays)))
    best = (
        top_k_per_key(entries, ["owner"], order, k)
        .groupBy("owner")
        .agg(in_order.alias("entries"))
    )
    return best.select(
        "owner",
        F.size("entries").alias("size"),
        *(f"entries.{name}" for name in arrays),
    )


def sum_lists(
    weights: DataFrame,
    lists: DataFrame,
    k: int | None = None,
    vetoes: DataFrame | None = None,
    n_entries: int | None = None,
) -> DataFrame:
    """Each owner's weighted sum of lists, packed as ``owner``, ``size``, ``items`` and ``values``.

    ``weights`` has ``owner``, ``list_id`` and ``weight``. With ``k``, an owner gets one row with its
    highest sums, best first and ties by item. ``vetoes`` is a packed table of the items to leave out,
    whose ``list_id`` is the owner. ``n_entries`` is the total size of ``lists``, if known.
    """
    kind = "bigint" if has_integer_values(lists) else "double"
    readings = weights.select(
        "owner", "list_id", F.col("weight").cast(kind), F.lit(False).alias("veto")
    )
    if vetoes is not None:
        own = weights.select("owner", F.col("owner").alias("list_id")).distinct()
        own = own.withColumns({"weight": F.lit(0).cast(kind), "veto": F.lit(True)})
        blank = vetoes.withColumn("values", F.array_repeat(F.lit(0).cast(kind), "size"))
        readings = prefix_list_ids(readings, "sum").unionByName(
            prefix_list_ids(own, "veto")
        )
        lists = prefix_list_ids(lists, "sum").unionByName(
            prefix_list_ids(blank, "veto")
        )
        n_entries = None
    kernel = partial(weighted_sums, k=k, max_size=MAX_ROW_ENTRIES, scale=RANKING_SCALE)
    return merge_lists(readings, lists, kernel, f"values array<{kind}>", k, n_entries)


def prefix_list_ids(rows: DataFrame, family: str, column: str = "list_id") -> DataFrame:
    """Prefix the ids of lists, so that lists of different families can share a table."""
    return rows.withColumn(
        column, F.concat(F.lit(f"{family}:"), F.col(column).cast("string"))
    )
