"""Data quality checks for the keys and constraints that the site's tables do not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import all_not_null
from shelfrank.operators.accounts import filter_account_actions
from shelfrank.operators.catalog import get_latest_deletions
from shelfrank.operators.merge import matching_rows, union_by_name
from shelfrank.schemas import PAIR, TABLE_KEYS


def compute_pair_stats(
    pairs: DataFrame, ratings: DataFrame, recs: DataFrame, carts: DataFrame
) -> DataFrame:
    """Compute row counts, maximum rating and maximum stored score for each distinct user-book pair in ``pairs``.

    The tables are unioned rather than joined, so duplicates in one cannot inflate the counts of another.
    """
    distinct_pairs = pairs.filter(all_not_null(*PAIR)).select(PAIR).distinct()
    facts = union_by_name(
        ratings.select(*PAIR, "rating", F.lit(True).alias("in_ratings")),
        recs.select(*PAIR, "score"),
        carts.select(*PAIR, F.lit(True).alias("in_carts")),
    )
    return (
        union_by_name(matching_rows(facts, distinct_pairs, PAIR), distinct_pairs)
        .groupBy(PAIR)
        .agg(
            F.count("in_ratings").alias("n_rating_rows"),
            F.count("in_carts").alias("n_cart_rows"),
            F.max("rating").alias("rating"),
            F.max("score").alias("score"),
        )
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys that have multiple rows, with the number of distinct rows in ``n_variants``."""

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        keys = TABLE_KEYS[name]
        keyed_rows = table.filter(all_not_null(*keys)).drop("seq")
        variants = keyed_rows.groupBy(keyed_rows.columns).agg(
            F.count("*").alias("n_copies")
        )
        key_counts = variants.groupBy(keys).agg(
            F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_variants")
        )
        id_columns = [
            (F.col(key) if key in keys else F.lit(None).cast("string")).alias(key)
            for key in PAIR
        ]
        return key_counts.filter("n_rows > 1").select(
            F.lit(name).alias("table_name"), *id_columns, "n_rows", "n_variants"
        )

    return union_by_name(*(audit_table(name, table) for name, table in tables.items()))


def find_orphaned_ids(
    tables: Mapping[str, DataFrame],
    readers: DataFrame,
    books: DataFrame,
    actions: DataFrame,
    catalog_changes: DataFrame,
) -> DataFrame:
    """Return the user and book ids referenced in ``tables`` that are ``missing``, or ``deleted`` by a pending change."""

    def unpivot_ids(table: DataFrame, *columns: str) -> DataFrame:
        id_structs = [
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("id"))
            for name in columns
        ]
        return table.select(F.inline(F.array(*id_structs))).filter(
            F.col("id").isNotNull()
        )

    join_keys = ["column_name", "id"]
    referenced_ids = union_by_name(
        *(
            unpivot_ids(table, *PAIR).withColumn("table_name", F.lit(name))
            for name, table in tables.items()
        )
    )
    existing_ids = union_by_name(
        unpivot_ids(readers, "user_id"), unpivot_ids(books, "book_id")
    )
    deleted_ids = union_by_name(
        unpivot_ids(filter_account_actions(actions, "delete_reader"), "user_id"),
        unpivot_ids(get_latest_deletions(catalog_changes), "book_id"),
    )
    id_status = (
        union_by_name(
            existing_ids.withColumn("listed", F.lit(True)),
            deleted_ids.withColumn("deleted", F.lit(True)),
        )
        .groupBy(join_keys)
        .agg(F.bool_or("listed").alias("listed"), F.bool_or("deleted").alias("deleted"))
    )
    reason = F.when(F.col("listed").isNull(), "missing").when(
        F.col("deleted"), "deleted"
    )
    return (
        referenced_ids.groupBy("table_name", *join_keys)
        .agg(F.count("*").alias("n_rows"))
        .join(id_status, join_keys, "left")
        .select("table_name", *join_keys, reason.alias("reason"), "n_rows")
        .filter(F.col("reason").isNotNull())
    )
