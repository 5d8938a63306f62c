"""Column expressions for ids, keys and sort orders."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def book_key(book_id: Column | str) -> Column:
    """Normalize a book id by trimming spaces and uppercasing it. Leading zeros are preserved."""
    return F.upper(F.trim(book_id))


def normalize_book_ids(df: DataFrame) -> DataFrame:
    """Normalize the ``book_id`` column, if present. All operators expect normalized ids."""
    return (
        df.withColumn("book_id", book_key("book_id")) if "book_id" in df.columns else df
    )


def all_not_null(*col_names: str) -> Column:
    """Return true where none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_blank(col_name: str) -> Column:
    """Return true where the column is null or empty."""
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(col_name) for col_name in col_names]


def event_order_key(id_column: str) -> Column:
    """Return a sort key that orders feed events by timestamp, then id."""
    return F.struct("ts", F.col(id_column).alias("id"))


def happened_after(left: Column, right: Column) -> Column:
    """Return true where ``left`` is later than ``right``. Null ("never") is treated as earlier than any value."""
    return F.coalesce(left > right, left.isNotNull())
