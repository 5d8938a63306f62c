"""The site's source tables, stored in a folder with one ``<name>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ids import normalize_book_ids
from shelfrank.schemas import SOURCE_TABLES


@dataclass(frozen=True)
class Site:
    """Read-only access to the source tables. ``site["ratings"]`` is normalized and ready for any operator."""

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, without normalization."""
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table and normalize its book IDs."""
        return normalize_book_ids(self.raw(name))

    def requests(self, route: str) -> DataFrame:
        """Return the logged page requests for a route."""
        return self["page_requests"].filter(F.col("route") == route)
