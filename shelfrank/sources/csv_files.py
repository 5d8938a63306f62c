"""Lossless, spreadsheet-style CSV I/O: UTF-8, comma-delimited, with a header and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.schemas import STORED_RECS_SCHEMA
from shelfrank.sources.dumps import RECS_HEADER

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is
# overridden, so use a sentinel made of Unicode noncharacters, which do not occur in real text.
_UNUSED_NULL_MARKER = "\uffff\ufdd0\uffff"


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write CSV files to a new folder. Any ``compression``, such as ``"gzip"``, is handled transparently on read."""
    df.write.options(**_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        folder, compression=compression
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files in this dialect, as strings if no schema is given. Fail on a mismatched header or malformed row."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(
        **_DIALECT, **strict_options, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    ).csv(folder, schema)


def write_recs_csv(
    recs: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write recommendations with the header ``UserID,BookID,score``."""
    write_csv(
        recs.select(STORED_RECS_SCHEMA.names).toDF(*RECS_HEADER), folder, compression
    )


def read_recs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read recommendations by column name, ignoring column order and extra columns."""
    columns = [
        F.col(name).cast(field.dataType).alias(field.name)
        for name, field in zip(RECS_HEADER, STORED_RECS_SCHEMA)
    ]
    return read_csv(spark, folder).select(columns)
