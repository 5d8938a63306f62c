"""Read and write relational databases over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Synthetic, uniformly distributed partition column for parallel JDBC reads.
SLICE_COLUMN = "load_slice"
N_SLICES = 1024

# Spark config prefix for connection settings. Any JDBC option can follow the prefix.
SETTINGS_PREFIX = "spark.shelfrank.jdbc."

_DERBY_PROPERTIES = {
    # Prevent Derby from leaving a log file in the working directory.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    # Serialize bulk writers with table-level locks. Row-level locking would cost more than the inserts.
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds JDBC options such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def write_table(
        self,
        name: str,
        df: DataFrame,
        *,
        keep_definition: bool = False,
        sliced: bool = False,
    ) -> None:
        """Overwrite a table using batched inserts, creating it if needed.

        With ``keep_definition``, an existing table is truncated rather than dropped, preserving its indexes.
        With ``sliced``, a synthetic partition column is added to enable parallel reads.
        """
        if sliced:
            row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
            df = df.withColumn(
                SLICE_COLUMN, F.pmod(row_hash, F.lit(N_SLICES)).cast("int")
            )
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        )
        writer.option("truncate", keep_definition).jdbc(
            self.url, name, "overwrite", dict(self.options)
        )

    def read_table(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric, date or timestamp ``partition_column``.

        Defaults to ``SLICE_COLUMN`` if the table has it. With neither column, the read uses a single connection.
        """
        df = self._reader().load(dbtable=name)
        if partition_column is not None:
            values_df = df.select(partition_column).dropna()
            min_row, max_row = (
                values_df.orderBy(order(partition_column)).first()
                for order in (F.asc, F.desc)
            )
            if min_row is None:
                return df
            partition_options = {
                "partitionColumn": partition_column,
                "lowerBound": min_row[0],
                "upperBound": max_row[0],
            }
        elif SLICE_COLUMN in df.columns:
            partition_options = {
                "partitionColumn": SLICE_COLUMN,
                "lowerBound": 0,
                "upperBound": N_SLICES,
            }
        else:
            return df
        return (
            self._reader()
            .load(dbtable=name, numPartitions=self.connections, **partition_options)
            .drop(SLICE_COLUMN)
        )

    def read_query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader().load(query=sql)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=self.batch_size)
            .options(**self.options)
        )


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.shelfrank.jdbc.url``.

    If that is unset, a local session falls back to an embedded in-memory Derby database that is dropped on
    exit. The fallback is local-only because cluster executors cannot reach an embedded database.
    """
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    if url := options.pop("url", None):
        yield Database(spark, url, options)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )

    java = spark._jvm.java
    for name, value in _DERBY_PROPERTIES.items():
        java.lang.System.setProperty(name, value)
    url = f"jdbc:derby:memory:shelfrank_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an error.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
