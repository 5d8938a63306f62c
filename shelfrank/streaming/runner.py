"""Run streaming queries with idempotent writes to a warehouse.

Spark may replay a micro-batch after a restart. Each write therefore carries a label built from the query ID
and batch ID, and tables skip labels they have already committed. The query ID is stable for the lifetime of
the query's checkpoint, which is stored in the warehouse alongside the tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.merge import union_by_name
from shelfrank.session import session_settings
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.versions import make_label
from shelfrank.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a shared target warehouse and trigger configuration.

    With a trigger ``interval`` such as ``"1 minute"``, queries run indefinitely; otherwise they process the
    available data and stop. No watermark is set, so late events are never dropped. ``state_partitions``
    overrides the session's shuffle partition count when a query first starts.
    """

    target: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def each_once(self, stream_df: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate events by ``id_column`` across all micro-batches."""
        return stream_df.dropDuplicates([id_column])

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch_df, label)`` with each micro-batch's new or updated rows."""
        spark = self.target.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Materialize the batch so its stateful operators run only once, however often it is read.
            with scratch_scope(spark):
                batch_handler(
                    materialize(batch_df, spark),
                    f"{make_label(name, query_id)}-{batch_id}",
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(spark, shuffle_conf):
            return writer.start(
                checkpointLocation=f"{self.target.folder}/checkpoints/{name}"
            )

    def start_together(
        self,
        name: str,
        feeds: Sequence[DataFrame],
        batch_handler: Callable[[list[DataFrame], str], object],
    ) -> StreamingQuery:
        """Union several feeds into one query. ``batch_handler`` receives one DataFrame per feed for each micro-batch."""

        def split_by_feed(batch_df: DataFrame, label: str) -> None:
            batch_handler(
                [
                    batch_df.filter(F.col("_feed") == n).select(feed.columns)
                    for n, feed in enumerate(feeds)
                ],
                label,
            )

        return self.start(
            name,
            union_by_name(
                *(feed.withColumn("_feed", F.lit(n)) for n, feed in enumerate(feeds))
            ),
            split_by_feed,
        )


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
