"""Streaming sources for event feeds, which arrive as Parquet files in a landing folder."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ids import normalize_book_ids
from shelfrank.schemas import SOURCE_TABLES
from shelfrank.sources import files
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.site import Site

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed ``name`` as a stream, applying its declared schema and normalizing book IDs."""
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return normalize_book_ids(reader.parquet(folder))


def replay_feed(site: Site, name: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a logged feed as a stream of roughly equal micro-batches, ordered by ID (arrival order)."""
    log_df = site.raw(name)
    landing_dir = new_scratch_path(site.spark)
    id_column = F.col(log_df.columns[0])
    quantiles = [n / n_batches for n in range(n_batches)]
    lower_bounds = log_df.agg(F.percentile_approx(id_column, quantiles)).first()[0] or [
        None
    ]
    for start, end in pairwise([None, *lower_bounds[1:], None]):
        batch_df = log_df if start is None else log_df.filter(id_column >= start)
        (batch_df if end is None else batch_df.filter(id_column < end)).write.mode(
            "append"
        ).parquet(landing_dir)
    n_files = len(files.glob(site.spark, f"{landing_dir}/*.parquet"))
    return read_feed(site.spark, landing_dir, name, math.ceil(n_files / n_batches))
