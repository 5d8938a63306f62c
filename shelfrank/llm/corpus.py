"""Shared utilities for corpus operators: word patterns, document ID handling and staged execution."""

from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.ranking import top_k_per_key
from shelfrank.session import session_settings
from shelfrank.sources.scratch import Job, P, materialize, self_cleaning

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its upstream shuffle files and read it back."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def staged_job(job: Job[P]) -> Job[P]:
    """Decorate a job to clean up its intermediate tables and shuffle files, leaving only its result on disk."""

    @wraps(job)
    def wrapper(df: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return self_cleaning(job)(df, *args, **kwargs)

    return wrapper


def with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame that grows with the corpus and is joined to its texts.

    The hint prevents a broadcast, so sample runs use the same plan as the full job, and avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as expected by operators that compare documents.

    Rows with a null ID cannot be referenced and are dropped. For duplicate IDs, the row with the
    lexicographically greatest text is kept. Only IDs are shuffled unless duplicates exist.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    nested = valid_docs.select("doc_id", F.struct("*").alias("row"))
    return top_k_per_key(
        nested, ["doc_id"], [F.desc_nulls_last("row.text"), F.to_json("row")], 1
    ).select("row.*")


def nest_passthrough_columns(
    docs: DataFrame, *input_cols: str, replaced: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``doc_id`` and ``input_cols``, nesting the remaining columns in the ``carried`` struct.

    ``carried`` has ``doc_id`` as its first field and excludes the ``replaced`` columns, which the caller overwrites.
    """
    passthrough_cols = docs.drop("doc_id", *input_cols, *replaced).columns
    escaped_cols = ["`" + name.replace("`", "``") + "`" for name in passthrough_cols]
    return docs.select(
        F.col("doc_id").cast("long"),
        *input_cols,
        F.struct("doc_id", *escaped_cols).alias("carried"),
    )
