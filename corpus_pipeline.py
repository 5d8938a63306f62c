"""Build an ordered training corpus from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Edge cases (nulls,
duplicates, empty or very large texts, extra columns) are handled as documented by the stage's operator, and empty
input produces empty output. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from shelfrank.llm.corpus import WORD, read_table
from shelfrank.sources.scratch import self_cleaning


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or where no language learned from ``lang`` covers half the words."""
    return language_id.train(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines seen earlier in the corpus, update ``n_chars`` and drop documents this leaves empty."""
    # Nest the input columns in a struct to avoid name collisions with the operator's output columns.
    deduped_df = line_dedup.remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)
    ).select("row.*", "text")
    return filtered_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (similarity >= 0.8 on five-word shingles), keeping the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs).to(docs.schema)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks).to(docs.schema)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order."""
    return mixing.Curriculum(
        docs, mixing.assign_schedules_round_robin(docs)
    ).training_order()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    return _run_stages(read_table(spark, sf_dir, "documents"), len(STAGES), sf_dir)


@self_cleaning
def _run_stages(docs: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages.

    Each intermediate result is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    _, stage = STAGES[n_stages - 1]
    return stage(
        docs.sparkSession,
        _run_stages(docs, n_stages - 1, sf_dir) if n_stages > 1 else docs,
        sf_dir,
    )
