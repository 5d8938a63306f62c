"""Offline collaborative filtering jobs that publish to a file or to the stored recommendations table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import normalize_book_ids
from shelfrank.functions.scores import RANKING_SCALE, score_sort_key
from shelfrank.operators.ratings import (
    SAMPLE_SEED,
    SAMPLE_SIZE,
    count_ratings,
    sample_users,
)
from shelfrank.plans.exporting import export_csv
from shelfrank.recommenders import stored, user_cf
from shelfrank.schemas import PAIR
from shelfrank.sources.csv_files import read_recs_csv, write_recs_csv
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.versions import VersionedFolder
from shelfrank.sources.warehouse import Warehouse


def write_sampled_batch(
    ratings: DataFrame,
    target: VersionedFolder,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    recs_per_user: int = user_cf.N_BOOKS,
) -> DataFrame:
    """Write a recommendations file for a sample of raters, then read it back and return it."""
    with scratch_scope(target.spark), target.new_version() as folder:
        sampled_users = materialize(
            sample_users(count_ratings(ratings, "user_id"), sample_size, seed)
        )
        write_recs_csv(
            user_cf.recommend(ratings, recs_per_user, targets=sampled_users), folder
        )
    return read_recs_csv(target.spark, target.latest())


def publish_recs_file(
    folder: str, target: Warehouse, *, keep_history: bool = False
) -> DataFrame:
    """Load a recommendations file such as a sampled batch, rescaled to a maximum of 10, and return the table.

    The file overwrites the stored rows, or is merged into them if ``keep_history`` is set.
    """
    table = target.table("stored_recs")
    new_recs = normalize_book_ids(read_recs_csv(target.spark, folder))
    table.replace(
        stored.merge_fresh(table.read(), new_recs)
        if keep_history
        else stored.rescale(new_recs)
    )
    return table.read()


def rebuild_recs(ratings: DataFrame, target: Warehouse) -> DataFrame:
    """Recompute and overwrite the stored recommendations for all users, rescaled to a maximum of 10."""
    table = target.table("stored_recs")
    # Floating-point summation error must not decide which way a score at a rounding midpoint is rounded.
    stable_score = score_sort_key(F.col("score")) / RANKING_SCALE
    with scratch_scope(target.spark):
        table.replace(
            stored.rescale(
                user_cf.recommend(ratings).select(*PAIR, stable_score.alias("score"))
            )
        )
    return table.read()


def merge_recs(ratings: DataFrame, target: Warehouse) -> DataFrame:
    """Publish new recommendations, preserving the browsing history. Return the rows with their ``status``."""
    table = target.table("stored_recs")
    with scratch_scope(target.spark):
        table.replace(stored.merge_fresh(table.read(), user_cf.recommend(ratings)))
    return target.spark.read.parquet(table.latest())


def refresh_recs_via_files(
    ratings: DataFrame, target: Warehouse, run_id: str = ""
) -> DataFrame:
    """Run the periodic refresh: export the ratings, compute a recommendations file, and reload the table from it.

    Each stage is published atomically under ``run_id``. Restarting a named run skips its completed stages,
    and the old table is served until the last stage completes. Both sets of files stay on disk, so
    they are gzipped.
    """
    spark = target.spark
    recs_files = target.files("recs_csv")
    table = target.table("stored_recs")
    exported = export_csv(
        {"ratings": ratings.drop("seq")}, target.files("ratings_csv"), run_id, "gzip"
    )["ratings"]
    if not recs_files.has(run_id):
        with scratch_scope(spark), recs_files.new_version(run_id) as folder:
            write_recs_csv(
                user_cf.recommend(normalize_book_ids(exported)), folder, "gzip"
            )
    table.replace(read_recs_csv(spark, recs_files.latest(run_id)), run_id)
    return table.read()
