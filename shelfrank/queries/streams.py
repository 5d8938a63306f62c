"""Queries that replay an event log as a stream of micro-batches and return the stream's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.carts import ADD, REMOVE
from shelfrank.operators.merge import union_by_name
from shelfrank.operators.skew import choose_task_count
from shelfrank.plans.modelling import posted_table, saved_model
from shelfrank.queries.changes import (
    APPLY_VIEWS_HALF_POINT_SQL,
    REPLAY_ACCOUNT_ACTIONS_SQL,
    REPLAY_CATALOG_CHANGES_SQL,
    REPLAYED_CART,
    SIGNUPS,
)
from shelfrank.queries.common_sql import (
    MERGED_RATINGS,
    POSTED_RATINGS,
    VIEWED_RECS,
    WITH_TABLES,
    also_read_lists,
)
from shelfrank.recommenders.als.serving import best_books
from shelfrank.sources.feeds import replay_feed
from shelfrank.sources.site import Site
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming import recommendations, tables
from shelfrank.streaming.runner import Runner, await_streams


def _create_stateful_runner(target: Warehouse, event_log: DataFrame) -> Runner:
    """Create a runner whose state partition count is based on the size of the event log."""
    return Runner(target, state_partitions=choose_task_count(event_log))


def stream_site_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ratings, browsing scores, carts and sign-ups from the reader action stream."""
    site = Site(spark, data_dir)
    output_tables = ("ratings", "stored_recs", "carts", "readers")
    target = Warehouse.trial_copy(site, *output_tables, "books")
    actions = replay_feed(site, "reader_actions").filter(
        F.col("action").isin("rate", "view", ADD, REMOVE, "register")
    )
    await_streams(tables.start_site_stream(actions, None, Runner(target)))
    output_dfs = [
        target.read(name).withColumn("table_name", F.lit(name))
        for name in output_tables
    ]
    return union_by_name(*output_dfs).select(
        "table_name", "user_id", "book_id", "rating", "score", "location", "age"
    )


STREAM_SITE_ACTIONS_SQL = f"""{WITH_TABLES}, {MERGED_RATINGS}, {VIEWED_RECS}, {REPLAYED_CART}, {SIGNUPS}
SELECT 'ratings' AS table_name, user_id, book_id, rating FROM merged_ratings
UNION ALL BY NAME SELECT 'stored_recs' AS table_name, user_id, book_id, whole_points AS score FROM viewed_recs
UNION ALL BY NAME SELECT 'carts' AS table_name, * FROM replayed_cart
UNION ALL BY NAME SELECT 'readers' AS table_name, * FROM readers
UNION ALL BY NAME SELECT 'readers' AS table_name, user_id, location, age FROM signups
"""


def stream_view_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment stored scores by 0.5 per view event, processing each event exactly once."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "stored_recs", "books")
    runner = _create_stateful_runner(target, site["reader_actions"])
    await_streams(
        tables.start_half_point_views_stream(
            replay_feed(site, "reader_actions"), runner
        )
    )
    return target.read("stored_recs")


STREAM_VIEW_SCORES_SQL = APPLY_VIEWS_HALF_POINT_SQL


def stream_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the readers table from sign-ups, edits and deletions that may arrive out of order."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "readers")
    await_streams(
        tables.start_accounts_stream(
            replay_feed(site, "reader_actions"), Runner(target)
        )
    )
    return target.read("readers")


STREAM_ACCOUNTS_SQL = REPLAY_ACCOUNT_ACTIONS_SQL


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog from additions and deletions that may arrive out of order."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "books")
    await_streams(
        tables.start_catalog_stream(
            replay_feed(site, "catalog_changes"), Runner(target)
        )
    )
    return target.read("books")


STREAM_CATALOG_SQL = REPLAY_CATALOG_CHANGES_SQL


def stream_book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each book's rating count, mean and eligibility as posted ratings arrive."""
    site = Site(spark, data_dir)
    target = Warehouse.in_scratch(spark)
    runner = _create_stateful_runner(target, site["rating_posts"])
    await_streams(
        recommendations.start_book_stats_stream(
            replay_feed(site, "rating_posts"), site["ratings"], runner
        )
    )
    return recommendations.book_stats(target).read().drop("rating_sum")


STREAM_BOOK_STATS_SQL = f"""{WITH_TABLES}, {POSTED_RATINGS}
SELECT book_id, count(*) AS n_ratings, count(post_id) AS n_posted, avg(rating) AS avg_rating,
       count(*) >= 25 AS eligible
FROM (SELECT * FROM posted UNION ALL BY NAME SELECT * FROM rated) GROUP BY book_id
"""


def stream_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 10 most popular books as incoming star ratings are upserted."""
    site = Site(spark, data_dir)
    target = Warehouse.in_scratch(spark)
    runner = _create_stateful_runner(target, site["reader_actions"])
    await_streams(
        recommendations.start_popular_books_stream(
            replay_feed(site, "reader_actions"), site["ratings"], runner
        )
    )
    return recommendations.popular_books(target).read()


STREAM_POPULAR_BOOKS_SQL = f"""{WITH_TABLES}, {MERGED_RATINGS}
SELECT row_number() OVER (ORDER BY sum(rating) DESC, book_id)::INT AS rank, book_id,
       sum(rating)::BIGINT AS score, count(*) AS n_ratings
FROM merged_ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL
GROUP BY book_id QUALIFY rank <= 10
"""


def stream_also_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of also-read page requests and return the responses."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "stored_recs", "ratings", "books")
    await_streams(
        recommendations.start_precomputed_also_read_stream(
            replay_feed(site, "page_requests"), Runner(target)
        )
    )
    return recommendations.also_read_answers(target).read()


STREAM_ALSO_READ_REQUESTS_SQL = f"""{WITH_TABLES}, {also_read_lists("recs", "all_ratings")}
SELECT request_id, rank, user_id, lists.book_id, score FROM page_requests JOIN lists USING (user_id)
WHERE route = 'guess' AND lists.book_id IN (SELECT book_id FROM listed)
"""


def stream_als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model after each micro-batch of rating posts, then recommend five books per posting user."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "ratings")
    await_streams(
        recommendations.start_model_retraining_stream(
            replay_feed(site, "rating_posts"), Runner(target)
        )
    )
    model = saved_model(target)
    top_recs = best_books(
        model,
        site["books"],
        users=posted_table(target).read().select("user_id").distinct(),
    )
    user_counts = model.users.select("user_id", F.col("n_ratings").alias("user_rows"))
    return top_recs.join(user_counts, "user_id").select(
        "user_id", "rank", "user_rows", "book_id", "prediction"
    )
