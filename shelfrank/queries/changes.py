"""Queries that apply an entire feed to a materialized copy of a table and return the updated table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import changing, modelling
from shelfrank.queries.common_sql import (
    MERGED_RATINGS,
    POSTED_RATINGS,
    VIEWED_RECS,
    WITH_TABLES,
)
from shelfrank.sources.site import Site
from shelfrank.sources.warehouse import Warehouse

_BATCH = "whole-feed"

SIGNUPS = """
signups AS (
    SELECT user_id, 'China' AS location, 20 AS age, ts, event_id FROM actions
    WHERE action = 'register' AND user_id IS NOT NULL
)"""

ADDITIONS = """
additions AS (
    SELECT book_id, title, author, 2018 AS pub_year, publisher, cover AS image_s, cover AS image_m,
           cover AS image_l, ts, change_id
    FROM (SELECT *, 'http://covers.example/none.jpg' AS cover FROM changes)
    WHERE action = 'add_book' AND book_id IS NOT NULL
)"""

REPLAYED_CART = """
kept AS (
    SELECT * FROM cart ANTI JOIN (SELECT * FROM pair_actions WHERE action = 'cart_remove') USING (user_id, book_id)
),
last_cart_action AS (
    SELECT * FROM pair_actions WHERE action IN ('cart_add', 'cart_remove')
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY ts DESC, event_id DESC) = 1
),
replayed_cart AS (
    SELECT * FROM kept
    UNION ALL
    SELECT user_id, book_id FROM last_cart_action ANTI JOIN kept USING (user_id, book_id) WHERE action = 'cart_add'
)"""


def _apply_change(
    spark: SparkSession, data_dir: str, change: changing.Change
) -> DataFrame:
    site = Site(spark, data_dir)
    return change.apply(
        site[change.feed], Warehouse.trial_copy(site, change.table), _BATCH
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings after upserting the feed's star ratings by user and book."""
    site = Site(spark, data_dir)
    return changing.upsert_ratings(
        site["reader_actions"], Warehouse.trial_copy(site, "ratings"), _BATCH
    )


UPSERT_RATINGS_SQL = f"{WITH_TABLES}, {MERGED_RATINGS} SELECT * FROM merged_ratings"


def apply_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scores after applying the feed's views, truncating to whole points as the site does."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "stored_recs")
    return changing.apply_views(site["reader_actions"], site["books"], target, _BATCH)


APPLY_VIEWS_SQL = f"{WITH_TABLES}, {VIEWED_RECS} SELECT user_id, book_id, whole_points AS score FROM viewed_recs"


def apply_views_half_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scores after adding half a point per view, capped at 10."""
    site = Site(spark, data_dir)
    target = Warehouse.trial_copy(site, "stored_recs")
    return changing.apply_views(
        site["reader_actions"], site["books"], target, _BATCH, whole_points=False
    )


APPLY_VIEWS_HALF_POINT_SQL = f"""{WITH_TABLES}, {VIEWED_RECS}
SELECT user_id, book_id, half_points AS score FROM viewed_recs
"""


def add_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts after applying the feed's additions, skipping user-book pairs that already exist."""
    return _apply_change(spark, data_dir, changing.ADD_TO_CART)


ADD_TO_CART_SQL = f"""{WITH_TABLES}
SELECT * FROM cart
UNION ALL
SELECT DISTINCT user_id, book_id FROM pair_actions ANTI JOIN cart USING (user_id, book_id) WHERE action = 'cart_add'
"""


def remove_from_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts after applying the feed's removals."""
    return _apply_change(spark, data_dir, changing.REMOVE_FROM_CART)


REMOVE_FROM_CART_SQL = f"{WITH_TABLES}, {REPLAYED_CART} SELECT * FROM kept"


def replay_cart_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts after replaying the feed's additions and removals in event-time order."""
    return _apply_change(spark, data_dir, changing.REPLAY_CARTS)


REPLAY_CART_ACTIONS_SQL = f"{WITH_TABLES}, {REPLAYED_CART} SELECT * FROM replayed_cart"


def register_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readers after inserting the feed's sign-ups with the site's default location and age."""
    return _apply_change(spark, data_dir, changing.REGISTER_READERS)


REGISTER_READERS_SQL = f"""{WITH_TABLES}, {SIGNUPS}
SELECT * FROM readers UNION ALL SELECT user_id, location, age FROM signups
"""


def update_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readers after applying the feed's profile edits, using the latest non-null value of each field."""
    return _apply_change(spark, data_dir, changing.UPDATE_READERS)


def _edited_readers_sql(source: str, condition: str) -> str:
    return f"""
SELECT user_id,
       coalesce((SELECT a.location FROM actions a
                 WHERE a.user_id = r.user_id AND action IN ('edit_profile', 'edit_location')
                   AND a.location IS NOT NULL AND {condition} ORDER BY a.ts DESC, a.event_id DESC LIMIT 1),
                location) AS location,
       coalesce((SELECT a.age FROM actions a
                 WHERE a.user_id = r.user_id AND action = 'edit_profile'
                   AND a.age IS NOT NULL AND {condition} ORDER BY a.ts DESC, a.event_id DESC LIMIT 1), age) AS age
FROM {source} r
"""


UPDATE_READERS_SQL = WITH_TABLES + _edited_readers_sql("readers", "true")


def delete_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readers after applying the feed's deletions. Deletes do not cascade to other tables."""
    return _apply_change(spark, data_dir, changing.DELETE_READERS)


DELETE_READERS_SQL = """
SELECT * FROM readers ANTI JOIN (SELECT user_id FROM reader_actions WHERE action = 'delete_reader') USING (user_id)
"""


def replay_account_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readers after replaying the feed's sign-ups, edits and deletions in event-time order."""
    return _apply_change(spark, data_dir, changing.REPLAY_ACCOUNTS)


_AFTER_SIGNUP = (
    "(r.ts IS NULL OR a.ts > r.ts OR (a.ts = r.ts AND a.event_id > r.event_id))"
)

REPLAY_ACCOUNT_ACTIONS_SQL = f"""{WITH_TABLES}, {SIGNUPS},
survivors AS (
    SELECT * FROM (SELECT * FROM readers UNION ALL BY NAME SELECT * FROM signups) r
    WHERE NOT EXISTS (FROM actions a WHERE a.user_id = r.user_id AND action = 'delete_reader' AND {_AFTER_SIGNUP})
)
{_edited_readers_sql("survivors", _AFTER_SIGNUP)}
"""


def add_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after inserting the feed's new books with the default year and a placeholder cover."""
    return _apply_change(spark, data_dir, changing.ADD_BOOKS)


ADD_BOOKS_SQL = f"""{WITH_TABLES}, {ADDITIONS}
SELECT * FROM listed UNION ALL SELECT * EXCLUDE (ts, change_id) FROM additions
"""


def delete_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying the feed's deletions. Deletes do not cascade to other tables."""
    return _apply_change(spark, data_dir, changing.DELETE_BOOKS)


DELETE_BOOKS_SQL = f"""{WITH_TABLES}
SELECT * FROM listed ANTI JOIN (SELECT book_id FROM changes WHERE action = 'delete_book') USING (book_id)
"""


def replay_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after replaying the feed's additions and deletions in event-time order."""
    return _apply_change(spark, data_dir, changing.REPLAY_CATALOG)


REPLAY_CATALOG_CHANGES_SQL = f"""{WITH_TABLES}, {ADDITIONS}
SELECT * EXCLUDE (ts, change_id) FROM (SELECT * FROM listed UNION ALL BY NAME SELECT * FROM additions) b
WHERE NOT EXISTS (
    FROM changes c WHERE c.book_id = b.book_id AND action = 'delete_book'
      AND (b.ts IS NULL OR c.ts > b.ts OR (c.ts = b.ts AND c.change_id > b.change_id))
)
"""


def parse_rating_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posted payloads into rating rows. Malformed lines are quarantined."""
    return modelling.accept_posts(
        Site(spark, data_dir)["rating_posts"], Warehouse.in_scratch(spark)
    )


PARSE_RATING_POSTS_SQL = f"WITH {POSTED_RATINGS} SELECT * FROM posted"
