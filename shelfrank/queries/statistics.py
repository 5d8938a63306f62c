"""Aggregation, sampling, approximate statistics and data quality queries over the site's tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import audits, components, ratings, sketches
from shelfrank.queries.common_sql import WITH_TABLES, rescaled_scores_sql
from shelfrank.recommenders import popular, stored
from shelfrank.schemas import PAIR, TABLE_KEYS
from shelfrank.session import run_concurrently
from shelfrank.sources.site import Site
from shelfrank.sources.warehouse import Warehouse


def book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating count, sum and mean, and whether it has enough ratings to be recommended."""
    return ratings.with_mean_and_eligibility(
        ratings.compute_book_totals(Site(spark, data_dir)["ratings"])
    )


BOOK_STATS_SQL = f"""{WITH_TABLES}
SELECT book_id, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum, avg(rating) AS avg_rating,
       count(*) >= 25 AS eligible
FROM rated GROUP BY book_id
"""


def pair_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating for each user-book pair."""
    return ratings.compute_pair_means(Site(spark, data_dir)["ratings"])


PAIR_MEAN_RATINGS_SQL = f"""{WITH_TABLES}
SELECT user_id, book_id, count(*) AS n_rows, round_even(100 * sum(rating) / count(*), 0) / 100 AS mean_rating
FROM rated GROUP BY ALL
"""


def first_nonzero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 non-zero ratings in load order, the subset the site uses for fast responses."""
    return ratings.get_earliest_ratings(Site(spark, data_dir)["ratings"])


FIRST_NONZERO_RATINGS_SQL = f"""{WITH_TABLES}
SELECT * FROM rated WHERE rating <> 0 ORDER BY seq LIMIT 5000
"""


def sample_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of 20 raters, regardless of their rating counts."""
    return ratings.sample_users(
        ratings.count_ratings(Site(spark, data_dir)["ratings"], "user_id")
    )


SAMPLE_RATERS_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY md5('42:' || user_id), user_id)::INT AS draw, user_id, count(*) AS n_ratings
FROM rated GROUP BY user_id QUALIFY draw <= 20
"""


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recommender's candidate books per rater."""
    return ratings.candidate_set_sizes(Site(spark, data_dir)["ratings"])


CANDIDATE_COUNTS_SQL = f"""{WITH_TABLES},
audiences AS (SELECT book_id, count(DISTINCT user_id) AS n_raters FROM rated GROUP BY book_id),
own AS (
    SELECT user_id, count(*) AS own_rows, count(DISTINCT book_id) AS own_books,
           count(DISTINCT book_id) FILTER (n_raters = 1) AS private, (SELECT count(*) FROM audiences) AS n_books
    FROM rated JOIN audiences USING (book_id) GROUP BY user_id
)
SELECT user_id, own_rows, (SELECT count(*) FROM rated) - own_rows AS other_rows, own_books,
       n_books - private AS als_candidates, n_books - own_books AS unseen_candidates,
       n_books - own_books + private AS cf_candidates
FROM own
"""


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return dictionaries that map each rater and each rated book to a unique integer index."""
    ratings_df = Site(spark, data_dir)["ratings"]
    target = Warehouse.in_scratch(spark)

    def write_dictionary(side: str) -> DataFrame:
        key = f"{side}_id"
        table = target.table(f"{side}_dictionary")
        table.replace(
            ratings.build_id_dictionary(ratings.count_ratings(ratings_df, key), key)
        )
        return table.read().select(
            F.lit(side).alias("side"), F.col(key).alias("id"), "n_ratings", "idx"
        )

    users, books = run_concurrently(
        spark, partial(write_dictionary, "user"), partial(write_dictionary, "book")
    )
    return users.union(books)


ID_DICTIONARIES_SQL = f"""{WITH_TABLES}
SELECT side, id, count(*) AS n_ratings, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS idx
FROM (SELECT 'user' AS side, user_id AS id FROM rated UNION ALL SELECT 'book', book_id FROM rated) GROUP BY side, id
"""


def rescale_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale stored scores so the table's maximum is 10, keeping the original as ``old_score``."""
    recs = Site(spark, data_dir)["stored_recs"]
    return stored.rescale(
        recs.select(*PAIR, F.col("score").alias("old_score"), "score")
    )


RESCALE_STORED_SCORES_SQL = f"""{WITH_TABLES}
SELECT * FROM {rescaled_scores_sql("recs")}
"""


def pinned_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually curated home page list with the computed popularity ranking."""
    site = Site(spark, data_dir)
    return popular.pinned_drift(site["pinned_books"], site["ratings"])


PINNED_LIST_DRIFT_SQL = f"""{WITH_TABLES}
SELECT book_id, score, rank,
       CASE WHEN pinned.book_id IS NULL THEN 'add' WHEN rank <= 10 THEN 'keep' ELSE 'drop' END AS status
FROM popularity FULL JOIN pinned USING (book_id) WHERE rank <= 10 OR pinned.book_id IS NOT NULL
"""


def pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current rating, stored score and row counts for each user-book pair in the action feed."""
    site = Site(spark, data_dir)
    return audits.compute_pair_stats(
        site["reader_actions"], site["ratings"], site["stored_recs"], site["carts"]
    )


PAIR_LOOKUP_SQL = f"""{WITH_TABLES}
SELECT user_id, book_id, coalesce(r.n, 0) AS n_rating_rows, coalesce(c.n, 0) AS n_cart_rows, rating, score
FROM (SELECT DISTINCT user_id, book_id FROM pair_actions)
LEFT JOIN (SELECT user_id, book_id, count(*) AS n, max(rating) AS rating FROM all_ratings GROUP BY ALL) r
    USING (user_id, book_id)
LEFT JOIN (SELECT user_id, book_id, count(*) AS n FROM cart GROUP BY ALL) c USING (user_id, book_id)
LEFT JOIN (SELECT user_id, book_id, max(score) AS score FROM recs GROUP BY ALL) USING (user_id, book_id)
"""


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the five mutable tables and report whether their rows conflict."""
    site = Site(spark, data_dir)
    return audits.find_duplicate_keys({name: site[name] for name in TABLE_KEYS})


REPEATED_KEY_AUDIT_SQL = f"""{WITH_TABLES},
paired AS (
    SELECT 'ratings' AS table_name, user_id, book_id, [rating::VARCHAR] AS rest FROM all_ratings
    UNION ALL SELECT 'stored_recs', user_id, book_id, [score::VARCHAR] FROM recs
    UNION ALL SELECT 'carts', user_id, book_id, [] FROM cart
),
keyed AS (
    SELECT * FROM paired WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    UNION ALL SELECT 'readers', user_id, NULL, [location, age::VARCHAR] FROM readers WHERE user_id IS NOT NULL
    UNION ALL SELECT 'books', NULL, book_id, [title, author, pub_year::VARCHAR, publisher, image_s, image_m, image_l]
        FROM listed WHERE book_id IS NOT NULL
)
SELECT table_name, user_id, book_id, count(*) AS n_rows, count(DISTINCT rest) AS n_variants
FROM keyed GROUP BY ALL HAVING count(*) > 1
"""


def dangling_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to reader and book IDs that are missing or pending deletion."""
    site = Site(spark, data_dir)
    tables = {name: site[name] for name in ("ratings", "stored_recs", "carts")}
    return audits.find_orphaned_ids(
        tables,
        site["readers"],
        site["books"],
        site["reader_actions"],
        site["catalog_changes"],
    )


DANGLING_REFERENCE_AUDIT_SQL = f"""{WITH_TABLES},
used AS (
    SELECT 'ratings' AS table_name, user_id, book_id FROM all_ratings
    UNION ALL SELECT 'stored_recs', user_id, book_id FROM recs
    UNION ALL SELECT 'carts', user_id, book_id FROM cart
),
judged AS (
    SELECT table_name, 'user_id' AS column_name, user_id AS id,
           CASE WHEN (user_id IN (SELECT user_id FROM readers)) IS NOT TRUE THEN 'missing'
                WHEN user_id IN (SELECT user_id FROM actions WHERE action = 'delete_reader') THEN 'deleted'
           END AS reason
    FROM used
    UNION ALL
    SELECT table_name, 'book_id', book_id,
           CASE WHEN (book_id IN (SELECT book_id FROM listed)) IS NOT TRUE THEN 'missing'
                WHEN book_id IN (SELECT book_id FROM changes WHERE action = 'delete_book') THEN 'deleted' END
    FROM used
)
SELECT *, count(*) AS n_rows FROM judged WHERE id IS NOT NULL AND reason IS NOT NULL GROUP BY ALL
"""


def co_reading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of raters linked by shared books. Recommenders cannot serve small components."""
    return components.co_reading_groups(Site(spark, data_dir)["ratings"])


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of raters, books and pairs, overall and for zero and non-zero ratings."""
    return sketches.profile_ratings(Site(spark, data_dir)["ratings"])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per book and per rater, to assess skew and the 25-rating threshold."""
    return sketches.activity_quantiles(Site(spark, data_dir)["ratings"])


def approx_co_reader_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters contributing to each user's also-read list."""
    site = Site(spark, data_dir)
    return sketches.estimate_co_reader_reach(site["stored_recs"], site["ratings"])
