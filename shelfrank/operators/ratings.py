"""Filters, aggregations and updates for the ratings table.

A rating of 0 means "read, but not scored". It is included everywhere unless a job applies
:func:`filter_nonzero_ratings`. Repeated ratings of a book by the same user are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import all_not_null, nulls_last, event_order_key
from shelfrank.functions.scores import rounded_mean, stars_to_rating
from shelfrank.operators.merge import upsert_rows
from shelfrank.operators.ranking import number_rows, top_k
from shelfrank.schemas import PAIR

# Minimum number of rating rows for a book to be eligible for ALS recommendations.
MIN_RATINGS = 25
WORKING_SET_ROWS = 5000
SAMPLE_SIZE = 20
SAMPLE_SEED = 42
MIN_STARS, MAX_STARS = 1, 5


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, book and rating."""
    return ratings.filter(all_not_null("user_id", "book_id", "rating"))


def filter_nonzero_ratings(ratings: DataFrame) -> DataFrame:
    """Keep complete rows with a non-zero rating."""
    return filter_complete_ratings(ratings).filter(F.col("rating") != 0)


def get_earliest_ratings(ratings: DataFrame, n: int = WORKING_SET_ROWS) -> DataFrame:
    """Return the first ``n`` non-zero ratings in load order. Rows added later have no ``seq`` and sort last."""
    return (
        filter_nonzero_ratings(ratings)
        .orderBy(*nulls_last("seq", *PAIR, "rating"))
        .limit(n)
    )


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Count the ratings per user or book as ``n_ratings``."""
    return (
        filter_complete_ratings(ratings)
        .groupBy(key)
        .agg(F.count("*").alias("n_ratings"))
    )


def compute_book_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` for each rated book."""
    totals = F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    return filter_complete_ratings(ratings).groupBy("book_id").agg(*totals)


def with_mean_and_eligibility(
    totals: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Add ``avg_rating`` and ``eligible`` to the output of :func:`compute_book_totals`."""
    return totals.withColumns(
        {
            "avg_rating": F.col("rating_sum") / F.col("n_ratings"),
            "eligible": F.col("n_ratings") >= min_ratings,
        }
    )


def compute_pair_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``mean_rating``, rounded to two decimal places, for each user-book pair."""
    mean = rounded_mean(F.sum("rating"), F.count("*"))
    return (
        filter_complete_ratings(ratings)
        .groupBy(PAIR)
        .agg(F.count("*").alias("n_rows"), mean.alias("mean_rating"))
    )


def sole_rater() -> Column:
    """Aggregate a book's rows to its rater if it has exactly one, otherwise null."""
    return F.when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
        "sole_rater"
    )


def sample_users(
    users: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``n`` rows from a table with one row per user, numbered in ``draw``.

    The sample depends only on the ids and the seed, never on row order or partitioning.
    """
    seeded_hash = F.md5(F.concat(F.lit(f"{seed}:"), "user_id"))
    return top_k(users, [seeded_hash, "user_id"], n, "draw")


def build_id_dictionary(entities: DataFrame, *keys: str) -> DataFrame:
    """Add a contiguous 0-based ``idx`` to a table with one row per id.

    Indices are assigned in id order, so they are unique and the same set of ids always gets the same indices.
    """
    return number_rows(entities, keys, "idx").withColumn(
        "idx", F.col("idx").cast("int")
    )


def candidate_set_sizes(ratings: DataFrame) -> DataFrame:
    """Count each recommender's candidate books for each rater.

    With A the rater's books and B the books rated by other users, the candidates are B for ALS, B - A for
    its unseen variant, and the symmetric difference of A and B for collaborative filtering.
    B is all rated books except those rated only by this user, so counts are sufficient and
    no cross join of raters with the catalog is needed.
    """
    complete_ratings = filter_complete_ratings(ratings)
    user_totals = complete_ratings.groupBy("user_id").agg(
        F.count("*").alias("own_rows"), F.count_distinct("book_id").alias("own_books")
    )
    books = complete_ratings.groupBy("book_id").agg(
        F.count("*").alias("n_rows"), sole_rater()
    )
    exclusive_counts = books.groupBy(F.col("sole_rater").alias("user_id")).agg(
        F.count("*").alias("private")
    )
    global_totals = books.agg(
        F.struct(F.sum("n_rows").alias("rows"), F.count("*").alias("books"))
    ).scalar()

    counts = (
        user_totals.join(exclusive_counts, "user_id", "left")
        .fillna(0, ["private"])
        .withColumn("everyone", global_totals)
    )
    n_unseen = F.col("everyone.books") - F.col("own_books")
    return counts.select(
        "user_id",
        "own_rows",
        (F.col("everyone.rows") - F.col("own_rows")).alias("other_rows"),
        "own_books",
        (F.col("everyone.books") - F.col("private")).alias("als_candidates"),
        n_unseen.alias("unseen_candidates"),
        (n_unseen + F.col("private")).alias("cf_candidates"),
    )


def _is_valid_rating() -> Column:
    return all_not_null("user_id", "book_id", "stars") & F.col("stars").between(
        MIN_STARS, MAX_STARS
    )


def is_invalid_rating() -> Column:
    """Check for a ``rate`` action that lacks an id or a valid number of stars."""
    return (F.col("action") == "rate") & ~_is_valid_rating()


def get_latest_rate_actions(actions: DataFrame) -> DataFrame:
    """Return the order key and stars of each user-book pair's latest valid ``rate`` action as ``last``.

    Two results can be merged by taking the maximum of ``last`` per pair.
    """
    valid_actions = actions.filter((F.col("action") == "rate") & _is_valid_rating())
    return valid_actions.groupBy(PAIR).agg(
        F.max(F.struct(event_order_key("event_id").alias("at"), "stars")).alias("last")
    )


def to_star_ratings(latest_actions: DataFrame) -> DataFrame:
    """Convert the output of :func:`get_latest_rate_actions` to a ``rating`` per user-book pair."""
    return latest_actions.select(
        *PAIR, stars_to_rating(F.col("last.stars")).alias("rating")
    )


def get_latest_star_ratings(actions: DataFrame) -> DataFrame:
    """Return the ``rating`` from each user-book pair's latest valid ``rate`` action. Supports streaming input."""
    return to_star_ratings(get_latest_rate_actions(actions))


def merge_star_ratings(ratings: DataFrame, actions: DataFrame) -> DataFrame:
    """Upsert each user-book pair's latest rating: update all matching rows, or insert one with a null ``seq``."""
    return upsert_rows(ratings, get_latest_star_ratings(actions), PAIR)
