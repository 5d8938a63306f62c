"""Catalog lookups and updates. A book id may have several rows with different details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import happened_after, event_order_key
from shelfrank.functions.scores import rating_to_stars
from shelfrank.operators.merge import append_rows, delete_rows, matching_rows
from shelfrank.operators.ranking import first_per_key
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import PAIR

# Columns displayed for each book in a list view.
BOOK_SUMMARY_COLUMNS = ("title", "author", "image_m")

# Defaults for the fields that the admin's add-book form does not include.
DEFAULT_YEAR = 2018
PLACEHOLDER_COVER = "http://covers.example/none.jpg"


def with_book_details(
    df: DataFrame,
    books: DataFrame,
    detail_columns: Sequence[str] = BOOK_SUMMARY_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every catalog row for its book. A left join keeps books that are not in the catalog."""
    joined = spread_join(
        df, books.select("book_id", *detail_columns), "book_id", how, right_repeats=True
    )
    return joined.select(*df.columns, *detail_columns)


def filter_to_catalog(df: DataFrame, books: DataFrame) -> DataFrame:
    """Return the rows whose book is in the catalog. Duplicate catalog entries do not multiply rows."""
    return matching_rows(df, books.select("book_id").distinct(), ["book_id"])


def get_books_by_ids(books: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the summary columns of every catalog row whose id is in ``ids``."""
    return matching_rows(
        books.select("book_id", *BOOK_SUMMARY_COLUMNS),
        ids.select("book_id").distinct(),
        ["book_id"],
    )


def get_rating_history(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return every user's ratings with book details, which are null for a book not in the catalog."""
    user_ratings = ratings.filter(F.col("user_id").isNotNull())
    return with_book_details(
        user_ratings, books, ("title", "author", "pub_year", "image_m"), "left"
    )


def build_book_pages(
    views: DataFrame, books: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add one catalog row and the viewer's own ``stars`` to each view of a book in the catalog.

    ``stars`` is 0 for an anonymous viewer and null for a reader who has not rated the book.
    """
    detail_columns = ["title", "pub_year", "author", "image_m"]
    user_ratings = ratings.groupBy(PAIR).agg(F.max("rating").alias("rating"))
    pages = spread_join(
        views,
        first_per_key(books.select("book_id", *detail_columns), "book_id"),
        "book_id",
    )
    stars = F.when(F.col("user_id").isNull(), 0).otherwise(
        rating_to_stars(F.col("rating"))
    )
    pages_with_ratings = spread_join(pages, user_ratings, PAIR, "left", skew_of=views)
    return pages_with_ratings.select(
        *views.columns, *detail_columns, stars.alias("stars")
    )


def _filter_changes(changes: DataFrame, action: str) -> DataFrame:
    return changes.filter((F.col("action") == action) & F.col("book_id").isNotNull())


def get_listing_events(changes: DataFrame) -> DataFrame:
    """Return each addition and deletion, with a ``listed`` flag that is true for additions."""
    events = changes.filter(
        F.col("action").isin("add_book", "delete_book") & F.col("book_id").isNotNull()
    )
    return events.select(
        "book_id", "ts", "change_id", (F.col("action") == "add_book").alias("listed")
    )


def build_new_books(
    changes: DataFrame, cover_url: str = PLACEHOLDER_COVER
) -> DataFrame:
    """Build one catalog row per distinct addition, with its event order key in ``added_at``."""
    additions = _filter_changes(changes, "add_book").withColumn(
        "added_at", event_order_key("change_id")
    )
    image_defaults: dict[str, Column] = dict.fromkeys(
        ("image_s", "image_m", "image_l"), F.lit(cover_url)
    )
    new_books = additions.select(
        "book_id", "title", "author", "publisher", "added_at"
    ).distinct()
    return new_books.withColumns({"pub_year": F.lit(DEFAULT_YEAR), **image_defaults})


def add_books(
    books: DataFrame, changes: DataFrame, cover_url: str = PLACEHOLDER_COVER
) -> DataFrame:
    """Append every added book, even if its id already exists."""
    return append_rows(books, build_new_books(changes, cover_url))


def get_latest_deletions(changes: DataFrame) -> DataFrame:
    """Return the event order key of each book's latest deletion as ``deleted_at``."""
    deletions = _filter_changes(changes, "delete_book")
    return deletions.groupBy("book_id").agg(
        F.max(event_order_key("change_id")).alias("deleted_at")
    )


def delete_books(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove all rows of every deleted id. Deletes do not cascade to ratings, recommendations or carts."""
    return delete_rows(books, get_latest_deletions(changes), ["book_id"])


def surviving_books(books: DataFrame, deletions: DataFrame) -> DataFrame:
    """Drop the rows added before their book's latest deletion. A null ``added_at`` sorts before every deletion."""
    joined = spread_join(books, deletions, "book_id", "left")
    return joined.filter(
        ~happened_after(F.col("deleted_at"), F.col("added_at"))
    ).select(books.columns)


def replay_catalog_changes(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the catalog after applying additions and deletions in event order."""
    all_books = books.unionByName(build_new_books(changes), allowMissingColumns=True)
    return surviving_books(all_books, get_latest_deletions(changes)).select(
        books.columns
    )
