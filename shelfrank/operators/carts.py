"""Shopping carts: contents, totals and updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import all_not_null, happened_after, event_order_key
from shelfrank.functions.scores import book_price
from shelfrank.operators.catalog import with_book_details
from shelfrank.operators.merge import get_rows_to_insert, append_rows, delete_rows
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import PAIR

ADD, REMOVE = "cart_add", "cart_remove"


def get_priced_items(carts: DataFrame, books: DataFrame) -> DataFrame:
    """Return cart rows with title, author and price. All book columns are null for a book not in the catalog."""
    priced_books = books.withColumns(
        {"listed_id": F.col("book_id"), "price": book_price(F.col("pub_year"))}
    )
    user_items = carts.filter(F.col("user_id").isNotNull())
    priced_items = with_book_details(
        user_items, priced_books, ("listed_id", "title", "author", "price"), "left"
    )
    return priced_items.drop("book_id").withColumnRenamed("listed_id", "book_id")


def compute_cart_totals(carts: DataFrame, books: DataFrame) -> DataFrame:
    """Compute each cart's item counts and total price. A book is charged once, at its highest listed price."""
    prices = books.groupBy("book_id").agg(
        F.max(book_price(F.col("pub_year"))).alias("price"),
        F.count("*").alias("n_listings"),
    )
    items = carts.filter(all_not_null(*PAIR))
    return (
        spread_join(items.distinct(), prices, "book_id", "left", skew_of=items)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_books"),
            F.count_if(F.col("n_listings").isNull()).alias("n_unlisted"),
            F.count("price").alias("n_priced"),
            F.coalesce(F.sum("price"), F.lit(0)).alias("total_price"),
        )
    )


def _filter_cart_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    return actions.filter(F.col("action").isin(*action_types) & all_not_null(*PAIR))


def add_items(carts: DataFrame, actions: DataFrame) -> DataFrame:
    """Insert one row for each added user-book pair not already in ``carts``. Removals are ignored."""
    added_pairs = _filter_cart_actions(actions, ADD).select(PAIR).distinct()
    return append_rows(carts, get_rows_to_insert(carts, added_pairs, PAIR))


def remove_items(carts: DataFrame, actions: DataFrame) -> DataFrame:
    """Delete all rows of each removed user-book pair. Additions are ignored."""
    return delete_rows(
        carts, _filter_cart_actions(actions, REMOVE).select(PAIR).distinct(), PAIR
    )


def get_latest_cart_actions(actions: DataFrame) -> DataFrame:
    """Return the latest ``added_at`` and ``removed_at`` per user-book pair. Partial results can be merged with max."""

    def get_latest_order_key(action_type: str) -> Column:
        return F.max(
            F.when(F.col("action") == action_type, event_order_key("event_id"))
        )

    changes = _filter_cart_actions(actions, ADD, REMOVE)
    return changes.groupBy(PAIR).agg(
        get_latest_order_key(ADD).alias("added_at"),
        get_latest_order_key(REMOVE).alias("removed_at"),
    )


def apply_latest_actions(carts: DataFrame, latest_actions: DataFrame) -> DataFrame:
    """Delete the existing rows of pairs with any removal, then ensure a row for pairs whose latest action is an add."""
    has_removal = F.col("removed_at").isNotNull()
    remaining_items = delete_rows(carts, latest_actions.filter(has_removal), PAIR)
    added_pairs = latest_actions.filter(
        happened_after(F.col("added_at"), F.col("removed_at"))
    )
    return append_rows(
        remaining_items,
        added_pairs.filter(has_removal).union(
            get_rows_to_insert(carts, added_pairs.filter(~has_removal), PAIR)
        ),
    )


def replay_actions(carts: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the carts after applying additions and removals in event order."""
    return apply_latest_actions(carts, get_latest_cart_actions(actions))
