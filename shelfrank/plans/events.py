"""Apply a batch of reader actions and catalog changes to all of the site's tables.

Batches may arrive out of order and contain duplicate events. The final tables are the same as if each distinct
event had been applied in event-time order, because state tables store what later batches need: the latest change
per key, when each book was listed, and who viewed it when. Only the keys that a batch affects are rewritten.

Every write carries the batch's label, and each step produces the same rows regardless of which of the batch's
other writes have completed. Applying a batch is therefore idempotent, and it can be retried after any interruption.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import all_not_null
from shelfrank.operators import accounts, browsing, carts, catalog, ratings
from shelfrank.operators.as_of import with_latest_event
from shelfrank.operators.merge import (
    append_rows,
    matching_rows,
    union_by_name,
    upsert_rows,
)
from shelfrank.schemas import (
    FLAG,
    LONG,
    PAIR,
    SOURCE_TABLES,
    STORED_RECS_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.warehouse import Warehouse

_VIEWS = build_schema(user_id=TEXT, book_id=TEXT, ts=TIME)
_LISTINGS = build_schema(book_id=TEXT, ts=TIME, change_id=LONG, listed=FLAG)
_SCORES_BEFORE = build_schema(STORED_RECS_SCHEMA, was_stored=FLAG)


def apply_events(
    actions: DataFrame, changes: DataFrame, target: Warehouse, label: str = ""
) -> None:
    """Update ratings, carts, readers, browsing scores and the catalog, and quarantine invalid events."""

    def apply_views_then_catalog() -> None:
        _apply_views(actions, changes, target, label)
        apply_catalog_changes(changes, target, label)

    steps = [
        partial(step, actions, target, label)
        for step in (_apply_ratings, _apply_carts, apply_account_actions)
    ]
    with scratch_scope(target.spark):
        run_concurrently(
            target.spark,
            apply_views_then_catalog,
            *steps,
            partial(_quarantine_invalid_events, actions, changes, target, label),
        )


def apply_account_actions(
    actions: DataFrame, target: Warehouse, label: str = ""
) -> None:
    """Apply sign-ups, edits and deletions. A change never affects an account that was registered after it."""
    events = accounts.filter_account_actions(actions, *accounts.ACCOUNT_ACTIONS)
    inserts = accounts.build_new_accounts(events)
    changes = accounts.get_latest_account_changes(events)
    _replay_changes(
        target, "readers", inserts, changes, accounts.surviving_accounts, label
    )


def apply_catalog_changes(
    changes: DataFrame, target: Warehouse, label: str = ""
) -> None:
    """Apply book additions and deletions. A deletion never removes a book that was added after it."""
    inserts = catalog.build_new_books(changes)
    deletions = catalog.get_latest_deletions(changes)
    _replay_changes(target, "books", inserts, deletions, catalog.surviving_books, label)


def _replay_changes(
    target: Warehouse,
    name: str,
    inserts: DataFrame,
    latest_changes: DataFrame,
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    label: str,
) -> None:
    """Apply inserts and changes. Inserted rows keep ``added_at`` for ordering against changes and deduplication."""
    table = target.stamped_table(name)
    changes = _merge_with_stored_changes(
        target,
        name,
        union_by_name(latest_changes, inserts.select(*table.keys)),
        table.keys,
        label,
    )
    existing = materialize(table.read_if_any(changes))
    new_rows = inserts.join(
        existing.filter(F.col("added_at").isNotNull()),
        [*table.keys, "added_at"],
        "left_anti",
    )
    table.patch(changes, apply_changes(append_rows(existing, new_rows), changes), label)


def _merge_with_stored_changes(
    target: Warehouse, name: str, latest: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Merge a batch's latest changes per key into the state table, column by column, and return the merged rows."""
    state_table = target.table(f"{name}_last_changes", latest.schema.toNullable(), keys)
    max_exprs = [
        F.max(column).alias(column) for column in latest.columns if column not in keys
    ]
    merged = materialize(
        state_table.read_if_any(latest.select(*keys).distinct())
        .unionByName(latest)
        .groupBy(*keys)
        .agg(*max_exprs)
    )
    state_table.patch(merged, merged, label)
    return merged


def _apply_ratings(actions: DataFrame, target: Warehouse, label: str) -> None:
    table = target.table("ratings")
    latest = ratings.to_star_ratings(
        _merge_with_stored_changes(
            target, "ratings", ratings.get_latest_rate_actions(actions), PAIR, label
        )
    )
    table.patch(
        latest, upsert_rows(materialize(table.read_if_any(latest)), latest, PAIR), label
    )


def _apply_carts(actions: DataFrame, target: Warehouse, label: str) -> None:
    table = target.table("carts")
    latest = _merge_with_stored_changes(
        target, "carts", carts.get_latest_cart_actions(actions), PAIR, label
    )
    table.patch(
        latest,
        carts.apply_latest_actions(materialize(table.read_if_any(latest)), latest),
        label,
    )


def _apply_views(
    actions: DataFrame, changes: DataFrame, target: Warehouse, label: str
) -> None:
    """Record views of books that were listed at the time of the view.

    A late-arriving catalog change can make an earlier view valid or invalid. The logged views of every changed
    book are therefore re-evaluated, and a user-book pair left with no valid views has its original rows restored.
    """
    recs = target.table("stored_recs")
    view_log = target.table("view_log", _VIEWS, ["book_id"])
    scores_before = target.table("scores_before_views", _SCORES_BEFORE, PAIR)
    new_views = browsing.reader_views(actions).select(_VIEWS.names)
    listings = catalog.get_listing_events(changes)
    changed_books = listings.select("book_id").distinct()

    timeline = _listing_timeline(new_views, listings, target, label)
    if listings.isEmpty() and timeline.filter("ts IS NOT NULL OR NOT listed").isEmpty():
        # None of these books has ever changed, so any view of a listed book is valid regardless of its timestamp.
        valid_views = matching_rows(new_views, timeline, ["book_id"])
        view_counts = materialize(
            valid_views.distinct().groupBy(PAIR).agg(F.count("*").alias("n_views"))
        )
    else:
        views = materialize(
            new_views.unionByName(view_log.read_if_any(changed_books)).distinct()
        )
        with_listing = with_latest_event(views, timeline, "book_id")
        view_counts = materialize(
            with_listing.groupBy(PAIR).agg(F.count_if("latest.listed").alias("n_views"))
        )
    existing, saved_scores = run_concurrently(
        target.spark,
        lambda: materialize(recs.read_if_any(view_counts)),
        lambda: materialize(scores_before.read_if_any(view_counts)),
    )

    viewed_pairs = view_counts.filter("n_views > 0")
    newly_viewed = viewed_pairs.select(PAIR).join(saved_scores, PAIR, "left_anti")
    scores_before.append(
        newly_viewed.join(existing.withColumn("was_stored", F.lit(True)), PAIR, "left"),
        label,
    )
    to_restore = matching_rows(
        saved_scores,
        matching_rows(view_counts.filter("n_views = 0"), changed_books, ["book_id"]),
        PAIR,
    )
    updated_recs = append_rows(
        browsing.record_views(
            matching_rows(existing, viewed_pairs, PAIR), viewed_pairs
        ),
        to_restore.filter("was_stored"),
    )
    affected_keys = viewed_pairs.select(PAIR).union(to_restore.select(PAIR).distinct())
    run_concurrently(
        target.spark,
        partial(recs.patch, affected_keys, updated_recs, label),
        partial(view_log.append, new_views, label),
    )


def _listing_timeline(
    views: DataFrame, listings: DataFrame, target: Warehouse, label: str
) -> DataFrame:
    """Log the batch's listing events and return the full listing history of the viewed and changed books.

    A book that was listed before its first change has an initial event with a null timestamp.
    """
    listing_log = target.table("listing_log", _LISTINGS, ["book_id"])
    book_ids = materialize(
        views.select("book_id").union(listings.select("book_id")).distinct()
    )
    logged_events = listing_log.read_if_any(book_ids)
    listed_books = (
        target.table("books")
        .read_if_any(book_ids)
        .select("book_id", F.lit(True).alias("listed"))
        .distinct()
    )
    timeline = materialize(
        union_by_name(
            logged_events,
            listings,
            listed_books.join(logged_events, "book_id", "left_anti"),
        )
    )
    initial_events = matching_rows(
        timeline.filter(F.col("ts").isNull()).distinct(),
        listings.select("book_id").distinct(),
        ["book_id"],
    )
    listing_log.append(listings.unionByName(initial_events), label)
    return timeline


def _quarantine_invalid_events(
    actions: DataFrame, changes: DataFrame, target: Warehouse, label: str
) -> None:
    """Deduplicate and quarantine events with a missing required id or an invalid star rating."""
    action = F.col("action")
    missing_pair_key = action.isin("view", carts.ADD, carts.REMOVE) & ~all_not_null(
        *PAIR
    )
    missing_user_id = action.isin(*accounts.ACCOUNT_ACTIONS) & F.col("user_id").isNull()
    invalid_by_feed = {
        "reader_actions": actions.filter(
            missing_pair_key | missing_user_id | ratings.is_invalid_rating()
        ),
        "catalog_changes": changes.filter(F.col("book_id").isNull()),
    }
    for feed, events in invalid_by_feed.items():
        schema = SOURCE_TABLES[feed]
        target.quarantine(feed, schema, schema.names[:1]).append_new(
            events.select(schema.names).distinct(), label
        )
