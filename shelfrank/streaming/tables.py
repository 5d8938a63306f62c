"""Streaming jobs that incrementally update the site's tables.

Each job converges to the same state as applying its events in event-time order, regardless of batch
boundaries, late arrivals or duplicate deliveries; see :mod:`shelfrank.plans.events`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import accounts, browsing
from shelfrank.plans import events
from shelfrank.schemas import CATALOG_CHANGES_SCHEMA
from shelfrank.session import create_local_df
from shelfrank.sources.scratch import materialize
from shelfrank.streaming.runner import Runner


def start_site_stream(
    actions: DataFrame, catalog_changes: DataFrame | None, runner: Runner
) -> StreamingQuery:
    """Update all five tables from reader actions and optional catalog changes.

    A single query reads each feed once and applies each micro-batch to every table before starting the next.
    """
    warehouse = runner.target
    if catalog_changes is None:
        empty_changes = create_local_df(warehouse.spark, [], CATALOG_CHANGES_SCHEMA)
        return runner.start(
            "actions",
            actions,
            lambda batch_df, label: events.apply_events(
                batch_df, empty_changes, warehouse, label
            ),
        )
    return runner.start_together(
        "site",
        [actions, catalog_changes],
        lambda batch_dfs, label: events.apply_events(*batch_dfs, warehouse, label),
    )


def start_half_point_views_stream(actions: DataFrame, runner: Runner) -> StreamingQuery:
    """Add half a point per deduplicated view of a book that is in the warehouse catalog at processing time."""
    table = runner.target.table("stored_recs")

    def update_scores(views: DataFrame, label: str) -> None:
        view_counts = materialize(
            browsing.view_counts(views, runner.target.read("books"))
        )
        table.patch(
            view_counts,
            browsing.record_views(
                table.read(view_counts), view_counts, whole_points=False
            ),
            label,
        )

    return runner.start(
        "half_point_views",
        runner.each_once(browsing.reader_views(actions), "event_id"),
        update_scores,
    )


def start_accounts_stream(actions: DataFrame, runner: Runner) -> StreamingQuery:
    """Run only the account updates from :func:`start_site_stream`. A sign-up seen by both streams is applied once."""
    account_actions = accounts.filter_account_actions(
        actions, *accounts.ACCOUNT_ACTIONS
    )
    return runner.start(
        "accounts",
        account_actions,
        lambda batch_df, label: events.apply_account_actions(
            batch_df, runner.target, label
        ),
    )


def start_catalog_stream(catalog_changes: DataFrame, runner: Runner) -> StreamingQuery:
    """Run only the book catalog updates from :func:`start_site_stream`."""
    return runner.start(
        "catalog",
        catalog_changes,
        lambda batch_df, label: events.apply_catalog_changes(
            batch_df, runner.target, label
        ),
    )
