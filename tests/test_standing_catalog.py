"""View events for books that have never changed skip the as-of join against catalog history."""

from shelfrank.plans import events
from shelfrank.schemas import CATALOG_CHANGES_SCHEMA
from tests.spies import spy_on_row_counts
from tests.support import timestamp_at, to_multiset


def test_as_of_join_runs_only_for_views_of_changed_books(table, target, monkeypatch):
    join_row_counts = spy_on_row_counts(monkeypatch, events, "with_latest_event")
    target.table("books").replace(table("books", [("A",)]))
    views_df = table(
        "reader_actions",
        [
            (1, timestamp_at(5), "u", "A", "view"),
            (2, timestamp_at(6), "u", "UNLISTED", "view"),
        ],
    )
    events._apply_views(views_df, table("catalog_changes", []), target, "views")
    assert to_multiset(target.read("stored_recs")) == to_multiset([("u", "A", 0.0)])
    assert join_row_counts == []

    delete_event = {
        "change_id": 1,
        "ts": timestamp_at(1),
        "book_id": "A",
        "action": "delete_book",
    }
    deletion_df = table(
        "catalog_changes",
        [[delete_event.get(name) for name in CATALOG_CHANGES_SCHEMA.names]],
    )
    events._apply_views(
        table("reader_actions", []), deletion_df, target, "late-deletion"
    )
    assert target.read("stored_recs").isEmpty()
    assert join_row_counts == [1]
