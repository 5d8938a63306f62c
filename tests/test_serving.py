"""Test pages, audits and published lists against hand-computed results."""

import math

import pytest

from shelfrank.cli import main
from shelfrank.plans import publishing
from shelfrank.queries import pages, statistics
from shelfrank.sources.site import Site
from tests.support import (
    EXAMPLE_BOOKS,
    EXAMPLE_RATINGS,
    EXAMPLE_RECS,
    assert_same_rows,
    timestamp_at,
    to_tuples,
)

ACTIONS = [
    ("1", "A", "view"),
    ("2", "C", "view"),
    (None, "B", "view"),
    ("4", "A", "view"),
    ("3", "Z", "view"),
]
TABLES = {
    "ratings": EXAMPLE_RATINGS,
    "books": EXAMPLE_BOOKS,
    "stored_recs": EXAMPLE_RECS,
    "carts": [("1", "A"), ("1", "A"), ("9", "Z")],
    "readers": [("1",), ("2",), ("3",)],
    "pinned_books": ["A", "N"],
    "reader_actions": [
        (n, timestamp_at(n), *action) for n, action in enumerate(ACTIONS)
    ],
    "catalog_changes": [(1, timestamp_at(0), "D", "delete_book")],
}


@pytest.fixture(scope="module")
def site(spark, table, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    for name, rows in TABLES.items():
        table(name, rows).write.parquet(f"{site_dir}/{name}.parquet")
    return Site(spark, str(site_dir))


def test_book_page_shows_viewer_star_rating(spark, site):
    page_df = pages.book_page(spark, site.folder).select("event_id", "title", "stars")
    assert sorted(to_tuples(page_df)) == [
        (0, "Red Fox", 4),
        (1, "The red door", 4),
        (2, "Blue Hour", 0),
        (3, "Red Fox", None),
    ]


def test_rating_history_includes_books_missing_from_catalog(spark, site):
    history_df = (
        pages.rating_history(spark, site.folder)
        .filter("user_id = '3'")
        .select("book_id", "rating", "title")
    )
    assert sorted(to_tuples(history_df)) == [
        ("A", 5, "Red Fox"),
        ("D", 9, "Café Noir"),
        ("Z", 10, None),
    ]


def test_pair_lookup_avoids_join_fanout_from_duplicates(spark, site):
    assert sorted(to_tuples(statistics.pair_lookup(spark, site.folder))) == [
        ("1", "A", 1, 2, 8, 0.0),
        ("2", "C", 2, 0, 8, None),
        ("3", "Z", 1, 0, 10, None),
        ("4", "A", 0, 0, None, None),
    ]


def test_audit_distinguishes_duplicate_keys_from_duplicate_rows(spark, site):
    duplicates_df = statistics.repeated_key_audit(spark, site.folder)
    assert sorted(to_tuples(duplicates_df)) == [
        ("carts", "1", "A", 2, 1),
        ("ratings", "2", "C", 2, 2),
    ]


def test_dangling_reference_audit_reports_missing_ids_and_pending_deletes(spark, site):
    assert sorted(
        to_tuples(statistics.dangling_reference_audit(spark, site.folder))
    ) == [
        ("carts", "book_id", "Z", "missing", 1),
        ("carts", "user_id", "9", "missing", 1),
        ("ratings", "book_id", "D", "deleted", 1),
        ("ratings", "book_id", "Z", "missing", 2),
        ("ratings", "user_id", "4", "missing", 2),
        ("stored_recs", "book_id", "D", "deleted", 1),
    ]


def test_pinned_book_without_ratings_is_flagged_for_removal(spark, site):
    drift_df = statistics.pinned_list_drift(spark, site.folder).filter(
        "book_id IN ('A', 'C', 'N')"
    )
    assert sorted(to_tuples(drift_df)) == [
        ("A", 23, 1, "keep"),
        ("C", 15, 2, "add"),
        ("N", None, None, "drop"),
    ]


def test_rebuilt_scores_are_scaled_by_max_and_merge_preserves_history(site, target):
    # The highest new score is book C for user 1: a neighbour with similarity 2 / sqrt(12) rates it 7.5.
    max_score = 15 / math.sqrt(12)
    merged_df = publishing.merge_recs(
        site["ratings"], target.start_from(site, "stored_recs")
    ).filter("user_id = '1'")
    expected = [
        ("C", 10.0, "updated"),
        ("D", 30 / max_score, "updated"),
        ("Z", 100 / 3 / max_score, "inserted"),
        ("A", 0.0, "kept"),
    ]
    assert_same_rows(merged_df.drop("user_id"), expected)
    rebuilt_df = (
        publishing.rebuild_recs(site["ratings"], target)
        .filter("user_id = '1'")
        .drop("user_id")
    )
    assert sorted(to_tuples(rebuilt_df)) == [("C", 10.0), ("D", 6.928), ("Z", 7.691)]
