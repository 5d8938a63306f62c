"""Shared test data builders and assertion helpers. All rows are synthetic."""

import random
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.session import create_local_df

# Covers a zero rating, a duplicate (user, book) pair, a book with a single rater (X),
# a book missing from the catalog (Z) and a user connected to the others only through Z (4).
EXAMPLE_RATINGS = [
    (1, "1", "A", 8),
    (2, "1", "B", 0),
    (3, "1", "X", 6),
    (4, "2", "A", 10),
    (5, "2", "B", 4),
    (6, "2", "C", 7),
    (7, "2", "C", 8),
    (8, "3", "A", 5),
    (9, "3", "D", 9),
    (10, "3", "Z", 10),
    (11, "4", "E", 10),
    (12, "4", "Z", 3),
]
EXAMPLE_BOOKS = [
    ("A", "Red Fox", None, 1999),
    ("B", "Blue Hour", None, 2005),
    ("C", "The red door", None, 0),
    ("D", "Café Noir", None, 2018),
    ("E", "100% Wool", None, 1987),
    ("N", "Never Rated", None, 2001),
    ("X", "Solo", None, None),
]
EXAMPLE_RECS = [("1", "C", 9.7), ("1", "D", 4.2), ("1", "A", 0.0)]

EDGE_CASE_USER_IDS = ["", " ", "007", "7", "Zoë", "zoë", "书虫", "📚", "～"]


def create_df(spark, schema, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(spark, rows, schema)


def to_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def to_multiset(rows) -> Counter:
    return Counter(to_tuples(rows))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_key(row):
        return [
            repr(round(value, 7) + 0.0 if isinstance(value, float) else value)
            for value in row
        ]

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, abs=tolerance, rel=0) if isinstance(v, float) else v
            for v in expected_row
        )


def timestamp_at(second: int) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=second)


def run_cases_concurrently(func, cases) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool, since small Spark jobs mostly wait. ``result()`` raises any errors."""
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(copy_context().run, func, case) for case in cases}


def skewed_ratings(
    seed: int, n_users=70, n_books=40, values=(0, 0, 3, 5, 7, 8, 10, 10, 12)
) -> list[tuple]:
    """Generate ratings with hot book and user keys, duplicates, nulls, edge-case ids and disconnected components."""
    rng = random.Random(seed)
    books = ["", *(f"{n:03d}" for n in range(1, n_books))]
    rng.shuffle(books)
    weights = [1 / (n + 1) for n in range(n_books)]
    pairs = [("glutton", book) for book in books[:-3]] + [
        ("hermit", "OWN"),
        ("twin 1", "PAIR"),
        ("twin 2", "PAIR"),
    ]
    for user in [*EDGE_CASE_USER_IDS, *(f"u{n}" for n in range(n_users))]:
        pairs += [
            (user, book)
            for book in rng.choices(books, weights, k=rng.choice([1, 1, 2, 2, 3, 4, 9]))
        ]
    rows = [(user, book, rng.choice(values)) for user, book in pairs]
    rows += [(None, books[0], 5), ("u1", None, 5), ("u2", "NULLS", None)]
    rng.shuffle(rows)
    return [(seq, *row) for seq, row in enumerate(rows)]


def random_actions(seed: int, n_events=240) -> list[tuple]:
    """Generate events for a few readers and books, with frequent repeated keys and timestamp ties."""
    rng = random.Random(seed)
    action_types = ["view", "rate", "cart_add", "cart_remove"] * 3
    action_types += [
        "register",
        "register",
        "edit_profile",
        "edit_location",
        "delete_reader",
        "wave",
    ]
    return [
        (
            event_id,
            timestamp_at(rng.randrange(40)),
            rng.choice([None, "", *"123456789"]),
            rng.choice([None, "A", "B", "C", "D", "Z"]),
            rng.choice(action_types),
            rng.choice([None, 0, 1, 2, 3, 4, 5, 7]),
            rng.choice([None, "", "Oslo", "Lima"]),
            rng.choice([None, 0, 33, 231]),
        )
        for event_id in range(n_events)
    ]
