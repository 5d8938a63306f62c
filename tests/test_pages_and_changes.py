"""Test pages against hand-computed results, and batch changes against applying each action sequentially."""

import math

import pytest

from shelfrank.operators import accounts, carts
from tests.support import (
    EXAMPLE_BOOKS,
    EXAMPLE_RECS,
    timestamp_at,
    to_multiset,
    to_tuples,
)

READERS = [
    ("1", "Rome", 40),
    ("1", None, 9),
    ("1", "Rome", None),
    ("2", "Bern", None),
    (None, "Nowhere", 1),
]
CARTS = [
    ("1", "A"),
    ("1", "A"),
    ("1", "C"),
    ("1", "X"),
    ("1", "Z"),
    ("2", None),
    (None, "A"),
]
RECS = [*EXAMPLE_RECS, ("1", "C", 2.5), ("2", "A", None), (None, "A", 3.3)]


@pytest.fixture
def books(table):
    return table("books", EXAMPLE_BOOKS)


def test_cart_shows_every_row_but_charges_each_book_once(table, books):
    items_df = carts.get_priced_items(table("carts", CARTS), books).select(
        "user_id", "book_id", "price"
    )
    assert to_multiset(items_df) == to_multiset(
        [
            ("1", "A", 99),
            ("1", "A", 99),
            ("1", "C", -100),
            ("1", "X", None),
            ("1", None, None),
            ("2", None, None),
        ]
    )
    assert to_tuples(carts.compute_cart_totals(table("carts", CARTS), books)) == [
        ("1", 4, 1, 2, -1)
    ]


def test_logins_and_profiles_require_exact_id_match(table):
    requests_df = table(
        "page_requests",
        [
            (n, timestamp_at(0), user)
            for n, user in enumerate(["1", "1 ", None, "admin", "Admin"])
        ],
    )
    outcomes_df = accounts.check_logins(requests_df, table("readers", READERS)).orderBy(
        "request_id"
    )
    assert [row.outcome for row in outcomes_df.collect()] == [
        "known",
        "unknown",
        "unknown",
        "admin",
        "unknown",
    ]
    assert to_tuples(accounts.get_profiles(requests_df, table("readers", READERS))) == [
        (0, "1", "Rome", 40)
    ]
