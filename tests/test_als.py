"""The ALS model has no fixed expected output, so these tests check its invariants and compare it with NumPy."""

import json
import threading
from collections import Counter, defaultdict

import numpy as np
import pytest
from shelfrank.recommenders import als
from shelfrank.recommenders.als import training
from shelfrank.sources.scratch import materialize
from shelfrank.sources.site import Site
from tests import brute_force
from tests.support import timestamp_at, skewed_ratings, to_tuples


class Vectors:
    """A model's user and book factor vectors as dictionaries, along with its training rows."""

    def __init__(self, table, rows):
        self.rows, self.users, self.books = rows, {}, {}
        self.counts = Counter(book for _, book, _ in rows)
        for side, key, _, factors in table.collect():
            (self.users if side == "user" else self.books)[key] = np.array(factors)

    def predict(self, user, book):
        return float(self.users[user] @ self.books[book])

    def assert_beats_the_mean(self):
        ratings = np.array([rating for _, _, rating in self.rows])
        assert (
            np.mean(
                (ratings - [self.predict(user, book) for user, book, _ in self.rows])
                ** 2
            )
            < ratings.var()
        )

    def assert_users_are_optimal(self, reg=0.1):
        ratings_by_user = defaultdict(list)
        for user, book, rating in self.rows:
            ratings_by_user[user].append((self.books[book], rating))
        for user, vector in self.users.items():
            books, ratings = map(np.array, zip(*ratings_by_user[user]))
            optimum = np.linalg.solve(
                books.T @ books + reg * len(books) * np.eye(len(vector)),
                books.T @ ratings,
            )
            assert vector == pytest.approx(optimum, abs=1e-3)

    def best(self, catalog_ids, k, min_ratings=25, unseen_only=False):
        raters_by_book = defaultdict(set)
        for user, book, _ in self.rows:
            if self.counts[book] >= min_ratings and book in catalog_ids:
                raters_by_book[book].add(user)
        recs = []
        for user in self.users:
            candidates = [
                book
                for book, raters in raters_by_book.items()
                if (user not in raters if unseen_only else raters != {user})
            ]
            top_k = sorted((-self.predict(user, book), book) for book in candidates)[:k]
            recs += [
                (user, rank, book, -neg_score)
                for rank, (neg_score, book) in enumerate(top_k, 1)
            ]
        return recs


@pytest.fixture(scope="module")
def site(spark, data_dir):
    return Site(spark, data_dir)


@pytest.fixture(scope="module")
def rated(site):
    return brute_force.drop_incomplete_ratings(to_tuples(site["ratings"]))


@pytest.fixture(scope="module")
def listed(site):
    return Counter(row.book_id for row in site["books"].collect())


def select_rec_columns(df):
    return df.select("user_id", "rank", "book_id", "prediction")


def test_splitting_hot_keys_does_not_change_vectors(table, monkeypatch):
    ratings_df = table("ratings", skewed_ratings(2) + [(0, "bulk", "001", 9)] * 50)
    settings = als.Settings(rank=3, iterations=2, centered=True)
    unsplit_vectors = sorted(to_tuples(als.train(ratings_df, settings).vectors()))
    monkeypatch.setattr(training, "MAX_ROWS_IN_ONE_BLOCK", 10)
    monkeypatch.setattr(training, "MAX_PAIRS_PER_BLOCK", 70)
    _, split_model = als.TrainingSet.of(ratings_df).snapshots(settings, [1, 2])
    assert sorted(to_tuples(split_model.vectors())) == [
        (*row[:3], pytest.approx(row[3], abs=1e-5)) for row in unsplit_vectors
    ]
