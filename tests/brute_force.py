"""Brute-force reference implementations that operate on lists of tuples."""

import math
from collections import Counter, defaultdict
from fractions import Fraction


def drop_incomplete_ratings(ratings):
    return [row[1:] for row in ratings if None not in row[1:]]


def group_ratings_by_user(ratings):
    """Return a nested mapping of user -> book -> ratings."""
    ratings_by_user = defaultdict(lambda: defaultdict(list))
    for user, book, rating in drop_incomplete_ratings(ratings):
        ratings_by_user[user][book].append(rating)
    return {user: dict(books) for user, books in ratings_by_user.items()}


def rank_top_k(scores, k):
    """Return (rank, key, score) for the top ``k`` scores, compared to nine decimal places."""
    top_k = sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:k]
    return [(rank, key, score) for rank, (key, score) in enumerate(top_k, 1)]


def find_neighbors(ratings, k, ignored=()):
    books = group_ratings_by_user(ratings)
    n_ratings = Counter(user for user, _, _ in drop_incomplete_ratings(ratings))
    neighbors = []
    for user in books:
        n_shared = {
            other: len((books[user].keys() & books[other].keys()) - set(ignored))
            for other in books
        }
        similarities = {
            v: n / math.sqrt(n_ratings[user] * n_ratings[v])
            for v, n in n_shared.items()
            if n and v != user
        }
        neighbors += [
            (user, rank, other, n_shared[other], score)
            for rank, other, score in rank_top_k(similarities, k)
        ]
    return neighbors


def user_cf(ratings, k, n_neighbors, *, padded=False, ignored=()):
    books = group_ratings_by_user(ratings)
    scores = defaultdict(lambda: defaultdict(float))
    for user, _, neighbor, _, similarity in find_neighbors(
        ratings, n_neighbors, ignored
    ):
        for book, values in books[neighbor].items():
            scores[user][book] += similarity * float(
                round(Fraction(sum(values), len(values)), 2)
            )
    recommendations = []
    for user in books:
        other_books = {
            book for other in books if other != user for book in books[other]
        }
        candidates = {
            book: scores[user][book] for book in other_books ^ books[user].keys()
        }
        recommendations += [
            (user, *entry)
            for entry in rank_top_k(candidates, k)
            if padded or entry[2] > 0
        ]
    return recommendations


def also_read_scores(history, ratings):
    """Return a nested mapping of user -> book -> also-read score."""
    by_book = defaultdict(list)
    by_rater = defaultdict(list)
    for rater, book, rating in drop_incomplete_ratings(ratings):
        if rating:
            by_book[book].append(rater)
            by_rater[rater].append((book, rating))
    scores = defaultdict(Counter)
    for user, browsed_book, *_ in history:
        for peer in by_book[browsed_book] if user is not None else []:
            for book, rating in by_rater[peer]:
                scores[user][book] += rating
    return scores


def also_read(history, ratings, k, excluded=()):
    return [
        (user, *entry)
        for user, scores in also_read_scores(history, ratings).items()
        for entry in rank_top_k(
            {
                book: score
                for book, score in scores.items()
                if (user, book) not in excluded
            },
            k,
        )
    ]


def co_reading_groups(ratings):
    groups = []
    for user, books in group_ratings_by_user(ratings).items():
        connected = [group for group in groups if group[1] & books.keys()]
        merged = {user}.union(*(users for users, _ in connected)), set(books).union(
            *(book_ids for _, book_ids in connected)
        )
        groups = [group for group in groups if group not in connected] + [merged]
    return [
        (user, min(users), len(users), len(books))
        for users, books in groups
        for user in users
    ]


def sort_by_event_time(events):
    return sorted(set(events), key=lambda event: (event[1], event[0]))


def _upsert_pair(rows, user, book, value):
    updated = [(user, book, value) if row[:2] == (user, book) else row for row in rows]
    return updated if (user, book, value) in updated else [*rows, (user, book, value)]


def replay_ratings(rows, actions):
    for _, _, user, book, action, stars, *_ in sort_by_event_time(actions):
        if action == "rate" and None not in (user, book) and stars in range(1, 6):
            rows = _upsert_pair(rows, user, book, stars * 2)
    return rows


def replay_scores(rows, actions, catalog_books, update_score):
    for _, _, user, book, action, *_ in sort_by_event_time(actions):
        if action == "view" and user is not None and book in catalog_books:
            max_score = max(
                (
                    row[2]
                    for row in rows
                    if row[:2] == (user, book) and row[2] is not None
                ),
                default=0.0,
            )
            rows = _upsert_pair(
                rows, user, book, float(min(update_score(max_score), 10))
            )
    return rows


def replay_carts(rows, actions):
    for _, _, user, book, action, *_ in sort_by_event_time(actions):
        if None in (user, book):
            continue
        if action == "cart_add" and (user, book) not in rows:
            rows = [*rows, (user, book)]
        if action == "cart_remove":
            rows = [row for row in rows if row != (user, book)]
    return rows


def replay_readers(rows, actions):
    for _, _, user, _, action, _, location, age in sort_by_event_time(actions):
        if user is None:
            continue
        if action == "register":
            rows = [*rows, (user, "China", 20)]
        if action == "delete_reader":
            rows = [row for row in rows if row[0] != user]
        if action in ("edit_profile", "edit_location") and location is not None:
            rows = [(user, location, row[2]) if row[0] == user else row for row in rows]
        if action == "edit_profile" and age is not None:
            rows = [(user, row[1], age) if row[0] == user else row for row in rows]
    return rows


def replay_books(rows, changes, cover_url):
    for _, _, book, action, title, author, publisher in sort_by_event_time(changes):
        if book is not None and action == "add_book":
            rows = [
                *rows,
                (book, title, author, 2018, publisher, cover_url, cover_url, cover_url),
            ]
        if book is not None and action == "delete_book":
            rows = [row for row in rows if row[0] != book]
    return rows
