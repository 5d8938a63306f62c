import random
import re

from shelfrank.operators import search
from tests.support import EXAMPLE_BOOKS, timestamp_at, to_multiset

# Synthetic titles and keywords that cover edge cases.
TITLES = [
    "",
    " ",
    None,
    "Line\nbreak",
    "back\\slash",
    "ÉTÉ",
    "ete",
    "a.b (c)+[d]",
    "📚 灯河",
    "under_score",
    "a" * 900,
]
KEYWORDS = [
    *(None, "", " ", "%", "%%", "_", "___%__", "_" * 30),
    *(
        "red",
        " RED ",
        "\u3000red\n",
        "r_d",
        "100%",
        "red%door",
        "door%red",
        "the red door",
        "ne_br",
        "line%k",
    ),
    *(
        "\\",
        "k\\s",
        "\\%",
        "été",
        "ete",
        "a.b",
        "a.%(",
        ")+[_]",
        "[%",
        "$%",
        "_ 灯",
        "河",
        "%a" * 25 + "%b",
        "a" * 12,
    ),
]


def matches(keyword, title):
    """Return whether the keyword's ``%``-separated segments appear in the title in order."""
    position = 0
    for segment in keyword.lower().split("%"):
        match = re.compile(
            ".".join(map(re.escape, segment.split("_"))), re.DOTALL
        ).search(title.lower(), position)
        if not match:
            return False
        position = match.end()
    return True


def expected_search_results(keywords, books, limit):
    titled_books = [book for book in books if book[1] is not None]
    sorted_books = sorted(
        titled_books, key=lambda book: (book[0] is None, book[0] or "", book[1])
    )
    return [
        (request_id, position, *book)
        for request_id, keyword in enumerate(keywords)
        if keyword is not None
        for position, book in enumerate(
            [book for book in sorted_books if matches(keyword, book[1])][:limit], 1
        )
    ]


def run(table, search_fn, keywords, books, limit):
    requests_df = table(
        "page_requests",
        [
            (n, timestamp_at(0), None, "search", keyword)
            for n, keyword in enumerate(keywords)
        ],
    )
    return to_multiset(
        search_fn(requests_df, table("books", books), limit).select(
            "request_id", "position", "book_id", "title"
        )
    )


BOOKS = (
    [book[:2] for book in EXAMPLE_BOOKS]
    + [(str(n), title) for n, title in enumerate(TITLES)]
    + [(None, "red")] * 2
)


def test_visitor_search_trims_keywords_and_allows_empty_strings(table):
    trimmed_keywords = [keyword and keyword.strip() for keyword in KEYWORDS]
    assert run(table, search.search_titles, KEYWORDS, BOOKS, 3) == to_multiset(
        expected_search_results(trimmed_keywords, BOOKS, 3)
    )


def test_admin_search_does_not_trim_keywords(table):
    untrimmed_keywords = [keyword or None for keyword in KEYWORDS]
    assert run(table, search.search_catalog, KEYWORDS, BOOKS, 30) == to_multiset(
        expected_search_results(untrimmed_keywords, BOOKS, 30)
    )


def test_candidate_count_for_common_keywords_does_not_grow_with_catalog(
    table, monkeypatch
):
    candidate_counts = []
    original_candidates = search._candidates

    def spy_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(search, "_candidates", spy_candidates)
    keywords = ["e", "the", "the book", "the%of", "book of _"]
    for n_titles in (50, 5000):
        books = [(f"{n:05d}", f"The Book of {n}") for n in range(n_titles)]
        assert run(table, search.answer_searches, keywords, books, 3) == to_multiset(
            expected_search_results(keywords, books, 3)
        )
    assert candidate_counts == [2 * 3 + 3 * 3 * search.FIRST_PAGES] * 2


def test_empty_requests_return_no_results(table):
    assert not run(table, search.search_titles, [], BOOKS, 3)
