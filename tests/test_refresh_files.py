"""The periodic refresh writes standard CSV files, gzipped to keep them small."""

import csv
import gzip
from pathlib import Path

from shelfrank.plans import publishing
from tests.support import EXAMPLE_RATINGS, to_multiset


def read_data_lines(folder, expected_header):
    files = [
        list(csv.reader(gzip.decompress(path.read_bytes()).decode().splitlines()))
        for path in folder.glob("*.gz")
    ]
    assert files and all(lines[0] == expected_header for lines in files)
    return to_multiset(line for lines in files for line in lines[1:])


def test_refresh_writes_gzipped_csv(table, target):
    stored = publishing.refresh_recs_via_files(
        table("ratings", EXAMPLE_RATINGS), target
    ).collect()
    exported = read_data_lines(
        Path(target.files("ratings_csv").latest(), "ratings"),
        ["user_id", "book_id", "rating"],
    )
    computed = read_data_lines(
        Path(target.files("recs_csv").latest()), ["UserID", "BookID", "score"]
    )
    assert exported == to_multiset(
        (user, book, str(rating)) for _, user, book, rating in EXAMPLE_RATINGS
    )
    assert stored and to_multiset(stored) == to_multiset(
        (user, book, float(score)) for user, book, score in computed.elements()
    )
