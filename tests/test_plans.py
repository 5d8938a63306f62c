"""Test the output of write jobs after an interruption and after a rerun."""

from pathlib import Path

import pytest

from shelfrank.cli import main
from shelfrank.sources import files
from tests.support import EXAMPLE_RECS, timestamp_at, to_multiset, to_tuples

# Synthetic dump with one intentionally malformed line.
DUMP = {
    "readers": "id;place;age\n1;Rome;40\n2;cut off\n",
    "books": "a;b;c;d;e;f;g;h\n0x;Title;Author;1999;Press;s;m;l\n",
    "ratings": "user;book;rating\n1;0X;7\n2;0X;4\n2;1;8\n",
    "recs": ",UserID,BookID,score\n0,1,0X,2.004\n1,2, ,4\n",
}
EXPECTED_REPORT = [
    ("readers", 1, 1),
    ("books", 1, 0),
    ("ratings", 3, 0),
    ("recs", 2, 0),
    ("carts", 0, 0),
]


def stop(*_):
    raise InterruptedError


@pytest.fixture
def dump(tmp_path):
    for dataset, text in DUMP.items():
        (tmp_path / "dump" / dataset).mkdir(parents=True)
        (tmp_path / "dump" / dataset / "part.csv").write_text(text)
    return str(tmp_path / "dump")


def test_refresh_preserves_stored_recs_on_schema_mismatch(dump, table, target):
    target.table("stored_recs").replace(table("stored_recs", EXAMPLE_RECS))
    Path(dump, "recs", "part.csv").write_text("UserID,BookID,score\n1,A,2\n")
    with pytest.raises(SystemExit, match="no readable"):
        main(["refresh-recs", "--dump", dump, "--target", target.folder])
    assert to_multiset(target.read("stored_recs")) == to_multiset(EXAMPLE_RECS)


def test_cli_lists_available_queries_for_unknown_name(spark, data_dir):
    with pytest.raises(SystemExit, match="popular_books"):
        main(["query", "--name", "unheard_of", "--data", data_dir])
