import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfrank.schemas import READERS_SCHEMA
from shelfrank.sources import csv_files, files, scratch, warehouse
from shelfrank.sources.database import configured_database
from tests.support import to_multiset, create_df, to_tuples

# Synthetic edge cases for text serialization and parsing.
EDGE_CASE_TEXT = [
    *(None, "", " ", " a ", "007", "#1", "NULL", "书📚", "é" * 40_000),
    *('say "hi"', '"', "a,b", "\\", '\\"', "x\ny", "x\r\ny", "x\ry", "\n"),
]
EDGE_CASE_READERS = [(text, text, n) for n, text in enumerate(EDGE_CASE_TEXT)] + [
    (None, None, None)
] * 2

# Synthetic dump file with intentionally malformed lines.
HEADER = '"UserID";"Location";"Age"'
VALID_LINES = {
    '"01";"Salt &amp; Stone";"18.0"': ("01", "Salt &amp; Stone", 18),
    r'"02";"The \"Red\" Fox \\";27.5': ("02", 'The "Red" Fox \\', None),
    ' 03 ;"Café";NULL': (" 03 ", "Café", None),
    '"";"NULL";': (None, None, None),
    f'04;"{"long; " * 20_000}";1': ("04", "long; " * 20_000, 1),
}
REJECTED_LINES = {
    '"05";"Short"': "too_few_fields",
    " ": "too_few_fields",
    '"06";"Long";"2";"extra"': "too_many_fields",
    '"07";"Cut off': "bad_quoting",
    '"08";"a"b;"3"': "bad_quoting",
    '"09";a"b;"3"': "bad_quoting",
    r'"10";"a\";"3"': "bad_quoting",
}
LINES = [HEADER, *VALID_LINES, "", HEADER, *REJECTED_LINES, *VALID_LINES]


def assert_parsed(parsed, file_name):
    assert to_multiset(parsed.rows) == to_multiset([*VALID_LINES.values()] * 2)
    assert to_multiset(parsed.rejected) == to_multiset(
        ("readers", file_name, *entry) for entry in REJECTED_LINES.items()
    )


def test_csv_round_trips_and_is_readable_by_standard_parser(spark, table, tmp_path):
    output_dir = tmp_path / "csv"
    csv_files.write_csv(
        table("readers", EDGE_CASE_READERS).coalesce(1), str(output_dir)
    )
    assert to_multiset(
        csv_files.read_csv(spark, str(output_dir), READERS_SCHEMA)
    ) == to_multiset(EDGE_CASE_READERS)
    with next(output_dir.glob("part-*")).open(newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == READERS_SCHEMA.names
    assert to_multiset(rows) == to_multiset(
        ["" if value is None else str(value) for value in row]
        for row in EDGE_CASE_READERS
    )


def test_existing_jdbc_table_supports_overwrite_and_partitioned_read(spark, table):
    with configured_database(spark) as database:
        table("readers", [("old",)]).write.jdbc(database.url, "theirs")
        database.write_table(
            "theirs", table("readers", EDGE_CASE_READERS), keep_definition=True
        )
        result_df = database.read_table("theirs", partition_column="age")
        assert to_multiset(result_df) == to_multiset(EDGE_CASE_READERS)
        assert (
            result_df.select(F.spark_partition_id()).distinct().count()
            == database.connections
        )


class TestStoredTable:
    @pytest.fixture
    def readers(self, table, target):
        stored_table = target.table("readers")
        stored_table.replace(
            table("readers", [("a", "old"), ("a", "old"), ("b", "old"), (None, "old")])
        )
        return stored_table

    def test_failed_write_preserves_existing_data(self, readers):
        original_rows = to_multiset(readers.read())
        with pytest.raises(Exception, match="stopped"):
            readers.replace(
                readers.read().withColumn(
                    "age", F.raise_error(F.lit("stopped")).cast("int")
                )
            )
        assert to_multiset(readers.read()) == original_rows

    def test_labelled_write_is_idempotent(self, table, readers):
        for _ in range(2):
            readers.append(table("readers", [("c",)]), "batch-1")
        assert readers.read().count() == 5

    def test_rejects_path_traversal_in_label(self, readers):
        with pytest.raises(ValueError):
            readers.append(readers.read(), "../elsewhere")

    def test_write_that_fails_before_commit_is_ignored(
        self, table, readers, monkeypatch
    ):
        with monkeypatch.context() as patcher, pytest.raises(TypeError):
            patcher.setattr(files, "publish_text", None)
            readers.append(table("readers", [("c",)]), "batch-1")
        readers.append(table("readers", [("d",)]), "batch-2")
        assert (
            readers.has("batch-1"),
            readers.has("batch-2"),
            readers.read().count(),
        ) == (False, True, 5)

    def test_rejects_concurrent_writer(self, readers):
        with pytest.raises(FileExistsError), readers.new_version():
            readers.append(readers.read())

    def test_key_lookup_on_large_table_prunes_buckets(
        self, spark, table, readers, monkeypatch
    ):
        monkeypatch.setattr(warehouse, "BUCKET_BYTES", 1000)
        readers.replace(table("readers", [(str(n), "old") for n in range(2000)]))
        readers.patch(
            create_df(spark, "user_id string", ["7"]), table("readers", [("7", "new")])
        )
        result_df = readers.read(create_df(spark, "user_id string", ["7"]))
        assert to_tuples(result_df) == [("7", "new", None)]
        assert len(result_df.inputFiles()) == 1 < 5 < len(readers.read().inputFiles())
        assert readers.read().count() == 2000

    def test_append_only_table_is_compacted(self, spark, target, monkeypatch):
        monkeypatch.setattr(warehouse, "MAX_CHANGES", 2)
        log = target.table("log")
        for batch_id in range(3):
            log.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        assert (
            len(log.live_versions()),
            log.has("batch-1"),
            to_multiset(log.read()),
        ) == (1, True, to_multiset(spark.range(3)))

    @pytest.mark.parametrize(
        ("max_changes", "rewrite_share", "n_live"), [(32, 1, 4), (3, 0, 1), (2, 100, 2)]
    )
    def test_changes_apply_in_order(
        self, spark, table, readers, monkeypatch, max_changes, rewrite_share, n_live
    ):
        monkeypatch.setattr(warehouse, "MAX_CHANGES", max_changes)
        monkeypatch.setattr(warehouse, "REWRITE_SHARE", rewrite_share)
        readers.patch(
            create_df(spark, "user_id string", ["a", "b"]),
            table("readers", [("a", "patched")]),
        )
        readers.append(table("readers", [("a", "appended"), ("c", "appended")]))
        readers.patch(
            create_df(spark, "user_id string", ["c"]),
            table("readers", [("c", "patched")]),
        )
        expected = [
            ("a", "patched"),
            ("a", "appended"),
            ("c", "patched"),
            (None, "old"),
        ]
        assert to_multiset(readers.read().drop("age")) == to_multiset(expected)
        assert to_tuples(
            readers.read(create_df(spark, "user_id string", ["b", "c"]))
        ) == [("c", "patched", None)]
        assert len(readers.live_versions()) == n_live


def test_scratch_scope_removes_only_its_own_directories(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    outer_path = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        inner_path = get_first_input_file(scratch.materialize(spark.range(3)))
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()
