"""Tests for WARC I/O and fixity checks, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
import shutil

import pytest

from shelfrank.llm.fixity import FixityTrees
from shelfrank.llm.warc import read_records, write_archives
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import to_multiset, create_df

DATE = "2024-03-01T00:00:00Z"


def create_pages_df(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows).coalesce(1)


@pytest.fixture
def replicate(spark, tmp_path):
    """Provide a factory that writes an 80-page archive to each replica and returns (folders, files, records)."""

    def create_replicas(names, compress):
        rng = random.Random(1)
        folders = {name: str(tmp_path / name) for name in names}
        pages_df = create_pages_df(
            spark,
            [(n, f"http://site.example/{n}", random_text(rng, 40)) for n in range(80)],
        )
        archive = (
            write_archives(pages_df, folders[names[0]], DATE, compress).first().archive
        )
        for name in names[1:]:
            shutil.copytree(folders[names[0]], folders[name])
        records = read_records(spark, folders[names[0]]).orderBy("offset").collect()
        return folders, {name: tmp_path / name / archive for name in names}, records

    return create_replicas


def corrupt_byte(file, offset):
    data = bytearray(file.read_bytes())
    data[offset] ^= 1
    file.write_bytes(data)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (1, "u", warc_like_text),
        (1, "u", warc_like_text),
        (2, "a b\r\nX: 1", long_text),
        (None, None, None),
        (3, "ü", ""),
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, rows))
    archives = write_archives(
        pages_df, str(tmp_path), DATE, compress, 100_000
    ).collect()
    records = read_records(spark, str(tmp_path)).collect()

    expected = [
        ("u", warc_like_text),
        ("u", warc_like_text),
        ("a%20b%0D%0AX:%201", long_text),
        ("about:blank", ""),
        ("ü", ""),
    ]
    assert to_multiset(
        (row.url, row.content.decode()) for row in records if row.intact
    ) == to_multiset(expected)
    assert [(row.n_records, row.n_bytes) for row in archives] == [
        (n_records, file.stat().st_size)
        for n_records, file in zip((3, 2), sorted(tmp_path.iterdir()), strict=True)
    ]
    archive_bytes = (tmp_path / archives[0].archive).read_bytes()
    assert (gzip.decompress(archive_bytes) if compress else archive_bytes).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), str(tmp_path), DATE)


def test_localizes_bit_flip_to_one_leaf_and_one_record(spark, replicate):
    folders, files, records = replicate("ab", compress=True)
    corrupted = records[37]
    corrupt_byte(files["b"], corrupted.offset + corrupted.length // 2)
    trees = FixityTrees(spark, folders, range_bytes=1000, fanout=4)

    assert len(trees.levels) >= 3
    assert len({row.root for row in trees.roots().collect()}) == 2
    assert trees.suspect_ranges().collect() == [
        (corrupted.archive, corrupted.offset // 1000)
    ]
    assert trees.faults().collect() == [
        (
            corrupted.archive,
            corrupted.offset,
            "b",
            "corrupt",
            corrupted.length,
            corrupted.record_id,
            corrupted.url,
            "a",
        )
    ]


def test_majority_vote_of_three_replicas_detects_silent_divergence(spark, replicate):
    folders, files, records = replicate("abc", compress=False)
    files["a"].write_bytes(
        files["a"].read_bytes().replace(b"example/11\r", b"example/99\r")
    )
    files["b"].write_bytes(files["b"].read_bytes()[: records[78].offset + 50])
    corrupt_byte(files["c"], records[20].offset)
    for file in files.values():
        corrupt_byte(file, records[6].offset - 10)

    faults_df = (
        FixityTrees(spark, folders, range_bytes=4000)
        .faults()
        .select("offset", "replica", "fault", "repair_from")
    )
    expected = [
        (11, "a", "diverged", "b"),
        (78, "b", "corrupt", "a"),
        (79, "b", "missing", "a"),
        (20, "c", "corrupt", "a"),
    ]
    expected += [(5, replica, "corrupt", None) for replica in "abc"]
    assert to_multiset(faults_df) == to_multiset(
        (records[index].offset, *rest) for index, *rest in expected
    )


def test_identical_replicas_have_no_faults_and_empty_replica_is_missing_all_records(
    spark, replicate, tmp_path
):
    folders, _, records = replicate("ab", compress=True)
    empty_replica = {"e": str(tmp_path / "e")}
    assert (
        write_archives(create_pages_df(spark, []), empty_replica["e"], DATE).collect()
        == []
    )
    assert FixityTrees(spark, empty_replica).faults().collect() == []
    faults_df = (
        FixityTrees(spark, folders | empty_replica)
        .faults()
        .select("offset", "replica", "fault")
    )
    assert to_multiset(faults_df) == to_multiset(
        (record.offset, "e", "missing") for record in records
    )
