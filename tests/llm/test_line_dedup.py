import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfrank.llm import line_dedup
from shelfrank.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df


def random_lines(rng, n_lines):
    return [random_text(rng, 3) for _ in range(n_lines)]


def test_keeps_first_occurrence_of_each_chunk_despite_hash_collisions(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(
        line_dedup, "_fingerprint", lambda content: F.length(content) % 2
    )
    rng = random.Random(1)
    line_pool = [*random_lines(rng, 3), "", " "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(80)
    ] + ["\n".join(line_pool)] * 40
    docs_df = create_documents_df(spark, texts)

    seen = set()
    all_chunks = defaultdict(list)
    kept_chunks = defaultdict(list)
    for doc_id, _, _, content, _ in sorted(split_line_chunks(docs_df).collect()):
        all_chunks[doc_id].append(content)
        if (
            content not in seen
            or sum(bool(line.strip()) for line in content.split("\n")) < 2
        ):
            kept_chunks[doc_id].append(content)
        seen.add(content)
    assert ["\n".join(chunks) for chunks in all_chunks.values()] == texts
    assert collect_by_doc_id(remove_repeated_chunks(docs_df), "text") == {
        doc_id: "\n".join(kept_chunks[doc_id]) for doc_id in all_chunks
    }


def test_detects_shared_block_at_any_offset_and_preserves_unique_lines(spark):
    rng = random.Random(2)
    shared_block = random_lines(rng, 60)
    unique_lines = [
        (random_lines(rng, offset), random_lines(rng, 3))
        for offset in (0, 1, 2, 3, 4, 5, 60_000)
    ]
    texts = [
        "\n".join([*prefix, *shared_block, *suffix]) for prefix, suffix in unique_lines
    ]
    actual = collect_by_doc_id(
        remove_repeated_chunks(create_documents_df(spark, texts)),
        "text",
        "n_removed_lines",
    )
    assert actual.pop(0) == (texts[0], 0)
    for doc_id, (text, n_removed) in actual.items():
        assert n_removed >= 45
        assert [line for line in text.split("\n") if line not in shared_block] == sum(
            unique_lines[doc_id], []
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "a"),
        (7, "A\nb"),
        (None, "a\nb"),
    ]
    deduped_df = remove_repeated_chunks(
        with_conflicting_columns(
            create_df(spark, "doc_id long, text string", rows), "n_lines"
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
        "n_lines",
        "n_removed_lines",
    ]
    assert sorted(deduped_df.drop(*CONFLICTING_COLUMNS).collect()) == [
        (1, "a\nb", 2, 0),
        (2, "", 2, 2),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, "a", 1, 0),
        (6, "a", 1, 0),
        (7, "A\nb", 2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
