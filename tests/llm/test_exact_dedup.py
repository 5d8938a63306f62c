import random
from collections import Counter

from shelfrank.llm import exact_dedup
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def test_recursively_repartitions_oversized_buckets(spark, small_batches, monkeypatch):
    levels = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(records, bucket_bytes, level):
        levels.append(level)
        return original_resolve(records, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    rng = random.Random(1)
    long_text = random_text(rng, 30_000)
    texts = [random_text(rng, 1) for _ in range(400)] + ["the same"] * 2000
    texts += [None, "", " ", "A", "a", long_text, long_text, long_text + "."]
    rng.shuffle(texts)

    actual = collect_by_doc_id(
        exact_dedup.group_copies(create_documents_df(spark, texts), 3000),
        "keep_id",
        "group_size",
        "kept",
    )
    texts = [text or "" for text in texts]
    last_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    counts = Counter(texts)
    assert actual == {
        doc_id: (last_ids[text], counts[text], doc_id == last_ids[text])
        for doc_id, text in enumerate(texts)
    }
    assert max(levels) >= 2


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (2, "b"), (None, "c")]
    groups_df = exact_dedup.group_copies(
        with_conflicting_columns(
            create_df(spark, "doc_id long, text string", rows), "kept"
        )
    )
    assert groups_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "keep_id",
        "group_size",
        "kept",
    ]
    kept_rows = [(1, 1, 3, True), (2, 2, 2, True), (None, None, 1, True)]
    assert to_multiset(groups_df.drop(*CONFLICTING_COLUMNS)) == to_multiset(
        [*kept_rows, (1, 1, 3, False), (None, 1, 3, False), (1, 2, 2, False)]
    )


def test_drop_exact_duplicates_preserves_original_rows(spark):
    assert to_multiset(
        exact_dedup.drop_exact_duplicates(
            create_documents_df(spark, ["a", None, "a", ""])
        )
    ) == to_multiset([(2, "a"), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.group_copies(create_documents_df(spark, [])).collect() == []
