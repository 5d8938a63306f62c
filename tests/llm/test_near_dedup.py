import random
from itertools import combinations

from shelfrank.llm import near_dedup
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def brute_force_near_dedup(texts, width, threshold_pct):
    def build_shingles(text):
        tokens = words((text or "").encode().lower().decode())
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets, labels = list(map(build_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


def assert_equals_brute_force(spark, texts, width, threshold_pct):
    groups_df = near_dedup.group_near_copies(
        create_documents_df(spark, texts), width, threshold_pct / 100
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, width, threshold_pct)


def test_handles_transitive_matches_extreme_lengths_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a",
        "A ",
        "a b",
        "a\tB",
        "É",
        "é",
        "a a a",
        "a " * 50,
        random_text(rng, 100),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for prefix_length in (87, 86) * 5:
        full_text = random_text(rng, 102)
        texts += [full_text, " ".join(words(full_text)[:prefix_length])]
    long_text = random_text(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text} {random_text(rng, 5000)}",
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, texts, 3, 85)


def test_finds_all_matches_when_large_buckets_span_many_blocks(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 6)
    rng = random.Random(2)
    base_text = random_text(rng, 110)
    shared_passage = random_text(rng, 70)
    texts = [base_text] * 30 + [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [
        f"{shared_passage} {random_text(rng, rng.randint(8, 25))}" for _ in range(50)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[30::2]]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, texts, 5, 80)


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    rows = [(4, "a b"), (2, "A B"), (2, "A B"), (None, "a b"), (5, None), (6, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "kept", "component_id"
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.group_near_copies(create_documents_df(spark, [])).collect() == []
