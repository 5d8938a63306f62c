import random

import pytest

from shelfrank.llm import substring_dedup
from shelfrank.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def brute_force_substring_dedup(texts, window):
    seen, deduped_tokens = set(), []
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduped_tokens.append(
            [
                token
                for index, token in enumerate(tokens)
                if index not in duplicate_indices
            ]
        )
        seen.update(ngrams)
    return deduped_tokens


def assert_equals_brute_force(spark, texts, window):
    actual = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts), window),
        "text",
        "n_words",
        "n_removed",
    )
    assert len(actual) == len(texts)
    for doc_id, (text, expected) in enumerate(
        zip(texts, brute_force_substring_dedup(texts, window))
    ):
        deduped_text, n_words, n_removed = actual[doc_id]
        assert (words(deduped_text), n_words, n_removed) == (
            expected,
            len(words(text)),
            len(words(text)) - len(expected),
        )


@pytest.mark.parametrize("window", [1, 13])
def test_handles_duplicates_token_runs_and_frequent_passages(
    spark, small_batches, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "MAX_STRETCHES_PER_ANCHOR", 9)
    rng = random.Random(window)
    base_text = random_text(rng, 120)
    shared_passage = random_text(rng, 16)
    texts = [
        None,
        "",
        " \t",
        base_text,
        base_text,
        *(apply_random_edits(rng, base_text, 6) for _ in range(6)),
    ]
    texts += [
        f"{random_text(rng, 5)} {shared_passage}\n{random_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=90)) for _ in range(12)]
    texts += ["x " * length for length in (12, 13, 200, 14)] + [
        "x y " * 40,
        "y x " * 7,
        "x y " * 30,
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, texts, window)


def test_detects_duplicate_passage_at_end_of_long_texts(spark):
    rng = random.Random(1)
    full_window_suffix = random_text(rng, 13)
    short_prefix = random_text(rng, 12)
    texts = [
        f"{short_prefix} {random_text(rng, 150_000, lang)} {full_window_suffix}"
        for lang in ("bb", "cc")
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts)), "removed"
    ) == {0: [], 1: [(150_012, 150_025)]}


def test_handles_whitespace_conflicting_columns_and_edge_case_ids(spark):
    rows = [
        (-5, "a b c a b c"),
        (2, " é\n\na  b\tc  d\n"),
        (2, " é\n\na  b\tc  d\n"),
        (2, None),
        (None, "d"),
        (3, None),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(
            create_df(spark, "doc_id long, text string", rows), "n_words"
        ),
        3,
    )
    assert deduped_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert sorted(
        deduped_df.select("doc_id", "text", "n_words", "removed", "spans").collect()
    ) == [
        (-5, "a b c a b c", 6, [], -5),
        (2, " é\n\nd\n", 5, [(1, 4)], 2),
        (3, None, 0, [], 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
