import random

from shelfrank.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    create_documents_df,
    edit_distances,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_leaks_match_brute_force_edit_distance_search(spark, small_batches):
    rng = random.Random(1)
    items = [random_text(rng, size) for size in (10, 14, 15, 30, 70)] + [
        "a b " * 8,
        " ".join(rng.choices("ab", k=15)),
    ]
    texts = [" ".join(rng.choices("ab", k=40)) for _ in range(20)]
    for item in items:
        for n_edits in (0, len(item.split()) // 5, len(item.split()) // 5 + 1) * 3:
            texts.append(
                f"{random_text(rng, rng.choice([0, 9]))} {apply_random_edits(rng, item, n_edits)} {random_text(rng, rng.choice([0, 9]))}"
            )

    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (distance := min(edit_distances(item, text.split(), anywhere=True)))
        <= len(item) // 5
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        shard_bytes=400,
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id", "distance")) == to_multiset(
        expected
    )
    assert len({doc_id for doc_id, _, _ in expected}) < len(texts)


def test_handles_case_punctuation_short_items_nulls_and_duplicates(spark):
    question = "Which “river” flows, through Örebro?"
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (None, question),
            (2, "Yes."),
            (3, None),
            (4, "?!"),
        ],
    )
    long_text = (
        f"{random_text(random.Random(2), 200_000)} WHICH river\nflows through örebro"
    )
    rows = [
        (1, long_text),
        (2, "yes"),
        (2, "yes"),
        (3, "yes indeed"),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "item_id", "distance"
    )
    leaks_df = find_leaks(docs_df, benchmark_df)

    clean_rows = [
        (doc_id, False, 0, None, None, None, None) for doc_id in (3, 4, 5, None)
    ]
    contaminated_rows = [
        (1, True, 2, None, 0, 200_000, 200_005),
        *[(2, True, 1, 2, 0, 0, 1)] * 2,
    ]
    assert to_multiset(flag_contaminated(docs_df, leaks_df)) == to_multiset(
        contaminated_rows + clean_rows
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 5]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
        ).collect()
        == []
    )
