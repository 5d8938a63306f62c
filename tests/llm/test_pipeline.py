import random

from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm.corpus import stage_to_storage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df


def write_benchmark(spark, folder, text):
    create_df(spark, "item_id long, text string", [(1, text)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    question = random_text(rng, 20)
    block = "\n".join(random_text(rng, 4) for _ in range(30))
    texts = {doc_id: random_text(rng, 80) for doc_id in range(10, 30)}
    texts |= {
        0: None,
        1: "1 2 3",
        2: block,
        3: block,
        4: f"{random_text(rng, 90)}\n{block}",
        5: base_text,
    }
    texts |= {
        6: apply_random_edits(rng, base_text, 1),
        7: f"{random_text(rng, 50_000)} {apply_random_edits(rng, question, 2)}",
        None: random_text(rng, 9),
    }
    rows = [
        (doc_id, text, "aa", rng.choice(["web", None]), len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_benchmark(spark, tmp_path, question)

    docs_df = input_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1]), "n_lines", "kept"
    )
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{0, 1}, {3, None}, {6}, {7}]
    ):
        docs_df, remaining_ids = (
            stage_to_storage(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    output_rows = docs_df.collect()
    assert all(
        row.n_chars == len(row.text) and row.n_lines == row.doc_id
        for row in output_rows
    )
    assert [row.doc_id for row in output_rows if row.text != texts[row.doc_id]] == [4]

    training_order = corpus_pipeline.mix_sources(
        spark, docs_df, str(tmp_path)
    ).collect()
    assert [row.step for row in training_order] == list(range(len(training_order)))
    assert (
        abs(
            sum(row.taken for row in training_order)
            - sum(len(row.text.split()) for row in output_rows)
        )
        <= 1
    )


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    rng = random.Random(2)
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, random_text(rng, 30), "aa", "web", 0) for doc_id in range(5)],
    )
    corrupted_df = docs_df.withColumn(
        "text", F.concat("text", F.lit(b" \xff\xc3").cast("string"))
    )
    corrupted_df.write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, "a")
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == list(range(5))


def test_empty_corpus_returns_empty_training_order(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, "a")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
