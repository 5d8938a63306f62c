"""Tests that training retains only the intermediate data its next step reads."""

import time
from pathlib import Path

import pytest

from shelfrank.recommenders import als
from shelfrank.recommenders.als import training
from shelfrank.session import session_settings
from shelfrank.sources import files, scratch
from tests.support import run_cases_concurrently, skewed_ratings


def test_concurrent_writes_clean_up_shuffle_files_and_preserve_config(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    initial_files = list_shuffle_files()
    initial_value = spark.conf.get(config_key)
    futures = run_cases_concurrently(
        lambda n: scratch.materialize(spark.range(n).repartition(3)),
        [10, 1000, 100_000],
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.get(config_key) == initial_value
    assert all(future.result().count() == n for n, future in futures.items())


def test_rolling_checkpoint_is_retained_until_next_write_succeeds(spark):
    checkpoint = scratch.RollingCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    path = first_df.inputFiles()[0]
    with pytest.raises(Exception, match="stopped"):
        checkpoint.advance(first_df.selectExpr("string(raise_error('stopped')) AS id"))
    assert files.exists(spark, path)
    assert checkpoint.advance(first_df.filter("id > 0")).count() == 2
    assert not files.exists(spark, path)


@pytest.mark.parametrize("most_rows", [10, 1000], ids=["split ids", "whole ids"])
def test_retained_table_count_does_not_grow_with_iterations(
    spark, table, monkeypatch, most_rows
):
    monkeypatch.setattr(training, "MAX_ROWS_IN_ONE_BLOCK", most_rows)
    training_set = als.TrainingSet.of(table("ratings", skewed_ratings(1)))
    write = scratch._written
    half_steps = {}

    def write_spy(df, session, path):
        half_steps[path] = (
            df._jdf.queryExecution()
            .analyzed()
            .toString()
            .count("FlatMapCoGroupsInArrow")
        )
        return write(df, session, path)

    def fit_and_count_retained_tables(iterations):
        half_steps.clear()
        training_set.fit(als.Settings(rank=2, iterations=iterations))
        assert max(half_steps.values()) <= 2
        return sum(files.exists(spark, path) for path in half_steps)

    monkeypatch.setattr(scratch, "_written", write_spy)
    assert fit_and_count_retained_tables(3) == fit_and_count_retained_tables(2)


def test_large_fit_checkpoints_each_half_step_and_retains_only_model(
    spark, table, monkeypatch
):
    monkeypatch.setattr(training, "MAX_PAIRS_PER_BLOCK", 150)
    training_set = als.TrainingSet.of(table("ratings", skewed_ratings(1)))
    write = scratch._written
    half_steps = {}

    def write_spy(df, session, path):
        half_steps[path] = (
            df._jdf.queryExecution()
            .analyzed()
            .toString()
            .count("FlatMapCoGroupsInArrow")
        )
        return write(df, session, path)

    monkeypatch.setattr(scratch, "_written", write_spy)
    model = training_set.fit(als.Settings(rank=2, iterations=3))
    assert max(half_steps.values()) == 1
    assert sum(files.exists(spark, path) for path in half_steps) == 2
    assert (
        model.vectors().count()
        == training_set.users.count() + training_set.books.count()
    )


def test_train_cleans_up_indexed_ratings(spark, table, monkeypatch):
    paths, write = [], scratch._written
    monkeypatch.setattr(
        scratch, "_written", lambda *args: paths.append(args[2]) or write(*args)
    )
    model = als.train(
        table("ratings", [(1, "u", "A", 5), (2, "u", "B", 7)]),
        als.Settings(rank=2, iterations=1),
    )
    assert sum(files.exists(spark, path) for path in paths) == 2
    assert sorted(row.id for row in model.vectors().collect()) == ["A", "B", "u"]


def test_id_indexing_shuffles_ratings_once_per_side(spark, table, monkeypatch, capsys):
    measured = training.measured
    monkeypatch.setattr(
        training, "measured", lambda df, *aggs: df.explain() or measured(df, *aggs)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        training_set = als.TrainingSet.of(
            table("ratings", [(1, "u", "A", 5), (2, "u", "A", 2), (3, "v", "A", 0)])
        )
    n_lookup_shuffles = 2
    assert capsys.readouterr().out.count("Exchange") == 2 + n_lookup_shuffles
    pairs_df = training_set.pairs.select(
        "user", "book", "n_rows", "total", "user_rows", "book_rows"
    )
    assert sorted(pairs_df.collect()) == [(0, 0, 2, 7.0, 2, 3), (1, 0, 1, 0.0, 1, 3)]


def test_replicating_factors_in_waves_produces_identical_vectors(table, monkeypatch):
    monkeypatch.setattr(training, "MAX_PAIRS_PER_BLOCK", 150)
    monkeypatch.setattr(training, "MAX_ROWS_IN_ONE_BLOCK", 20)
    training_set = als.TrainingSet.of(table("ratings", skewed_ratings(1)))
    write = scratch._written
    paths = []
    monkeypatch.setattr(
        scratch, "_written", lambda *args: paths.append(args[2]) or write(*args)
    )

    def fit_and_count_writes():
        paths.clear()
        return sorted(
            training_set.fit(als.Settings(rank=2, iterations=2)).vectors().collect()
        ), len(paths)

    baseline_vectors, n_writes = fit_and_count_writes()
    monkeypatch.setattr(training, "MIN_BLOCKS_PER_WAVE", 2)
    assert fit_and_count_writes() == (baseline_vectors, n_writes + 4)
