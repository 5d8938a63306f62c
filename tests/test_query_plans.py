"""Test the physical plan properties that determine whether a query scales."""

import pytest

from shelfrank.queries import pages, statistics
from shelfrank.sources import scratch


@pytest.fixture
def plan(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query and every intermediate table it writes."""
    original_write = scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, *args: df.explain("formatted") or original_write(df, *args),
    )

    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(statistics.book_stats)
    assert "IsNotNull(user_id)" in plan_text and "IsNotNull(rating)" in plan_text
    assert "ReadSchema: struct<user_id:string,book_id:string,rating:int>" in plan_text
    assert "EqualTo(route,login)" in plan(pages.login_check)


def test_top_k_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan(pages.popular_books)
    assert "row_number(), 30, Partial" in plan(pages.admin_find_readers)


def test_pagination_avoids_window_functions(plan):
    assert "Window" not in plan(pages.admin_book_pages)


@pytest.mark.parametrize(
    "query",
    [
        pages.search_books,
        pages.recs_with_popular_fallback,
        statistics.candidate_counts,
        statistics.rescale_stored_scores,
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(plan, query):
    plan_text = plan(query)
    assert (
        "CartesianProduct" not in plan_text
        and "NestedLoopJoin" not in plan_text
        and "BatchEvalPython" not in plan_text
    )
