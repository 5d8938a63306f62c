"""Streaming jobs that update statistics, rankings and the model, or serve recommendation requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.as_of import with_latest_event
from shelfrank.operators.browsing import reader_views
from shelfrank.operators.catalog import filter_to_catalog
from shelfrank.operators.merge import matching_rows, union_by_name, upsert_rows
from shelfrank.operators.posts import payload_lines, posted_ratings
from shelfrank.operators.ratings import (
    compute_book_totals,
    get_latest_star_ratings,
    with_mean_and_eligibility,
)
from shelfrank.operators.skew import spread_join
from shelfrank.plans import modelling, serving
from shelfrank.recommenders import also_read, popular
from shelfrank.schemas import DOUBLE, FLAG, INT, LONG, PAIR, TEXT, TIME, build_schema
from shelfrank.session import run_concurrently, create_local_df
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.warehouse import StoredTable, Warehouse
from shelfrank.streaming.runner import Runner

BOOK_TOTALS_SCHEMA = build_schema(book_id=TEXT, n_ratings=LONG, rating_sum=LONG)
BOOK_STATS_SCHEMA = build_schema(
    book_id=TEXT,
    n_ratings=LONG,
    rating_sum=DOUBLE,
    n_posted=LONG,
    avg_rating=DOUBLE,
    eligible=FLAG,
)
RESPONSES_SCHEMA = build_schema(
    request_id=LONG, rank=INT, user_id=TEXT, book_id=TEXT, score=LONG
)

_ALSO_READ_LISTS_TABLE = "also_read_lists"


def book_stats(warehouse: Warehouse) -> StoredTable:
    """Return the table maintained by :func:`start_book_stats_stream`."""
    return warehouse.table("book_stats", BOOK_STATS_SCHEMA, ["book_id"])


def popular_books(warehouse: Warehouse) -> StoredTable:
    """Return the table maintained by :func:`start_popular_books_stream`."""
    return warehouse.table("popular_books")


def also_read_answers(warehouse: Warehouse) -> StoredTable:
    """Return the table maintained by :func:`start_precomputed_also_read_stream` or :func:`start_also_read_stream`."""
    return warehouse.table("also_read_answers", RESPONSES_SCHEMA, ["request_id"])


def _add_increments(current_totals: DataFrame, increments: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in increments.columns if name != "book_id"]
    return (
        current_totals.select(increments.columns)
        .union(increments)
        .groupBy("book_id")
        .agg(*sums)
    )


def start_book_stats_stream(
    posts: DataFrame, ratings: DataFrame, runner: Runner
) -> StreamingQuery:
    """Initialize each book's rating count and mean from ``ratings``, then update them with each posted rating."""
    table = book_stats(runner.target)
    if not table.exists():
        table.replace(
            with_mean_and_eligibility(compute_book_totals(ratings))
            .withColumn("n_posted", F.lit(0))
            .to(BOOK_STATS_SCHEMA)
        )

    def update_stats(batch_df: DataFrame, label: str) -> None:
        increments = compute_book_totals(
            posted_ratings(payload_lines(batch_df))
        ).withColumn("n_posted", F.col("n_ratings"))
        increments = materialize(increments)
        table.patch(
            increments,
            with_mean_and_eligibility(
                _add_increments(table.read(increments), increments)
            ),
            label,
        )

    return runner.start("book_stats", runner.each_once(posts, "post_id"), update_stats)


def start_popular_books_stream(
    actions: DataFrame, ratings: DataFrame, runner: Runner, k: int = popular.N_BOOKS
) -> StreamingQuery:
    """Maintain the top ``k`` books as incoming star ratings are upserted over the initial ``ratings``.

    Totals can decrease, so they are stored for all books. Each micro-batch adjusts them by the difference
    between the new and old ratings of the affected user-book pairs.
    """
    ratings_table = runner.target.table("popularity_ratings", ratings.schema, PAIR)
    totals_table = runner.target.table(
        "popularity_totals", BOOK_TOTALS_SCHEMA, ["book_id"]
    )
    ranking_table = popular_books(runner.target)
    if not ranking_table.exists():
        run_concurrently(
            ranking_table.spark,
            partial(ratings_table.replace, ratings),
            partial(totals_table.replace, compute_book_totals(ratings)),
        )
        ranking_table.replace(popular.top_books(totals_table.read(), k))

    def update_ranking(updates: DataFrame, label: str) -> None:
        old_ratings = materialize(ratings_table.read(updates))
        new_ratings = upsert_rows(old_ratings, updates, PAIR)
        retractions = compute_book_totals(old_ratings).select(
            "book_id", -F.col("n_ratings"), -F.col("rating_sum")
        )
        book_ids = updates.select("book_id").distinct()
        # Commit totals before ratings: on replay, they are either already committed or still see the old ratings.
        totals_table.patch(
            book_ids,
            _add_increments(
                totals_table.read(book_ids),
                compute_book_totals(new_ratings).union(retractions),
            ),
            label,
        )
        top_books = popular.top_books(totals_table.read(), k)
        run_concurrently(
            ranking_table.spark,
            partial(ratings_table.patch, updates, new_ratings, label),
            partial(ranking_table.replace, top_books, label),
        )

    return runner.start(
        "popular_books", get_latest_star_ratings(actions), update_ranking
    )


def start_model_retraining_stream(posts: DataFrame, runner: Runner) -> StreamingQuery:
    """Ingest each micro-batch of posted ratings, then retrain the model on all warehouse ratings and save it.

    The last committed model keeps serving during retraining, and its hyperparameters are reused.
    """

    def retrain(batch_df: DataFrame, label: str) -> None:
        modelling.accept_posts(batch_df, runner.target, label)
        modelling.retrain(runner.target, label)

    return runner.start("model", posts, retrain)


def refresh_also_read_lists(warehouse: Warehouse) -> None:
    """Recompute all users' also-read lists. A running :func:`start_precomputed_also_read_stream` uses them immediately."""
    with scratch_scope(warehouse.spark):
        warehouse.table(_ALSO_READ_LISTS_TABLE).replace(
            serving.also_read_lists(warehouse)
        )


def start_precomputed_also_read_stream(
    requests: DataFrame, runner: Runner
) -> StreamingQuery:
    """Serve also-read requests from precomputed lists, so each micro-batch needs only one join.

    The lists are computed on the first start and refreshed by :func:`refresh_also_read_lists`.
    """
    recs_table = runner.target.table(_ALSO_READ_LISTS_TABLE)
    responses_table = _init_responses_table(runner.target)
    if not recs_table.exists():
        refresh_also_read_lists(runner.target)

    def write_responses(batch_df: DataFrame, label: str) -> None:
        responses_table.append_new(
            materialize(
                spread_join(batch_df.distinct(), recs_table.read(), "user_id").select(
                    RESPONSES_SCHEMA.names
                )
            ),
            label,
        )

    return runner.start(
        "also_read", _filter_also_read_requests(requests), write_responses
    )


def start_also_read_stream(
    actions: DataFrame, requests: DataFrame, runner: Runner
) -> StreamingQuery:
    """Serve also-read requests from each user's stored history and their views as of the request time.

    Views and requests are logged. When a view arrives late, the user's requests at or after it are reprocessed.
    """
    warehouse = runner.target
    responses_table = _init_responses_table(runner.target)
    views_table = warehouse.table(
        "browsing_history",
        build_schema(user_id=TEXT, book_id=TEXT, ts=TIME),
        ["user_id"],
    )
    requests_table = warehouse.table(
        "also_read_requests",
        build_schema(request_id=LONG, user_id=TEXT, ts=TIME),
        ["user_id"],
    )

    def write_responses(batch_dfs: list[DataFrame], label: str) -> None:
        views, new_requests = batch_dfs
        views = materialize(
            _get_first_views(filter_to_catalog(views, warehouse.read("books")))
        )
        run_concurrently(
            warehouse.spark,
            partial(views_table.append, views, label),
            partial(requests_table.append, new_requests, label),
        )
        earliest_views = materialize(
            views.groupBy("user_id").agg(F.min("ts").alias("since"))
        )
        stale_requests = (
            spread_join(requests_table.read(earliest_views), earliest_views, "user_id")
            .filter("ts >= since")
            .drop("since")
        )
        pending_requests = materialize(
            new_requests.unionByName(stale_requests).distinct()
        )
        responses_table.patch(
            pending_requests,
            _compute_responses_as_of(pending_requests, views_table, warehouse),
            label,
        )

    return runner.start_together(
        "live_also_read",
        [reader_views(actions), _filter_also_read_requests(requests)],
        write_responses,
    )


def _filter_also_read_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("route = 'guess' AND user_id IS NOT NULL").select(
        "request_id", "user_id", "ts"
    )


def _init_responses_table(warehouse: Warehouse) -> StoredTable:
    responses_table = also_read_answers(warehouse)
    if not responses_table.exists():
        responses_table.replace(create_local_df(warehouse.spark, [], RESPONSES_SCHEMA))
    return responses_table


def _get_first_views(views: DataFrame) -> DataFrame:
    return views.groupBy(PAIR).agg(F.min("ts").alias("ts"))


def _compute_responses_as_of(
    requests: DataFrame, views_table: StoredTable, warehouse: Warehouse
) -> DataFrame:
    """Compute point-in-time recommendations once per ``visit``: a user's requests that share the same view history."""
    users = materialize(requests.select("user_id").distinct())
    stored_history = matching_rows(
        warehouse.read("stored_recs").select(PAIR), users, ["user_id"]
    )
    new_views = materialize(
        _get_first_views(views_table.read(users)).join(
            stored_history, PAIR, "left_anti"
        )
    )

    requests_as_of = with_latest_event(
        requests, new_views.drop("book_id"), "user_id"
    ).withColumn("until", F.col("latest.ts"))
    requests_as_of = materialize(
        requests_as_of.withColumn(
            "visit", F.to_json(F.struct("user_id", F.unix_micros("until")))
        )
    )
    visits = materialize(requests_as_of.select("visit", "user_id", "until").distinct())
    history = spread_join(
        union_by_name(stored_history, new_views), visits, "user_id", right_repeats=True
    )
    recs = also_read.recommend(
        history.filter("ts IS NULL OR ts <= until")
        .select("visit", "book_id")
        .toDF(*PAIR),
        warehouse.read("ratings"),
        targets=visits.select(F.col("visit").alias("user_id")),
    )
    catalog_recs = filter_to_catalog(recs, warehouse.read("books")).withColumnRenamed(
        "user_id", "visit"
    )
    return spread_join(requests_as_of, catalog_recs, "visit").select(
        RESPONSES_SCHEMA.names
    )
