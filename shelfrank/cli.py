"""Command-line interface. Each ``@command`` function is a subcommand, and its parameters are the options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.ids import normalize_book_ids
from shelfrank.operators.ranking import PAGE_SIZE, get_page
from shelfrank.operators.ratings import SAMPLE_SEED, SAMPLE_SIZE
from shelfrank.operators.search import search_titles
from shelfrank.plans import changing, exporting, loading, modelling, publishing, serving
from shelfrank.plans.events import apply_events
from shelfrank.queries import all_queries
from shelfrank.recommenders import als, also_read, user_cf
from shelfrank.recommenders.als.serving import N_BOOKS
from shelfrank.schemas import SOURCE_TABLES, TABLE_KEYS
from shelfrank.session import build_session
from shelfrank.sources.database import configured_database
from shelfrank.sources.feeds import read_feed
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.site import Site
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming import recommendations, tables
from shelfrank.streaming.runner import Runner, await_streams

T = TypeVar("T")

COMMANDS: dict[str, Callable[..., None]] = {}

_SAMPLED_RECS = "sampled_recs_csv"


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a subcommand. Its first parameter, if any, is the session or the warehouse given by ``--target``."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _get_choice(choices: Mapping[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(
            f"unknown name {name!r}; choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


def _read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return normalize_book_ids(
        spark.read.schema(SOURCE_TABLES[schema_name]).parquet(path)
    )


def _read_users(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema("user_id string").parquet(path) if path else None


def _write_or_show(df: DataFrame, output: str) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.orderBy(df.columns[:2]).show(truncate=40)


@command
def list_queries() -> None:
    """Print the name and description of every built-in query."""
    print(
        "\n".join(
            f"{name:<28}{function.__doc__}" for name, function in all_queries().items()
        )
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a built-in query on a directory of source tables. Show the first rows, or write the result as Parquet."""
    _write_or_show(_get_choice(all_queries(), name)(spark, data), output)


@command
def init(target: Warehouse, data: str = "") -> None:
    """Initialize a warehouse with five empty tables, or copy them from a directory of source tables."""
    if data:
        target.start_from(Site(target.spark, data), *TABLE_KEYS)
    else:
        loading.create_tables(target)


@command
def load(
    target: Warehouse, dump: str, replace: bool = False, encoding: str = "UTF-8"
) -> None:
    """Load the five tables from a raw dump."""
    loading.load_database(dump, target, replace=replace, encoding=encoding).show()


@command
def check_dump(target: Warehouse, dump: str, encoding: str = "UTF-8") -> None:
    """Quarantine the lines of a dump that a load would reject, and count them."""
    loading.check_dump(dump, target, encoding=encoding).groupBy(
        "dataset", "reason"
    ).count().show()


@command
def refresh_recs(target: Warehouse, dump: str, encoding: str = "UTF-8") -> None:
    """Replace the stored recommendations with those from a dump."""
    loading.refresh_recs(dump, target, encoding, cautious=True)


@command
def export_csv(target: Warehouse) -> None:
    """Export the catalog, readers and ratings as CSV, and print the output directory."""
    export = target.files("export")
    exporting.export_csv(exporting.tables_to_export(target.read), export)
    print(export.latest())


@command
def copy_to_database(target: Warehouse) -> None:
    """Copy the catalog, readers and ratings to the database configured by spark.shelfrank.jdbc.url."""
    with configured_database(target.spark) as database:
        copied_tables = exporting.copy_to_database(
            exporting.tables_to_export(target.read), database
        )
        exporting.column_measures(copied_tables).show()


@command
def change(target: Warehouse, name: str, feed: str, batch_name: str = "") -> None:
    """Apply a Parquet batch of reader actions or catalog changes to carts, readers or books."""
    handler = _get_choice({option.name: option for option in changing.CHANGES}, name)
    handler.apply(_read_parquet(target.spark, feed, handler.feed), target, batch_name)


@command
def apply_feeds(
    target: Warehouse, actions: str, changes: str, batch_name: str = ""
) -> None:
    """Apply Parquet batches of reader actions and catalog changes to all five tables, in event-time order."""
    feeds = _read_parquet(target.spark, actions, "reader_actions"), _read_parquet(
        target.spark, changes, "catalog_changes"
    )
    apply_events(*feeds, target, batch_name and f"apply-feeds-{batch_name}")


@command
def upsert_ratings(target: Warehouse, feed: str, batch_name: str = "") -> None:
    """Upsert the star ratings from a Parquet batch of reader actions."""
    changing.upsert_ratings(
        _read_parquet(target.spark, feed, "reader_actions"), target, batch_name
    )


@command
def apply_views(
    target: Warehouse, feed: str, batch_name: str = "", half_points: bool = False
) -> None:
    """Apply the view events from a Parquet batch of reader actions."""
    actions = _read_parquet(target.spark, feed, "reader_actions")
    changing.apply_views(
        actions, target.read("books"), target, batch_name, whole_points=not half_points
    )


@command
def sample_recs(
    target: Warehouse,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    list_length: int = user_cf.N_BOOKS,
) -> None:
    """Write a recommendations file for a sample of raters, and print the output directory."""
    files = target.files(_SAMPLED_RECS)
    publishing.write_sampled_batch(
        target.read("ratings"), files, sample_size, seed, list_length
    )
    print(files.latest())


@command
def publish_recs(
    target: Warehouse, files: str = "", keep_history: bool = False
) -> None:
    """Publish a directory of recommendation files to the warehouse. Defaults to the latest sample-recs output."""
    publishing.publish_recs_file(
        files or target.files(_SAMPLED_RECS).latest(), target, keep_history=keep_history
    )


@command
def rebuild_recs(target: Warehouse, keep_history: bool = False) -> None:
    """Recompute recommendations for all users, and overwrite or merge into the stored ones."""
    publish = publishing.merge_recs if keep_history else publishing.rebuild_recs
    publish(target.read("ratings"), target)


@command
def refresh_cycle(target: Warehouse, run: str = "") -> None:
    """Export the ratings, compute a recommendations file and reload from it. Named runs are resumable."""
    publishing.refresh_recs_via_files(target.read("ratings"), target, run)


@command
def train(
    target: Warehouse,
    rank: int = als.Settings.rank,
    iterations: int = als.Settings.iterations,
    reg: float = als.Settings.reg,
    seed: int = als.Settings.seed,
) -> None:
    """Train the model on the warehouse's ratings, including posted ratings, and save it."""
    modelling.train_model(
        modelling.training_ratings(target),
        target,
        als.Settings(rank, iterations, reg, seed),
    )


@command
def retrain(target: Warehouse) -> None:
    """Retrain on all current ratings with the saved model's hyperparameters."""
    modelling.retrain(target)


@command
def tune(target: Warehouse) -> None:
    """Tune rank and regularisation on held-out error, and save the best model."""
    modelling.choose_settings(modelling.all_ratings(target), target).show()


@command
def start_model(target: Warehouse, dump: str, output: str = "") -> None:
    """Load a dump's ratings and catalog, train the model, and generate recommendations for every rater."""
    _write_or_show(modelling.start_from_dump(dump, target), output)


@command
def add_ratings(target: Warehouse, posts: str, batch_name: str = "") -> None:
    """Store a Parquet batch of posted ratings and retrain with the saved model's hyperparameters."""
    modelling.accept_posts(
        _read_parquet(target.spark, posts, "rating_posts"), target, batch_name
    )
    modelling.retrain(target, batch_name)


@command
def fold_in(target: Warehouse, posts: str) -> None:
    """Store a Parquet batch of posted ratings and refit only those users' factor vectors."""
    modelling.fold_in_posts(_read_parquet(target.spark, posts, "rating_posts"), target)


@command
def recommend(
    target: Warehouse,
    users: str = "",
    k: int = N_BOOKS,
    unseen: bool = False,
    output: str = "",
) -> None:
    """Recommend the top k books with the saved model, for all users in the model or a Parquet table of user_id."""
    _write_or_show(
        serving.learned_lists(
            target, _read_users(target.spark, users), k, unseen=unseen
        ),
        output,
    )


@command
def also_read_lists(
    target: Warehouse, users: str = "", k: int = also_read.N_BOOKS, output: str = ""
) -> None:
    """Recommend the top k books based on browsing history, for all users or a Parquet table of user_id."""
    _write_or_show(
        serving.also_read_lists(target, _read_users(target.spark, users), k), output
    )


@command
def refresh_also_read(target: Warehouse) -> None:
    """Refresh the precomputed recommendations served by the also-read stream."""
    recommendations.refresh_also_read_lists(target)


@command
def page(target: Warehouse, name: str, users: str = "", output: str = "") -> None:
    """Build the history, cart or stored page, for all users or a Parquet table of user_id."""
    _get_choice(serving.USER_PAGES, name)
    _write_or_show(
        serving.user_page(target, name, _read_users(target.spark, users)), output
    )


@command
def search(target: Warehouse, requests: str, output: str = "") -> None:
    """Search the warehouse's titles for each keyword in a Parquet table of requests."""
    _write_or_show(
        search_titles(
            _read_parquet(target.spark, requests, "page_requests"), target.read("books")
        ),
        output,
    )


@command
def browse(target: Warehouse, name: str, number: int = 0) -> None:
    """Show one of the first pages of a table, in deterministic order."""
    _get_choice(TABLE_KEYS, name)
    get_page(target.read(name), number).show(PAGE_SIZE, truncate=40)


@command
def score(target: Warehouse, pairs: str, output: str = "") -> None:
    """Predict ratings for a Parquet table of (user_id, book_id) pairs with the saved model."""
    _write_or_show(
        modelling.score_pairs(_read_parquet(target.spark, pairs, "carts"), target),
        output,
    )


@command
def stream(
    target: Warehouse,
    name: str,
    feed: str,
    second_feed: str = "",
    interval: str = "",
    files_per_batch: int = 0,
    state_partitions: int = 0,
) -> None:
    """Stream a directory of feed files until caught up, or indefinitely with a trigger interval such as "1 minute".

    The second feed provides the catalog changes for "site" and the page requests for "live-also-read".
    """
    runner = Runner(target, interval or None, state_partitions or None)
    read_main, read_second = (
        partial(read_feed, target.spark, path, files_per_batch=files_per_batch)
        for path in (feed, second_feed)
    )
    ratings = partial(target.read, "ratings")
    stream_factories = {
        "site": lambda: tables.start_site_stream(
            read_main("reader_actions"),
            read_second("catalog_changes") if second_feed else None,
            runner,
        ),
        "views": lambda: tables.start_half_point_views_stream(
            read_main("reader_actions"), runner
        ),
        "accounts": lambda: tables.start_accounts_stream(
            read_main("reader_actions"), runner
        ),
        "catalog": lambda: tables.start_catalog_stream(
            read_main("catalog_changes"), runner
        ),
        "book-stats": lambda: recommendations.start_book_stats_stream(
            read_main("rating_posts"), ratings(), runner
        ),
        "popular": lambda: recommendations.start_popular_books_stream(
            read_main("reader_actions"), ratings(), runner
        ),
        "model": lambda: recommendations.start_model_retraining_stream(
            read_main("rating_posts"), runner
        ),
        "also-read": lambda: recommendations.start_precomputed_also_read_stream(
            read_main("page_requests"), runner
        ),
        "live-also-read": lambda: recommendations.start_also_read_stream(
            read_main("reader_actions"), read_second("page_requests"), runner
        ),
    }
    await_streams(_get_choice(stream_factories, name)())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank", description="Rating analytics and book recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            param_type = parameter.annotation
            if param_type is Warehouse:
                subparser.add_argument(flag, required=True, help="the warehouse folder")
            elif param_type is bool:
                subparser.add_argument(flag, action="store_true")
            elif param_type is not SparkSession:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    type=param_type,
                    default=parameter.default,
                    required=is_required,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and clean up its scratch data."""
    options = vars(_build_parser().parse_args(argv))
    function = COMMANDS[options.pop("command")]
    if not inspect.signature(function).parameters:
        function()
        return
    spark = build_session()
    try:
        with scratch_scope(spark):
            function(
                (
                    Warehouse(spark, options.pop("target"))
                    if "target" in options
                    else spark
                ),
                **options,
            )
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc
