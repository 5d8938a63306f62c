"""Connected components by iterative graph contraction, and groups of raters connected through shared books."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ranking import number_rows
from shelfrank.operators.ratings import filter_complete_ratings, count_ratings
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import PAIR
from shelfrank.sources.scratch import materialize, self_cleaning


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node of the undirected edges (``a``, ``b``) the ``label`` of its connected component.

    A label is one of the component's nodes. Nodes that have only self-loops are omitted.

    Each iteration relabels every node with the highest-degree node among itself and its neighbours and drops
    the resulting self-loops, so a hub's neighbourhood is contracted in one iteration. Ties are broken by a
    hash that changes with each iteration, so a long path also shrinks by a constant factor every time.
    Neighbourhoods are only ever aggregated to a maximum, so there is no limit on a hub's degree.
    """
    label_mappings = []
    for iteration in count():
        both_directions = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        symmetric_edges = materialize(
            edges.filter(F.col("a") != F.col("b"))
            .select(F.inline(both_directions))
            .distinct()
        )
        if symmetric_edges.isEmpty():
            break
        priority = F.count("*") + F.hash("b", F.lit(iteration)) / 2**33
        nodes = symmetric_edges.groupBy("b").agg(priority.alias("appeal"))
        candidates = spread_join(symmetric_edges, nodes, "b").unionByName(
            nodes.withColumn("a", F.col("b"))
        )
        label_mapping = materialize(
            candidates.groupBy("a").agg(F.max_by("b", "appeal")).toDF("node", "label")
        )
        label_mappings.append(label_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(symmetric_edges, "a", label_mapping),
            "b",
            label_mapping,
            skew_of=symmetric_edges,
        )

    # Compose the mappings in reverse order so that each is processed only once.
    labels = (
        label_mappings.pop()
        if label_mappings
        else symmetric_edges.toDF("node", "label")
    )
    for label_mapping in reversed(label_mappings):
        labels = materialize(_relabel_nodes(label_mapping, "label", labels))
    return labels


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    joined = spread_join(
        df, labels.toDF(column, "_label"), column, "left", skew_of=skew_of
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


@self_cleaning
def co_reading_groups(ratings: DataFrame) -> DataFrame:
    """Return each rater's group, identified by its smallest user id, with the group's rater and book counts.

    Each rater's books are linked to the most-rated one among them, the hub. This connects the same books as
    linking every pair of a book's raters would, with at most one edge per rating and only books as nodes.
    """
    books = number_rows(
        count_ratings(ratings, "book_id"), ["n_ratings", "book_id"], "number"
    )
    user_books = spread_join(
        filter_complete_ratings(ratings).select(PAIR),
        books.select("book_id", "number"),
        "book_id",
    )
    user_books = materialize(user_books.select("user_id", "number"))
    hubs = materialize(user_books.groupBy("user_id").agg(F.max("number").alias("hub")))
    labels = label_connected_components(
        spread_join(user_books, hubs, "user_id").select("hub", "number").toDF("a", "b")
    )

    user_components = materialize(_relabel_nodes(hubs, "hub", labels))
    rater_stats = user_components.groupBy("hub").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("n_raters")
    )
    book_components = _relabel_nodes(
        books.select(F.col("number").alias("hub")), "hub", labels
    )
    groups = rater_stats.join(
        book_components.groupBy("hub").agg(F.count("*").alias("n_books")), "hub"
    )
    return spread_join(user_components, groups, "hub").select(
        "user_id", "group_id", "n_raters", "n_books"
    )
