"""Audit replicas of WARC archives with Merkle trees and locate mismatched records.

Each leaf hashes, in order, the records that start within one byte range. Each internal node hashes a group of
consecutive child nodes. Ranges have fixed offsets, so a corrupt record does not affect the rest of the tree.
An audit compares the roots and then descends only into mismatched nodes.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import stage_to_storage
from shelfrank.llm.warc import read_records


class FixityTrees:
    """Merkle trees for every archive in ``replicas``, a mapping from replica name to folder.

    ``levels`` holds the nodes (``replica``, ``archive``, ``node``, ``sha256``) from the leaves up to the roots.
    """

    def __init__(
        self,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: int = 32 << 10,
        fanout: int = 32,
    ):
        if not replicas or range_bytes < 1 or fanout < 2:
            raise ValueError(
                "an audit needs a replica, a positive range_bytes and a fanout of at least 2"
            )
        self.replicas = sorted(replicas)
        self._range_bytes = range_bytes
        self._fanout = fanout
        replica_dfs = (
            read_records(spark, folder, with_content=False).withColumn(
                "replica", F.lit(name)
            )
            for name, folder in replicas.items()
        )
        self.records = stage_to_storage(reduce(DataFrame.unionByName, replica_dfs))
        self.levels = [
            _hash_parent_nodes(
                self.records.withColumnRenamed("offset", "node"), range_bytes, level=0
            )
        ]
        max_node_index = (
            self.records.agg(F.max("offset")).first()[0] or 0
        ) // range_bytes
        while max_node_index:
            self.levels.append(
                _hash_parent_nodes(self.levels[-1], fanout, len(self.levels))
            )
            max_node_index //= fanout

    def roots(self) -> DataFrame:
        """Return the ``root`` hash of each ``archive`` in each ``replica``."""
        return self.levels[-1].select(
            "archive", "replica", F.lower(F.hex("sha256")).alias("root")
        )

    def suspect_ranges(self) -> DataFrame:
        """Traverse the trees top-down and return the leaves (``archive``, ``node``) that differ between replicas."""
        mismatched = self._disputed(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            mismatched = self._disputed(
                _select_child_nodes(level, mismatched, self._fanout)
            )
        return mismatched

    def faults(self) -> DataFrame:
        """Return one row per replica that lacks the trusted record at a given ``archive`` and ``offset``.

        The trusted record is the intact version held by the most replicas; a tie means there is none. ``fault``
        is ``corrupt`` if the record fails its integrity checks (even if all replicas are identical), ``missing``
        if no record starts at the offset (e.g. a truncated or absent file), and ``diverged`` otherwise. ``length``,
        ``record_id``, ``url`` and the ``repair_from`` replica come from the trusted record, or are null without one.
        The result is empty if all replicas are intact and identical, including when they are empty.
        """
        records = self.records.withColumn("node", F.col("offset"))
        corrupt = records.filter(~F.col("intact")).select(
            "archive", _parent_index(self._range_bytes).alias("node")
        )
        candidates = _select_child_nodes(
            records, self.suspect_ranges().unionByName(corrupt), self._range_bytes
        )

        detail_cols = "intact", "length", "record_id", "url"
        replica_names = F.sort_array(F.collect_list("replica")).alias("holders")
        versions = candidates.groupBy("archive", "offset", "sha256", *detail_cols).agg(
            replica_names
        )
        version = F.struct(
            F.when(F.col("intact"), F.size("holders")).otherwise(0).alias("votes"),
            "holders",
            *detail_cols,
        )
        versions_by_offset = versions.groupBy("archive", "offset").agg(
            F.sort_array(F.collect_list(version), False).alias("versions")
        )

        top_version = F.get("versions", 0)
        runner_up = F.get("versions", 1)
        trusted_version = F.when(
            top_version["votes"] > F.coalesce(runner_up["votes"], F.lit(0)), top_version
        )
        replica_version = F.get(
            F.filter(
                "versions", lambda v: F.array_contains(v["holders"], F.col("replica"))
            ),
            0,
        )
        per_replica = versions_by_offset.withColumn(
            "replica", F.explode(F.lit(self.replicas))
        )
        per_replica = per_replica.withColumns(
            {"trusted": trusted_version, "held": replica_version}
        )
        fault = (
            F.when(F.col("held").isNull(), "missing")
            .when(F.col("held.intact"), "diverged")
            .otherwise("corrupt")
        )
        return per_replica.filter(
            ~F.coalesce(F.col("held") == F.col("trusted"), F.lit(False))
        ).select(
            "archive",
            "offset",
            "replica",
            fault.alias("fault"),
            *(F.col("trusted")[name].alias(name) for name in detail_cols[1:]),
            F.get("trusted.holders", 0).alias("repair_from"),
        )

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        all_match = (F.count("*") == len(self.replicas)) & (
            F.min("sha256") == F.max("sha256")
        )
        return stage_to_storage(
            nodes.groupBy("archive", "node")
            .agg(all_match.alias("agreed"))
            .filter("NOT agreed")
            .drop("agreed")
        )


def _parent_index(width: int) -> Column:
    return F.expr(f"node div {width:d}")


def _hash_parent_nodes(nodes: DataFrame, width: int, level: int) -> DataFrame:
    """Build one parent per ``width`` positions by hashing the level, then each child's position and hash in order."""
    child_bytes = F.concat(F.unhex(F.lpad(F.hex("node"), 16, "0")), "sha256")
    children_hex = F.array_join(F.sort_array(F.collect_list(F.hex(child_bytes))), "")
    digest = F.unhex(
        F.sha2(F.unhex(F.concat(F.lit(f"{level:02x}"), children_hex)), 256)
    )
    parents = nodes.groupBy(
        "replica", "archive", _parent_index(width).alias("parent")
    ).agg(digest.alias("sha256"))
    return stage_to_storage(parents.withColumnRenamed("parent", "node"))


def _select_child_nodes(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    parent_keys = parents.withColumnRenamed("node", "parent")
    return (
        nodes.withColumn("parent", _parent_index(width))
        .join(parent_keys, ["archive", "parent"], "left_semi")
        .drop("parent")
    )
