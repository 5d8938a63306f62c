"""Versioned Parquet tables that jobs write and update incrementally."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.sifting import apply_bloom_filter, split_by_bloom_filter
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import (
    FLAG,
    SOURCE_TABLES,
    EVENT_STAMP_SCHEMA,
    TABLE_KEYS,
    build_schema,
)
from shelfrank.session import run_concurrently, create_local_df
from shelfrank.sources import files
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.site import Site
from shelfrank.sources.versions import FULL, Version, VersionedFolder

APPEND = "append"
PATCH = "patch"

# Each delta (append or patch) slows down reads, so compact them once this many accumulate.
MAX_CHANGES = 32
# Compaction rewrites the base once the deltas exceed this fraction of its size.
REWRITE_SHARE = 0.25
BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class StoredTable(VersionedFolder):
    """A merge-on-read table made of a base version and subsequent deltas (appends and patches).

    Each write is atomic. A write with a ``label`` is applied at most once, which makes job reruns and
    replayed micro-batches idempotent. ``schema`` and ``keys`` are required only for keyed operations. Once a
    large keyed table is updated incrementally, its base is bucketed by key hash, so key lookups scan only
    the matching buckets.
    """

    schema: StructType | None = None
    keys: Sequence[str] = ()

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the current snapshot."""
        self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(df, APPEND, label)

    def append_new(self, df: DataFrame, label: str = "") -> None:
        """Append only the rows whose key is not already in the table."""
        existing_keys_df = self.read_if_any(df.select(*self.keys).distinct()).select(
            *self.keys
        )
        self.append(
            df.join(existing_keys_df, list(self.keys), "left_anti").select(df.columns),
            label,
        )

    def patch(self, keys_df: DataFrame, df: DataFrame, label: str = "") -> None:
        """Replace all rows matching ``keys_df`` with ``df``, without rewriting rows for other keys."""
        if not self.exists():
            self.replace(df, label)
            return
        tombstones_df = keys_df.select(*self.keys, F.lit(True).alias("_touched"))
        # Rebalance to avoid small files, since every subsequent read opens them.
        self._write(
            df.unionByName(tombstones_df, allowMissingColumns=True).hint("rebalance"),
            PATCH,
            label,
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the distinct keys in ``keys_df``.

        Later writes do not affect the returned DataFrame.
        """
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no completely written table")
        return self._visible(
            self._base_paths(versions[0], keys_df), versions[1:], keys_df
        )

    def read_if_any(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(keys_df)
            if self.exists()
            else create_local_df(self.spark, [], self.schema)
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n_buckets)).alias("bucket")

    def _base_paths(self, base: Version, keys_df: DataFrame | None) -> list[str]:
        if keys_df is None or base.n_buckets == 1:
            return [self.path_of(base)]
        bucket_dirs = {
            f"bucket={row.bucket}"
            for row in keys_df.select(self._bucket(base.n_buckets)).distinct().collect()
        }
        return [
            path
            for path in files.glob(self.spark, f"{self.path_of(base)}/*")
            if path.rpartition("/")[2] in bucket_dirs
        ]

    def _scan(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            list(paths), "parquet", schema, recursiveFileLookup=True
        )

    def _visible(
        self,
        base_paths: list[str],
        deltas: Sequence[Version],
        keys_df: DataFrame | None,
    ) -> DataFrame:
        """Merge the base and deltas. Each patch starts a layer whose tombstones mask matching keys in earlier layers."""
        layers = [base_paths]
        for version in deltas:
            if version.kind == PATCH:
                layers.append([])
            layers[-1].append(self.path_of(version))
        if len(layers) == 1:
            return self._restrict(self._scan(layers[0], self.schema), keys_df)

        patch_schema = build_schema(self.schema, _touched=FLAG)
        layer_dfs = [
            self._scan(paths, patch_schema).withColumn("_layer", F.lit(n))
            for n, paths in enumerate(layers)
        ]
        tombstones_df = reduce(DataFrame.union, layer_dfs[1:]).filter("_touched")
        latest_layer_df = tombstones_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_newest")
        )
        data_df = reduce(DataFrame.union, layer_dfs).filter(F.col("_touched").isNull())
        is_current = F.col("_newest").isNull() | (F.col("_layer") >= F.col("_newest"))

        def apply_tombstones(df: DataFrame) -> DataFrame:
            return (
                spread_join(df, latest_layer_df, self.keys, "left", skew_of=data_df)
                .filter(is_current)
                .select(self.schema.names)
            )

        if keys_df is not None:
            return apply_tombstones(self._restrict(data_df, keys_df))
        candidates_df, unchanged_df = split_by_bloom_filter(
            data_df, tombstones_df, self.keys
        )
        return apply_tombstones(candidates_df).union(
            unchanged_df.select(self.schema.names)
        )

    def _restrict(self, df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
        if keys_df is None:
            return df
        candidates_df = apply_bloom_filter(df, keys_df, self.keys)
        return spread_join(
            candidates_df,
            keys_df.select(*self.keys),
            self.keys,
            "left_semi",
            skew_of=df,
        ).select(df.columns)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if self.has(label):
            return
        with self.new_version(
            label, kind, () if kind == FULL else self.live_versions()
        ) as folder:
            df.write.parquet(folder)
        if kind != FULL:
            self._tidy()

    def _tidy(self) -> None:
        """Compact or bucket the table as needed to keep reads fast, at a cost proportional to the deltas."""
        base, *deltas = self.live_versions()
        needs_compaction = len(deltas) >= MAX_CHANGES
        is_unbucketed = bool(self.keys) and base.n_buckets == 1
        if not (needs_compaction or is_unbucketed):
            return
        base_bytes = files.size(self.spark, self.path_of(base))
        delta_bytes = (
            sum(files.size(self.spark, self.path_of(version)) for version in deltas)
            if needs_compaction
            else 0
        )
        if delta_bytes > REWRITE_SHARE * base_bytes or (
            is_unbucketed and base_bytes > BUCKET_BYTES
        ):
            self._rewrite(
                min(math.ceil((base_bytes + delta_bytes) / BUCKET_BYTES), MAX_BUCKETS)
                if self.keys
                else 1
            )
        elif needs_compaction:
            self._fold(base, deltas)

    def _rewrite(self, n_buckets: int) -> None:
        with self.new_version(n_buckets=n_buckets) as folder:
            if n_buckets == 1:
                self.read().hint("rebalance").write.parquet(folder)
            else:
                bucketed_df = self.read().select("*", self._bucket(n_buckets))
                bucketed_df.hint("rebalance", "bucket").write.partitionBy(
                    "bucket"
                ).parquet(folder)

    def _fold(self, base: Version, deltas: Sequence[Version]) -> None:
        compacted_df = self._visible([], deltas, None)
        if patch_paths := [
            self.path_of(version) for version in deltas if version.kind == PATCH
        ]:
            tombstones_df = self._scan(
                patch_paths, build_schema(self.schema, _touched=FLAG)
            ).filter("_touched")
            compacted_df = compacted_df.unionByName(
                tombstones_df.distinct(), allowMissingColumns=True
            )
        with self.new_version(
            kind=PATCH if patch_paths else APPEND, on_top_of=[base]
        ) as folder:
            compacted_df.hint("rebalance").write.parquet(folder)


@dataclass(frozen=True)
class Warehouse:
    """An output folder with one subfolder per table and rejected input under ``quarantine``."""

    spark: SparkSession
    folder: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage for trial runs."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def trial_copy(cls, site: Site, *table_names: str) -> "Warehouse":
        """Create a scratch warehouse seeded with copies of the given source tables."""
        return cls.in_scratch(site.spark).start_from(site, *table_names)

    def start_from(self, site: Site, *table_names: str) -> "Warehouse":
        """Seed the warehouse with the given source tables, skipping any that already exist."""
        missing_tables = [name for name in table_names if not self.table(name).exists()]
        run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, site[name]) for name in missing_tables),
        )
        return self

    def table(
        self, name: str, schema: StructType | None = None, keys: Sequence[str] = ()
    ) -> StoredTable:
        """Return a table by name. Source tables default to their declared schema and keys."""
        schema = schema or SOURCE_TABLES.get(name)
        keys = keys or TABLE_KEYS.get(name, ())
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def stamped_table(self, name: str) -> StoredTable:
        """Return a source table with an extra ``added_at`` column, populated for rows ingested from a feed."""
        return self.table(
            name, build_schema(SOURCE_TABLES[name], added_at=EVENT_STAMP_SCHEMA)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def quarantine(
        self, name: str, schema: StructType | None = None, keys: Sequence[str] = ()
    ) -> StoredTable:
        """Return the quarantine table for a job's rejected input."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{name}", schema, keys)

    def files(self, name: str) -> VersionedFolder:
        """Return a versioned folder for non-table output, such as an export or a model."""
        return VersionedFolder(self.spark, f"{self.folder}/{name}")
