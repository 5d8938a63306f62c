"""Trained ALS model: user and book latent factor tables keyed by the site's original IDs."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shelfrank.functions.scores import dot
from shelfrank.operators.sifting import apply_bloom_filter
from shelfrank.operators.skew import spread_join
from shelfrank.schemas import LONG, TEXT, build_schema
from shelfrank.session import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.versions import VersionedFolder

USER_VECTORS_SCHEMA = build_schema(
    user_id=TEXT, n_ratings=LONG, factors=ArrayType(FloatType())
)
BOOK_VECTORS_SCHEMA = build_schema(
    book_id=TEXT, n_ratings=LONG, sole_rater=TEXT, factors=ArrayType(FloatType())
)


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters. ``reg`` is scaled by each ID's rating count; ``centered`` subtracts the global mean first."""

    rank: int = 16
    iterations: int = 10
    reg: float = 0.1
    seed: int = 42
    centered: bool = False

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError("rank, iterations and reg must be positive")


@dataclass(frozen=True)
class TasteModel:
    """A matrix factorisation model that serves recommendations without the training ratings.

    ``users`` and ``books`` follow ``USER_VECTORS_SCHEMA`` and ``BOOK_VECTORS_SCHEMA``; ``sole_rater`` is set for
    books rated by only one user. A prediction is ``offset`` plus the dot product, and is not clipped.
    """

    users: DataFrame
    books: DataFrame
    settings: Settings
    offset: float = 0.0

    def vectors(self) -> DataFrame:
        """Return the union of user and book factors as ``side``, ``id``, ``n_ratings`` and ``factors``."""
        users, books = (
            table.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("id"),
                "n_ratings",
                "factors",
            )
            for side, table in (("user", self.users), ("book", self.books))
        )
        return users.union(books)

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add the same columns as :meth:`predict`, plus ``user_factors`` and ``book_factors``."""
        users = self.users.select("user_id", F.col("factors").alias("user_factors"))
        books = self.books.select(
            "book_id", "n_ratings", F.col("factors").alias("book_factors")
        )
        users = apply_bloom_filter(users, pairs, ["user_id"])
        books = apply_bloom_filter(books, pairs, ["book_id"])
        joined = spread_join(
            spread_join(pairs, users, "user_id"), books, "book_id", skew_of=pairs
        )
        return joined.withColumn(
            "prediction",
            dot("user_factors", "book_factors", self.settings.rank) + self.offset,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the book's ``n_ratings`` and a ``prediction`` to each row. Rows with IDs unseen in training are dropped."""
        return self.with_vectors(pairs).select(
            *pairs.columns, "n_ratings", "prediction"
        )

    def save(self, target: VersionedFolder, label: str = "") -> "TasteModel":
        """Save a new version and return the reloaded model. Earlier versions remain usable."""
        with target.new_version(label) as version_dir:
            run_concurrently(
                target.spark,
                lambda: self.users.select(USER_VECTORS_SCHEMA.names).write.parquet(
                    f"{version_dir}/users"
                ),
                lambda: self.books.select(BOOK_VECTORS_SCHEMA.names).write.parquet(
                    f"{version_dir}/books"
                ),
            )
            metadata = {"settings": asdict(self.settings), "offset": self.offset}
            files.write_text(
                target.spark, f"{version_dir}/model.json", json.dumps(metadata)
            )
        return self.load(target)

    @classmethod
    def load(cls, source: VersionedFolder) -> "TasteModel":
        """Load the latest committed model version. Raises ``FileNotFoundError`` if there is none."""
        spark, version_dir = source.spark, source.latest()
        metadata = json.loads(files.read_text(spark, f"{version_dir}/model.json"))
        return cls(
            spark.read.schema(USER_VECTORS_SCHEMA).parquet(f"{version_dir}/users"),
            spark.read.schema(BOOK_VECTORS_SCHEMA).parquet(f"{version_dir}/books"),
            Settings(**metadata["settings"]),
            metadata["offset"],
        )
