"""Word-level language identification with a linear-chain conditional random field (CRF).

Corpora label documents rather than words, so excerpts in different languages are concatenated into synthetic
code-switched sequences with known word labels. From these, the CRF learns both the word features of each
language and the transition weights between languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import WORD
from shelfrank.llm.kernels.batches import run_bounds, text_slices
from shelfrank.llm.kernels.crf import CRFModel, fit_crf, build_chains, concat_chains
from shelfrank.operators.ranking import top_k_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXCERPTS_PER_CHAIN = 4
# Limits the size of a training excerpt in scripts that are written without spaces.
EXCERPT_CHARS_PER_WORD = 16

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: the supported ``languages`` and the fitted CRF (``field``)."""

    languages: tuple[str, ...]
    field: CRFModel | None

    def identify(self, text: Column | str) -> Column:
        """Predict a struct of ``lang``, ``score`` and ``spans`` from the full text, regardless of length.

        ``lang`` is the language with the highest expected share of words, with ties broken alphabetically,
        and ``score`` is that share. ``spans`` are half-open word ranges with the same most likely language.
        Returns ``und``, 0 and no spans if the text is null or has no letters, or if the model has no languages.
        Invalid UTF-8 bytes do not count as letters.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(texts[row_slice]) for row_slice in text_slices(texts)]
            )

        # Mark the UDF nondeterministic so that filtering on the prediction does not evaluate it twice.
        return F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
            F.make_valid_utf8(text)
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows where one known language accounts for at least ``min_score`` of the words in ``text``."""
        predictions = docs.select(
            F.struct("*").alias("row"), self.identify("text").alias("prediction")
        )
        score = F.col("prediction.score")
        return predictions.filter((score > 0) & (score >= min_score)).select("row.*")

    def _predict(self, texts: pa.Array) -> pa.Array:
        chains = build_chains(
            texts if self.field else pa.nulls(len(texts), pa.string())
        )
        marginals = (
            self.field.marginals(chains) if len(chains.words) else np.zeros((1, 0))
        )
        word_counts = np.diff(chains.bounds)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        shares = np.stack(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        ) / np.maximum(word_counts, 1)
        shares = shares.round(6)
        label_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        span_bounds = run_bounds(text_indices, labels)
        spans = pa.StructArray.from_arrays(
            [
                chains.places[span_bounds[:-1]],
                chains.places[span_bounds[1:] - 1] + 1,
                label_names.take(labels[span_bounds[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        columns = {
            "lang": label_names.take(
                np.where(word_counts > 0, shares.argmax(axis=0), len(self.languages))
            ),
            "score": shares.max(axis=0),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(span_bounds, chains.bounds), spans
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def train(
    labelled_docs: DataFrame,
    max_documents: int = 2000,
    max_words: int = 100,
    epochs: int = 25,
) -> LanguageModel:
    """Fit a model on a bounded sample of ``text`` and ``lang``. Only sampled text is collected to the driver.

    The sample has at most ``max_documents`` distinct texts, stratified evenly by language (at least one each).
    Each contributes an excerpt of at most ``max_words`` words from any position. Both are selected by text
    hash, so the model is independent of row order and partitioning. Rows with a null language or no letters
    are ignored, as are other columns. If no rows remain, the model has no languages.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), None)

    # Downsample to about twice the quota first so that a frequent language does not overload a single task.
    languages = tuple(sorted(counts))
    quota = max(1, max_documents // len(counts))
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([2 * (quota + 10) / count for count in counts.values()]),
    )
    downsampled = valid_docs.filter(F.col("draw") / 2.0**63 < fractions[F.col("lang")])
    excerpts = downsampled.withColumn(
        "text", _sample_excerpt(F.col("text"), F.col("draw"), max_words)
    ).distinct()
    sample = (
        top_k_per_key(excerpts, ["lang"], ["draw"], quota)
        .withColumn("draw", F.xxhash64("draw"))
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("lang", "ascending")])

    chains = build_chains(sample["text"].combine_chunks())
    labels = np.repeat(
        [languages.index(lang) for lang in sample["lang"].to_pylist()],
        np.diff(chains.bounds),
    )
    return LanguageModel(
        languages,
        fit_crf(
            concat_chains(chains, EXCERPTS_PER_CHAIN), labels, len(languages), epochs
        ),
    )


def _sample_excerpt(text: Column, text_hash: Column, max_words: int) -> Column:
    """Extract an excerpt of 10% to 100% of ``max_words`` words, with length and offset derived from ``text_hash``."""
    words = F.filter(
        F.regexp_extract_all(text, F.lit(WORD), 0), lambda word: word.rlike(r"\p{L}")
    )
    length = max_words - F.pmod(F.hash(text_hash), F.lit(max_words - max_words // 10))
    start = F.pmod(text_hash, F.greatest(F.size(words) - length + 1, F.lit(1))).cast(
        "int"
    )
    return F.left(
        F.array_join(F.slice(words, start + 1, length), " "),
        F.lit(max_words * EXCERPT_CHARS_PER_WORD),
    )
