"""Shared data builders for the corpus tests. All texts are synthetic."""

import random
import re

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "carried",
    "hash",
    "bucket",
    "spans",
    "repeats",
    "lines",
    "size",
    "rank",
    "prediction",
    "a.b",
    "c`d",
)

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi na wa".split(),
    "bb": "str sch ber gen lich ung ver pf ör ß".split(),
    "cc": "да но ра ли ст ов ен ка жи".split(),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random words in one of three synthetic languages."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    tokens = words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], [random_text(rng, 1)], [random_text(rng, 1), tokens[index]]]
        )
    return " ".join(tokens)


def edit_distances(pattern, text, anywhere):
    """Return the last row of the Levenshtein matrix. Matches start at offset 0 unless ``anywhere`` is true."""
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_symbol != text_symbol),
                    prev_row[column + 1] + 1,
                    row[column] + 1,
                )
            )
    return row


def create_documents_df(spark, texts):
    """Create a multi-partition DataFrame of texts with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df, *extra_columns: str):
    return df.withColumns(
        {name: df[0] for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_by_doc_id(df, *columns) -> dict:
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }
