from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shelfrank.functions import ids, parsing, patterns, scores
from tests.support import create_df

CASES = [
    (
        ids.book_key,
        "string",
        {" 012x ": "012X", "007": "007", "\t1": "\t1", " ": "", None: None},
    ),
    (scores.stars_to_rating, "int", {1: 2, 5: 10}),
    (
        scores.rating_to_stars,
        "int",
        {0: 0, 3: 2, 4: 2, 7: 4, 8: 4, 12: 6, 22: 10, -3: -1, None: None},
    ),
    (
        scores.book_price,
        "int",
        {1999: 99, 995: -1, 0: -100, -(2**31): -214748465, None: None},
    ),
    (scores.round_score, "double", {2.675: 2.68, 2.665: 2.66, None: None}),
    (
        parsing.whole_number,
        "string",
        {
            "18": 18,
            " +18.00 ": 18,
            "-0": 0,
            "000000000007": 7,
            "27.5": None,
            "2147483648": None,
            "1e3": None,
            "": None,
        },
    ),
    (
        parsing.plain_decimal,
        "string",
        {
            "7": 7.0,
            "-6.50": -6.5,
            "7.": None,
            ".5": None,
            "1e2": None,
            "NaN": None,
            "9" * 400: None,
            "7\n": None,
        },
    ),
    (
        parsing.any_decimal,
        "string",
        {
            " 4.2e-05 ": 4.2e-05,
            ".5": 0.5,
            "1e999": None,
            "Infinity": None,
            "1d": None,
            "high": None,
        },
    ),
    (
        patterns.trim_unicode,
        "string",
        {"\u3000 a b\t\n\xa0": "a b", "\u200ba": "\u200ba"},
    ),
    (patterns.fixed_length, "string", {"%": 0, "_%📚": 2}),
    (
        parsing.unquote,
        "string",
        {"a\\b": "a\\b", '""': "", r'"a \"b\" \\"': 'a "b" \\', '"📚"': "📚"},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function(spark, function, kind, expected):
    df = create_df(spark, f"value {kind}", [(value,) for value in expected])
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def half_even(value: Decimal, quantum: str) -> float:
    return float(value.quantize(Decimal(quantum), ROUND_HALF_EVEN))


def test_rounded_mean_matches_decimal_rounding(spark):
    df = create_df(
        spark,
        "total long, n long",
        [(total, n) for total in range(-50, 400) for n in (3, 8, 40, 200)],
    )
    for total, n, mean in df.select(
        "*", scores.rounded_mean(F.col("total"), F.col("n"))
    ).collect():
        assert mean == half_even(Decimal(total) / n, "0.01")


def test_scaling_matches_decimal_rounding(spark):
    pairs = [
        (n / 100, max_score) for n in range(800) for max_score in (8.0, 9.28, 32.0)
    ]
    df = create_df(spark, "score double, best double", pairs)
    for score, max_score, scaled in df.select(
        "*", scores.scale_to_ten_points(F.col("score"), F.col("best"))
    ).collect():
        assert scaled == half_even(
            10 * Decimal(str(score)) / Decimal(str(max_score)), "0.001"
        )


def test_scaling_handles_zero_null_and_large_scores(spark):
    df = create_df(
        spark, "score double, best double", [(-1.0, 0.0), (None, 0.0), (1e308, 1e308)]
    )
    scaled_df = df.select(scores.scale_to_ten_points(F.col("score"), F.col("best")))
    assert [row[0] for row in scaled_df.collect()] == [0.0, None, 10.0]
