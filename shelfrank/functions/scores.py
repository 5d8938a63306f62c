"""Column expressions for star ratings, prices and score rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SCORE = 10
POINTS_PER_STAR = 2

# Scores that agree to nine decimal places rank as equal, regardless of summation order.
RANKING_SCALE = 1e9

# Below this limit, a score in hundredths times 10,000 is an integer that a double represents exactly.
_EXACT_SCORE_LIMIT = 1e9


def stars_to_rating(stars: Column) -> Column:
    """Convert one to five stars to a rating on the ten-point scale."""
    return stars * POINTS_PER_STAR


def rating_to_stars(rating: Column) -> Column:
    """Convert a rating to stars by halving it, rounding up and capping at ``MAX_SCORE``. Nulls are preserved."""
    stars = F.ceil(rating / POINTS_PER_STAR)
    return F.when(stars > MAX_SCORE, MAX_SCORE).otherwise(stars).cast("int")


def book_price(pub_year: Column) -> Column:
    """Compute a book's price as ``(pub_year - 1000) / 10``, rounded down."""
    return F.floor((pub_year.cast("long") - 1000) / 10)


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean of integers, rounded half to even to two decimal places. Scaling first keeps ties exact."""
    return F.rint(total * 100.0 / count) / 100


def score_sort_key(score: Column) -> Column:
    """Quantize a score for sorting so that floating-point noise cannot break ties."""
    return F.rint(score * RANKING_SCALE)


def round_score(score: Column, places: int = 2) -> Column:
    """Round the decimal value half to even: 2.675 gives 2.68 and 2.665 gives 2.66."""
    return F.bround(score, places)


def scale_to_ten_points(score: Column, best_score: Column) -> Column:
    """Compute ``10 * score / best_score``, rounded half to even to three decimal places.

    Both inputs must have two decimal places. They are divided as integer hundredths so that rounding ties are exact.
    If ``best_score`` is zero, every score becomes zero. Null scores stay null.
    """
    exact_score = (
        F.rint(F.rint(score * 100) * (MAX_SCORE * 1000) / F.rint(best_score * 100))
        / 1000
    )
    return (
        F.when(score.isNull(), None)
        .when(best_score == 0, 0.0)
        .when(
            F.greatest(F.abs(score), F.abs(best_score)) < _EXACT_SCORE_LIMIT,
            exact_score,
        )
        .otherwise(round_score(score / best_score * MAX_SCORE, 3))
    )


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two float array columns in double precision, unrolled to enable codegen."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )
