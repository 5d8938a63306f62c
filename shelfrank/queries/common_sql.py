"""Common table expressions (CTEs) shared by the queries' reference SQL statements."""

# The source tables with normalized book ids, and the subsets that many queries start from.
WITH_TABLES = r"""
WITH RECURSIVE
all_ratings AS (SELECT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM ratings),
listed AS (SELECT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM books),
recs AS (SELECT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM stored_recs),
cart AS (SELECT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM carts),
pinned AS (SELECT DISTINCT upper(trim(book_id, ' ')) AS book_id FROM pinned_books),
actions AS (SELECT DISTINCT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM reader_actions),
changes AS (SELECT DISTINCT * REPLACE (upper(trim(book_id, ' ')) AS book_id) FROM catalog_changes),
pair_actions AS (SELECT * FROM actions WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
rated AS (SELECT * FROM all_ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL),
popularity AS (
    SELECT book_id, sum(rating)::BIGINT AS score, row_number() OVER (ORDER BY score DESC, book_id) AS rank
    FROM rated GROUP BY book_id
)"""

# Ratings parsed from the well-formed lines of the posted payloads.
POSTED_RATINGS = r"""
post_lines AS (
    SELECT post_id, user_id, generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS f
    FROM (SELECT DISTINCT post_id, user_id, string_split(payload, chr(10)) AS lines FROM rating_posts)
),
post_fields AS (
    SELECT *, regexp_replace(f[1], '^[\s\v]+|[\s\v]+$', '', 'g') AS book,
           regexp_replace(f[2], '^[\s\v]+|[\s\v]+$', '', 'g') AS number
    FROM post_lines
),
posted AS (
    SELECT post_id, line_no, user_id, upper(book) AS book_id, number::DOUBLE AS rating
    FROM post_fields WHERE book <> '' AND regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
)"""

# The ratings after upserting the latest valid star rating for each user-book pair.
MERGED_RATINGS = """
last_stars AS (
    SELECT user_id, book_id, stars * 2 AS rating FROM pair_actions WHERE action = 'rate' AND stars BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY ts DESC, event_id DESC) = 1
),
merged_ratings AS (
    SELECT seq, user_id, book_id, coalesce(s.rating, r.rating) AS rating
    FROM all_ratings r FULL JOIN last_stars s USING (user_id, book_id)
)"""


def viewed_recs_sql(condition: str) -> str:
    """Build CTEs that apply each view ``a`` matching ``condition`` to the stored scores, in whole and half points."""
    return f"""
viewed AS (
    SELECT user_id, book_id, count(*) AS n_views,
           (SELECT coalesce(max(score), 0) FROM recs r WHERE r.user_id = a.user_id AND r.book_id = a.book_id) AS s
    FROM pair_actions a WHERE action = 'view' AND {condition} GROUP BY user_id, book_id
),
viewed_recs AS (
    SELECT user_id, book_id,
           CASE WHEN n_views IS NULL THEN score ELSE least(floor(s), 10) END AS whole_points,
           CASE WHEN n_views IS NULL THEN score ELSE least(s + 0.5 * n_views, 10) END AS half_points
    FROM recs FULL JOIN viewed USING (user_id, book_id)
)"""


VIEWED_RECS = viewed_recs_sql("book_id IN (SELECT book_id FROM listed)")


def rescaled_scores_sql(source: str) -> str:
    """Build a subquery that rescales ``score`` in ``source`` to a maximum of 10, with the original in ``old_score``."""
    return f"""(
    SELECT user_id, book_id, score AS old_score,
           CASE WHEN max(cents) OVER () = 0 THEN cents * 0
                ELSE round_even(10000 * cents / max(cents) OVER (), 0) / 1000 END AS score
    FROM (SELECT *, round_even((score::VARCHAR::DECIMAL(34, 20) * 100)::DOUBLE, 0) AS cents FROM {source})
)"""


def also_read_lists(history: str, ratings: str, exclusions: str | None = None) -> str:
    """Build the ``lists`` CTE of each user's top ten also-read books by naively joining users, raters and ratings."""
    anti_join = f"ANTI JOIN {exclusions} USING (user_id, book_id)" if exclusions else ""
    return f"""
opinions AS (SELECT * FROM {ratings} WHERE rating <> 0 AND book_id IS NOT NULL),
scores AS (
    SELECT h.user_id, theirs.book_id, sum(theirs.rating)::BIGINT AS score
    FROM {history} h JOIN opinions peer ON peer.book_id = h.book_id
    JOIN opinions theirs ON theirs.user_id = peer.user_id
    WHERE h.user_id IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS rank,
           book_id, score
    FROM scores {anti_join} QUALIFY rank <= 10
)"""
