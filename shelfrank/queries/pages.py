"""Queries that back the site's pages, computed in batch for all users or logged requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import accounts, carts, catalog, search
from shelfrank.operators.ranking import paginate
from shelfrank.operators.ratings import compute_book_totals
from shelfrank.queries.common_sql import WITH_TABLES
from shelfrank.recommenders import popular, stored
from shelfrank.sources.site import Site


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by rating sum. Books missing from the catalog leave gaps in the ranking."""
    site = Site(spark, data_dir)
    return catalog.with_book_details(
        popular.top_books(compute_book_totals(site["ratings"])).drop("n_ratings"),
        site["books"],
    )


POPULAR_BOOKS_SQL = f"""{WITH_TABLES}
SELECT rank::INT AS rank, book_id, score, title, author, image_m
FROM popularity JOIN listed USING (book_id) WHERE rank <= 10
"""


def pinned_home_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog details for the manually curated home page list."""
    site = Site(spark, data_dir)
    return catalog.get_books_by_ids(site["books"], site["pinned_books"])


PINNED_HOME_BOOKS_SQL = f"""{WITH_TABLES}
SELECT book_id, title, author, image_m FROM listed JOIN pinned USING (book_id)
"""


def stored_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's stored recommendations with catalog details, ranked by score."""
    site = Site(spark, data_dir)
    return stored.serve(site["stored_recs"], site["books"])


STORED_RECOMMENDATIONS_SQL = f"""{WITH_TABLES}
SELECT user_id, rank() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST)::INT AS rank,
       book_id, score, title, author, image_m
FROM recs JOIN listed USING (book_id) WHERE user_id IS NOT NULL
"""


def recs_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10 books per registered reader: stored recommendations first, then popular books."""
    site = Site(spark, data_dir)
    return stored.serve_with_fallback(
        site["readers"], site["stored_recs"], site["ratings"], site["books"]
    )


RECS_WITH_POPULAR_FALLBACK_SQL = f"""{WITH_TABLES},
users AS (SELECT DISTINCT user_id FROM readers WHERE user_id IS NOT NULL),
own AS (
    SELECT user_id, book_id, max(score) AS score FROM recs JOIN users USING (user_id)
    WHERE score > 0 AND book_id IN (SELECT book_id FROM listed) GROUP BY ALL
),
top AS (SELECT book_id, score FROM popularity SEMI JOIN listed USING (book_id) ORDER BY rank LIMIT 10),
offered AS (
    SELECT *, 'stored' AS source FROM own
    UNION ALL
    SELECT *, 'popular' FROM (SELECT * FROM users, top)
    ANTI JOIN own USING (user_id, book_id) ANTI JOIN all_ratings USING (user_id, book_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY source DESC, score DESC, book_id)::INT AS rank,
       book_id, source
FROM offered QUALIFY rank <= 10
"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratings with catalog details, including ratings of books missing from the catalog."""
    site = Site(spark, data_dir)
    return catalog.get_rating_history(site["ratings"], site["books"])


RATING_HISTORY_SQL = f"""{WITH_TABLES}
SELECT seq, user_id, book_id, rating, title, author, pub_year, image_m
FROM all_ratings LEFT JOIN listed USING (book_id) WHERE user_id IS NOT NULL
"""


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cart items with title, author and price."""
    site = Site(spark, data_dir)
    return carts.get_priced_items(site["carts"], site["books"])


CART_CONTENTS_SQL = f"""{WITH_TABLES}
SELECT user_id, b.book_id, title, author, floor((pub_year - 1000) / 10)::BIGINT AS price
FROM cart c LEFT JOIN listed b ON b.book_id = c.book_id WHERE user_id IS NOT NULL
"""


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count and total price of each user's cart, counting each book once."""
    site = Site(spark, data_dir)
    return carts.compute_cart_totals(site["carts"], site["books"])


CART_TOTALS_SQL = f"""{WITH_TABLES},
items AS (
    SELECT user_id, count(b.book_id) AS n_listings, max(floor((pub_year - 1000) / 10)) AS price
    FROM cart c LEFT JOIN listed b ON b.book_id = c.book_id
    WHERE user_id IS NOT NULL AND c.book_id IS NOT NULL GROUP BY user_id, c.book_id
)
SELECT user_id, count(*) AS n_books, count(*) FILTER (n_listings = 0) AS n_unlisted, count(price) AS n_priced,
       coalesce(sum(price), 0)::BIGINT AS total_price
FROM items GROUP BY user_id
"""


def book_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog details and the viewer's star rating for each book view event."""
    site = Site(spark, data_dir)
    views = (
        site["reader_actions"]
        .filter("action = 'view'")
        .select("event_id", "user_id", "book_id")
    )
    return catalog.build_book_pages(views.distinct(), site["books"], site["ratings"])


BOOK_PAGE_SQL = f"""{WITH_TABLES},
first_listing AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY title, pub_year, author, image_m) = 1
),
own AS (SELECT user_id, book_id, least(ceil(max(rating) / 2), 10)::INT AS own_stars FROM rated GROUP BY ALL)
SELECT event_id, user_id, book_id, title, pub_year, author, image_m,
       CASE WHEN user_id IS NULL THEN 0 ELSE own_stars END AS stars
FROM actions JOIN first_listing USING (book_id) LEFT JOIN own USING (user_id, book_id) WHERE action = 'view'
"""


def _search_sql(requests_sql: str, columns: str) -> str:
    return f"""{WITH_TABLES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {columns})::INT AS position, {columns}
FROM ({requests_sql}) JOIN listed ON lower(title) LIKE '%' || lower(keyword) || '%' QUALIFY position <= 30
"""


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 30 matching books for each logged title search."""
    site = Site(spark, data_dir)
    return search.search_titles(site.requests("search"), site["books"])


SEARCH_BOOKS_SQL = _search_sql(
    r"""SELECT request_id, regexp_replace(keyword, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS keyword
    FROM page_requests WHERE route = 'search'""",
    "book_id, title, author, image_m",
)


def admin_search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 30 full catalog rows for each admin title search."""
    site = Site(spark, data_dir)
    return search.search_catalog(site.requests("book_search"), site["books"])


ADMIN_SEARCH_BOOKS_SQL = _search_sql(
    "SELECT request_id, keyword FROM page_requests WHERE route = 'book_search' AND keyword <> ''",
    "book_id, title, author, pub_year, publisher, image_s, image_m, image_l",
)


def admin_find_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 30 account rows for each admin lookup by reader ID."""
    site = Site(spark, data_dir)
    return accounts.find_readers(site.requests("reader_search"), site["readers"])


ADMIN_FIND_READERS_SQL = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY location, age)::INT AS position, r.*
FROM page_requests JOIN readers r ON r.user_id = keyword
WHERE route = 'reader_search' AND keyword <> '' QUALIFY position <= 30
"""


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one account row per profile request, deduplicating IDs registered more than once."""
    site = Site(spark, data_dir)
    return accounts.get_profiles(site.requests("profile"), site["readers"])


READER_PROFILES_SQL = """
SELECT request_id, user_id, location, age FROM page_requests JOIN readers USING (user_id)
WHERE route = 'profile' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY location, age) = 1
"""


def login_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each login request as admin, known reader or unknown."""
    site = Site(spark, data_dir)
    return accounts.check_logins(site.requests("login"), site["readers"])


LOGIN_CHECK_SQL = """
SELECT request_id, user_id,
       CASE WHEN user_id = 'admin' THEN 'admin'
            WHEN user_id IN (SELECT user_id FROM readers) THEN 'known' ELSE 'unknown' END AS outcome
FROM page_requests WHERE route = 'login'
"""


def _pagination_sql(table: str, columns: str) -> str:
    return f"""{WITH_TABLES}
SELECT n // 30 AS page, (n % 30 + 1)::INT AS position, {columns}
FROM (SELECT *, row_number() OVER (ORDER BY {columns}) - 1 AS n FROM {table})
"""


def admin_reader_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the readers table in deterministic order, 30 rows per page."""
    return paginate(Site(spark, data_dir)["readers"])


ADMIN_READER_PAGES_SQL = _pagination_sql("readers", "user_id, location, age")


def admin_book_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the catalog in deterministic order, 30 rows per page."""
    return paginate(Site(spark, data_dir)["books"])


ADMIN_BOOK_PAGES_SQL = _pagination_sql(
    "listed", "book_id, title, author, pub_year, publisher, image_s, image_m, image_l"
)
