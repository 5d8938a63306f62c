"""Schema definitions for the site's tables and feeds.

The source database enforces no keys or constraints: any column may be null, and any row may be
duplicated or reference a reader or book that does not exist.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
FLAG = BooleanType()

PAIR = ["user_id", "book_id"]


def build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


READERS_SCHEMA = build_schema(user_id=TEXT, location=TEXT, age=INT)
BOOKS_SCHEMA = build_schema(
    book_id=TEXT,
    title=TEXT,
    author=TEXT,
    pub_year=INT,
    publisher=TEXT,
    image_s=TEXT,
    image_m=TEXT,
    image_l=TEXT,
)
RATING_FIELDS_SCHEMA = build_schema(user_id=TEXT, book_id=TEXT, rating=INT)
RATINGS_SCHEMA = build_schema(seq=LONG, user_id=TEXT, book_id=TEXT, rating=INT)
STORED_RECS_SCHEMA = build_schema(user_id=TEXT, book_id=TEXT, score=DOUBLE)
CARTS_SCHEMA = build_schema(user_id=TEXT, book_id=TEXT)
PINNED_BOOKS_SCHEMA = build_schema(book_id=TEXT)

READER_ACTIONS_SCHEMA = build_schema(
    event_id=LONG,
    ts=TIME,
    user_id=TEXT,
    book_id=TEXT,
    action=TEXT,
    stars=INT,
    location=TEXT,
    age=INT,
)
CATALOG_CHANGES_SCHEMA = build_schema(
    change_id=LONG,
    ts=TIME,
    book_id=TEXT,
    action=TEXT,
    title=TEXT,
    author=TEXT,
    publisher=TEXT,
)
RATING_POSTS_SCHEMA = build_schema(post_id=LONG, ts=TIME, user_id=TEXT, payload=TEXT)
PAGE_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    ts=TIME,
    user_id=TEXT,
    route=TEXT,
    keyword=TEXT,
    book_id=TEXT,
    top_n=INT,
)
DUMP_LINES_SCHEMA = build_schema(
    line_id=LONG, dataset=TEXT, file_name=TEXT, line_no=LONG, line=TEXT
)

SOURCE_TABLES = {
    "readers": READERS_SCHEMA,
    "books": BOOKS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "stored_recs": STORED_RECS_SCHEMA,
    "carts": CARTS_SCHEMA,
    "pinned_books": PINNED_BOOKS_SCHEMA,
    "reader_actions": READER_ACTIONS_SCHEMA,
    "catalog_changes": CATALOG_CHANGES_SCHEMA,
    "rating_posts": RATING_POSTS_SCHEMA,
    "page_requests": PAGE_REQUESTS_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
}

# Logical key columns of the site's five mutable tables.
TABLE_KEYS = {
    "readers": ["user_id"],
    "books": ["book_id"],
    "ratings": PAIR,
    "stored_recs": PAIR,
    "carts": PAIR,
}

# Event time plus the event ID as a tiebreaker, giving feed events a total order.
EVENT_STAMP_SCHEMA = build_schema(ts=TIME, id=LONG)
