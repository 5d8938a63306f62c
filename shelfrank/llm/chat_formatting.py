"""Convert threads with quoted replies, such as mailing list and forum threads, into plain conversations.

A message's parent is inferred from the text it quotes. Quoted passages are normalised, hashed and joined to the
message in which they first appeared. The quotes are then removed and the reply tree is flattened into linear
conversations. Only DataFrame functions are used, and no step collects a whole thread. Messages are parsed
map-side, so quoted text is never shuffled and linking uses only hashes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    WHITE_SPACE,
    WORD,
    with_shuffle_join_hint,
    stage_to_storage,
    staged_job,
)
from shelfrank.operators.ranking import number_rows
from shelfrank.operators.skew import spread_join

QUOTE_MARKS = r"^ {0,3}>[> \t]*"
ATTRIBUTION = r"\b(wrote|writes|said):\s*$"
# Minimum length for a line or sentence of a longer passage to identify its source message.
MIN_FRAGMENT_CHARS = 16

_MESSAGE_ORDER = ["conv_id", "turn", "role", "digest"]


@staged_job
def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and strip quoted text.

    Outside fenced code, lines starting with ``>`` are quotes, with one nesting level per marker. The parent is
    the earlier message in the thread that is quoted at the shallowest level. Ties go to the most quoted message,
    then the latest. If no earlier message is quoted, the parent is the previous message.

    Returns ``message_id``, ``conv_id``, ``turn``, ``role``, ``text`` without quotes or "... wrote:" lines,
    ``parent_id`` (null for a thread's first message) and the matched ``quote_level`` (null if no quote matched).
    Rows are deduplicated. Messages with the same turn are ordered by role and the SHA-256 of their text, and null
    turns sort last. A null ``conv_id`` is treated as a regular thread and null text as empty. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    input_df = messages.select(
        "conv_id",
        "turn",
        "role",
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    # Materialize the row IDs before using them so that task retries cannot change them.
    parsed = stage_to_storage(
        _hash_passages(_parse_messages(input_df)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    linked = parsed.join(with_shuffle_join_hint(_build_reply_links(parsed)), "row")
    return linked.select(
        "message_id", "conv_id", "turn", "role", "text", "parent_id", "quote_level"
    )


def format_conversations(replies: DataFrame, messages_per_row: int = 128) -> DataFrame:
    """Flatten the output of :func:`link_replies` into conversations where each message replies to the previous one.

    The first reply to a message continues its conversation and each later reply starts a new ``branch``, so every
    message appears once. A branch is identified by its first message, and ``forks_from`` is that message's parent.
    Long branches are split into numbered ``part``s. Each row holds the ``messages`` and their ChatML rendering,
    ``chat``, in which null roles become ``unknown`` and embedded ChatML markers are escaped with a space.
    """
    positioned = replies.join(_assign_branch_positions(replies), "message_id")
    message = F.struct("place", "message_id", "parent_id", "turn", "role", "text")
    part = F.expr(f"place div {messages_per_row:d}").alias("part")
    sorted_messages = F.sort_array(F.collect_list(message)).alias("all")
    conversations = positioned.groupBy("conv_id", "branch", "forks_from", part).agg(
        sorted_messages
    )

    def render_chatml(msg: Column) -> Column:
        content = F.concat_ws(
            "\n", F.coalesce(msg["role"], F.lit("unknown")), msg["text"]
        )
        return F.concat(
            F.lit("<|im_start|>"),
            F.regexp_replace(content, r"<(?=\|im_)", "< "),
            F.lit("<|im_end|>\n"),
        )

    return conversations.select(
        "conv_id",
        "branch",
        "forks_from",
        "part",
        F.transform("all", lambda msg: msg.dropFields("place", "parent_id")).alias(
            "messages"
        ),
        F.array_join(F.transform("all", render_chatml), "").alias("chat"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add ``passages``: the original paragraphs, each with one quote ``level``."""

    def parse_line(line: Column, is_code: Column) -> Column:
        prefix = F.when(is_code, "").otherwise(F.regexp_extract(line, QUOTE_MARKS, 0))
        body = F.substr(line, F.length(prefix) + 1)
        return F.struct(
            F.regexp_count(prefix, F.lit(">")).alias("level"),
            body.alias("body"),
            body.rlike(WORD).alias("filled"),
        )

    def mark_attribution(line: Column, index: Column) -> Column:
        next_line = F.get("raw", index + 1)
        next_level = F.when(next_line["filled"], next_line["level"]).otherwise(
            F.get("raw", index + 2)["level"]
        )
        is_attribution = F.coalesce(next_level > line["level"], F.lit(False)) & line[
            "body"
        ].rlike(ATTRIBUTION)
        # Exclude blank lines and attribution lines from passages.
        group = F.when(line["filled"] & ~is_attribution, line["level"]).otherwise(-1)
        return line.withField("group", group).withField(
            "own", (line["level"] == 0) & ~is_attribution
        )

    def build_passage(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        bodies = F.slice("lines", start + 1, end - start)["body"]
        return F.struct(
            F.get("lines", start)["group"].alias("level"), bodies.alias("lines")
        )

    def is_passage_end(end: Column) -> Column:
        return ~F.get("lines", end - 1)["group"].eqNullSafe(
            F.get("lines", end)["group"]
        )

    def should_keep_line(line: Column, index: Column) -> Column:
        return line["own"] & (line["filled"] | F.get("lines", index - 1)["own"])

    # Splitting before each code fence puts fenced code in the odd-indexed sections.
    sections = F.split(F.concat(F.lit("\n"), "text"), r"\r?\n(?=```)")
    raw = F.transform(
        sections,
        lambda section, i: F.transform(
            F.split(section, r"\r?\n"), lambda line: parse_line(line, i % 2 == 1)
        ),
    )
    with_lines = messages.withColumn("raw", F.flatten(raw)).withColumn(
        "lines", F.transform("raw", mark_attribution)
    )
    with_ends = with_lines.withColumn(
        "ends", F.filter(F.sequence(F.lit(1), F.size("lines")), is_passage_end)
    )
    unquoted_text = F.btrim(
        F.array_join(F.filter("lines", should_keep_line)["body"], "\n"), F.lit("\n")
    )
    passages = F.filter(F.transform("ends", build_passage), lambda p: p["level"] >= 0)
    return with_ends.withColumns({"text": unquoted_text, "passages": passages}).drop(
        "raw", "lines", "ends"
    )


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Replace ``passages`` with hashed fragments of original text (``said``) and quoted text (``quoted``).

    A fragment is a full passage or, to match trimmed quotes, one of its lines or sentences. Only its ``level``,
    ``hash`` and ``size`` are kept.
    """

    def normalize_line(line: Column) -> Column:
        return F.lower(
            F.trim(F.regexp_replace(line, rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " "))
        )

    def extract_fragments(passage: Column) -> Column:
        def hash_fragment(text: Column) -> Column:
            level = passage["level"].alias("level")
            return F.struct(
                level, F.xxhash64(text).alias("hash"), F.length(text).alias("size")
            )

        full_text = F.array_join(passage["lines"], " ")
        # Normalised text contains no newlines, so a newline is a safe sentence delimiter.
        sentences = reduce(
            lambda acc, punct: F.replace(acc, F.lit(f"{punct} "), F.lit(f"{punct}\n")),
            ".!?",
            full_text,
        )
        candidates = F.concat(passage["lines"], F.split(sentences, "\n"))
        long_fragments = F.filter(
            candidates, lambda fragment: F.length(fragment) >= MIN_FRAGMENT_CHARS
        )
        return F.transform(
            F.array_union(F.array(full_text), long_fragments), hash_fragment
        )

    def select_fragments(is_quoted: bool) -> Column:
        selected = F.filter("passages", lambda p: (p["level"] > 0) == is_quoted)
        normalized = F.transform(
            selected,
            lambda p: p.withField("lines", F.transform(p["lines"], normalize_line)),
        )
        return F.flatten(F.transform(normalized, extract_fragments))

    return messages.withColumns(
        {"said": select_fragments(False), "quoted": select_fragments(True)}
    ).drop("passages")


@staged_job
def _build_reply_links(parsed: DataFrame) -> DataFrame:
    """Return one ``row`` ID per distinct message, with its ``message_id``, ``parent_id`` and ``quote_level``."""
    deduplicated = parsed.groupBy(_MESSAGE_ORDER).agg(F.min("row").alias("row"))
    numbered = number_rows(
        deduplicated, [F.asc_nulls_last(name) for name in _MESSAGE_ORDER], "message_id"
    )
    # Wrap conv_id in a struct to make the join key null-safe.
    ids = numbered.select("row", "message_id", F.struct("conv_id").alias("thread"))

    previous = ids.select(
        "thread",
        (F.col("message_id") + 1).alias("message_id"),
        F.col("message_id").alias("before"),
    )
    linked = ids.join(
        _resolve_quoted_parents(parsed.join(ids, "row")), "message_id", "left"
    )
    linked = linked.join(previous, ["message_id", "thread"], "left")
    return linked.select(
        "row",
        "message_id",
        F.coalesce("original", "before").alias("parent_id"),
        "quote_level",
    )


def _resolve_quoted_parents(messages: DataFrame) -> DataFrame:
    """Return the parent ID (``original``) and ``quote_level`` for each message that quotes an earlier one."""
    join_keys = ["thread", "hash", "size"]
    source_fragments = messages.select("thread", "message_id", F.inline("said"))
    originals = stage_to_storage(
        source_fragments.groupBy(join_keys).agg(F.min("message_id").alias("original"))
    )
    quotes = stage_to_storage(
        messages.select("thread", "message_id", F.inline("quoted"))
    )
    matched_quotes = spread_join(quotes, originals, join_keys).filter(
        "original < message_id"
    )
    candidates = matched_quotes.groupBy("message_id", "original", "level").agg(
        F.sum("size").alias("size")
    )
    best_matches = candidates.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "size", "original", "level")).alias("best")
    )
    return best_matches.select(
        "message_id", "best.original", F.col("best.level").alias("quote_level")
    )


def _assign_branch_positions(replies: DataFrame) -> DataFrame:
    """Compute each message's ``branch``, ``forks_from`` and position in the branch (``place``) by pointer jumping.

    An unresolved message points to the ancestor ``place`` steps before it. If that ancestor is resolved, the
    message is resolved too. Otherwise it inherits the ancestor's pointer, doubling the jump distance each iteration.
    """
    first_replies = (
        replies.filter("parent_id IS NOT NULL")
        .groupBy("parent_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    links = stage_to_storage(
        replies.select("message_id", "parent_id").join(
            first_replies.toDF("pointer", "message_id"), "message_id", "left"
        )
    )
    is_resolved = F.col("pointer").isNull()
    state = links.select(
        "message_id",
        "pointer",
        F.when(is_resolved, F.col("message_id")).alias("branch"),
        F.when(is_resolved, F.col("parent_id")).alias("forks_from"),
        (~is_resolved).cast("long").alias("place"),
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(state.filter(is_resolved))
        unresolved = state.filter(~is_resolved)
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs).drop("pointer")
        targets = reduce(
            DataFrame.unionByName, resolved_dfs, unresolved
        ).withColumnRenamed("message_id", "target")
        jumps = unresolved.select(
            "message_id",
            F.col("pointer").alias("target"),
            F.col("place").alias("reach"),
        )
        next_state = jumps.join(targets, "target").withColumn(
            "place", F.col("place") + F.col("reach")
        )
        state = stage_to_storage(next_state.select(state.columns))
