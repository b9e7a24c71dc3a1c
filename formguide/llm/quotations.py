"""Reconstruct conversation threads and strip quoted text, using only built-in Spark expressions.

Lines starting with '>' are quotes, and the number of markers gives the nesting level. Quoted passages
are normalised, hashed and joined to their earliest source message to identify each reply's parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import bind, indices
from formguide.llm.reply_order import order_depth_first
from formguide.llm.tables import sanitize_text
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.operators.ordering import top_n_per_group, with_row_number
from formguide.sources.scratch import materialize

MESSAGES_PER_PARTITION = 1000

# The attribution line that email clients insert before a quote, in English, German, Spanish and French.
_ATTRIBUTION = (
    r"(?md)^(?=.*+\n\s*+>).*\b(?:wrote|writes|schrieb.*|escribió|a écrit) ?:[ \t]*+\n"
)
_SENTENCE_BREAK = r"(?<=[.!?])\s|\n[ \t]*+\n"
_QUOTE_MARKERS = r"(?md)^[ \t]*+>[ \t>]*+"
_MESSAGE_KEY = ["conv_id", "message"]


def thread_messages(messages: DataFrame) -> DataFrame:
    """Arrange (``conv_id``, ``turn``, ``role``, ``text``) rows into reply order and strip quoted text.

    Returns those columns plus ``position`` and ``depth`` in the reply tree, ``reply_to`` (the parent's
    position), ``linked`` and ``untraced``. A linked message's parent is the earlier message it quotes
    at the lowest nesting level, with ties broken by most quoted text and then by recency. A passage of
    any length can create a link, unless it has several earlier sources. Unlinked messages reply to the
    previous turn. ``untraced`` holds, verbatim, the quote blocks in which no passage matches an earlier
    message. Lines inside ``` fences are never treated as quotes.

    Null or quote-only text becomes empty. Null ids form one conversation. Null turns sort last, and
    ties are broken by role and then by a hash of the text. Identical rows are deduplicated. Texts and
    conversations are never truncated, and empty input returns no rows. Extra columns are ignored
    regardless of their names.
    """
    rows = messages.select("conv_id", "turn", "role", sanitize_text())
    rows = rows.withColumn(
        "row_hash", F.xxhash64(F.to_json(F.struct("turn", "role")), "text")
    )
    row_keys = ["conv_id", "row_hash"]
    turn_order = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "row_hash"]
    message_index = materialize(
        with_row_number(
            rows.drop("text").distinct(), ["conv_id"], turn_order, "message"
        )
    )

    def index_passages(df: DataFrame, quoted: bool) -> DataFrame:
        passages = df.select(
            *row_keys, F.inline(_extract_passages(_blocks(F.col("text")), quoted))
        )
        passages = passages.filter("chars > 0").withColumn(
            "passage", F.xxhash64("conv_id", "passage")
        )
        passages = (
            passages if quoted else split_by_bitmap(passages, quotes, "passage")[0]
        )
        return lookup_join(
            passages,
            message_index.select(*row_keys, "message"),
            row_keys,
            "inner",
            match_nulls=True,
        )

    # Prefilter unquoted passages with a bitmap so that only possible quote sources are shuffled.
    quotes = materialize(
        index_passages(rows.filter(F.col("text").contains(">")), quoted=True).drop(
            "row_hash"
        )
    )
    links = _link_quotes_to_sources(
        quotes,
        index_passages(split_by_bitmap(rows, quotes, "conv_id")[0], quoted=False),
    )
    previous_message = F.when(F.col("message") > 1, F.col("message") - 1)
    replies = lookup_join(message_index, links, _MESSAGE_KEY, match_nulls=True)
    replies = materialize(
        replies.withColumn("parent", F.coalesce("quoted", previous_message))
    )

    reply_order = materialize(order_depth_first(replies))
    parents = reply_order.select(
        "conv_id", F.col("message").alias("parent"), F.col("position").alias("reply_to")
    )
    replies = lookup_join(replies, reply_order, _MESSAGE_KEY, match_nulls=True)
    replies = lookup_join(replies, parents, ["conv_id", "parent"], match_nulls=True)
    # Deduplicate and join on the same key so the texts are shuffled only once.
    join_key = F.struct(*row_keys).alias("row")
    threaded = (
        rows.select(join_key, "text")
        .dropDuplicates(["row"])
        .join(replies.select("*", join_key), "row")
    )

    def is_untraced(block: Column, block_index: Column) -> Column:
        return (block["level"] > 0) & ~F.array_contains(
            F.coalesce("traced_blocks", F.array()), block_index
        )

    unquoted_text = F.array_join(
        F.filter("blocks", lambda block: block["level"] == 0)["text"], ""
    )
    return threaded.withColumn("blocks", _blocks(F.col("text"))).select(
        "conv_id",
        "position",
        "turn",
        "role",
        F.btrim(unquoted_text, F.lit(" \t\n")).alias("text"),
        "depth",
        "reply_to",
        F.col("quoted").isNotNull().alias("linked"),
        F.filter("blocks", is_untraced)["text"].alias("untraced"),
    )


def format_chats(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PARTITION
) -> DataFrame:
    """Format conversations from :func:`thread_messages` as a ``messages`` array and a role-tagged ``text``.

    Each conversation is split into rows of at most ``messages_per_part`` messages, numbered by
    ``part``. A null role is rendered as 'unknown'. Every '<|' is escaped with a backslash so that a
    message cannot inject a fake turn.
    """
    content = F.col("text").alias("content")
    message = F.struct(
        "position", "turn", "role", content, "reply_to", "depth", "linked", "untraced"
    )
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = threaded.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )

    def format_message(message: Column) -> Column:
        values = F.coalesce(message["role"], F.lit("unknown")), message["content"]
        return F.format_string(
            "<|%s|>\n%s<|end|>",
            *(F.replace(value, F.lit("<|"), F.lit("<\\|")) for value in values)
        )

    return parts.withColumn(
        "text", F.array_join(F.transform("messages", format_message), "\n")
    )


def _blocks(text: Column) -> Column:
    """Split text into (``level``, ``text``) blocks of consecutive lines with the same quote level."""

    def parse_line(line: Column, in_fence: Column) -> Column:
        depth = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKERS, 0), F.lit(">"))
        return F.struct(
            F.when(in_fence | ~line.contains(">"), 0).otherwise(depth).alias("level"),
            line.alias("text"),
        )

    def parse_segment(segment: Column, i: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(segment, F.lit(r"[^\n]*+\n"), 0),
            lambda line: parse_line(line, i % 2 == 1),
        )

    def group_lines(lines: Column) -> Column:
        def level_at(i: Column) -> Column:
            return F.get(lines, i)["level"]

        def build_blocks(starts: Column) -> Column:
            def build_block(start: Column, i: Column) -> Column:
                block_lines = F.slice(
                    lines,
                    start + 1,
                    F.coalesce(F.get(starts, i + 1), F.size(lines)) - start,
                )
                return F.struct(
                    level_at(start).alias("level"),
                    F.array_join(block_lines["text"], "").alias("text"),
                )

            return F.transform(starts, build_block)

        return bind(
            F.filter(
                indices(F.size(lines)),
                lambda i: ~level_at(i).eqNullSafe(level_at(i - 1)),
            ),
            build_blocks,
        )

    padded_text = F.concat(
        F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\n")
    )
    segments = F.split(
        F.regexp_replace(padded_text, _ATTRIBUTION, ""), r"(?<=\n)(?=```)"
    )
    lines = F.flatten(F.transform(segments, parse_segment))
    unquoted = F.array(F.struct(F.lit(0).alias("level"), padded_text.alias("text")))
    return F.when(text.contains(">"), bind(lines, group_lines)).otherwise(unquoted)


def _extract_passages(blocks: Column, quoted: bool) -> Column:
    """Return (``block``, ``level``, ``passage``, ``chars``) per sentence and line of the quoted or unquoted blocks.

    Passages are normalised to lowercase letters and digits. Sentences still match when a quote is
    rewrapped, and lines cover text without punctuation.
    """

    def extract_from_block(block: Column, block_index: Column) -> Column:
        def to_struct(passage: Column) -> Column:
            fields = {
                "block": block_index,
                "level": block["level"],
                "passage": passage,
                "chars": F.length(passage),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        block_text = F.lower(
            F.regexp_replace(block["text"], _QUOTE_MARKERS, "")
            if quoted
            else block["text"]
        )
        passages = bind(
            block_text,
            lambda text: F.array_union(
                F.split(text, _SENTENCE_BREAK), F.split(text, "\n")
            ),
        )
        normalised = F.transform(
            passages, lambda passage: F.regexp_replace(passage, r"[^\p{L}\p{N}]++", "")
        )
        return F.when(
            (block["level"] > 0) == quoted, F.transform(normalised, to_struct)
        ).otherwise(F.array())

    return F.flatten(F.transform(blocks, extract_from_block))


def _link_quotes_to_sources(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """For each message that quotes earlier ones, return ``traced_blocks`` and the ``quoted`` parent if unambiguous."""
    sources = top_n_per_group(
        originals.select("passage", "message").distinct(),
        ["passage"],
        ["message"],
        2,
        "place",
    )
    first_two_sources = (
        F.min(F.when(F.col("place") == rank, F.col("message"))) for rank in (1, 2)
    )
    sources = (
        sources.groupBy("passage")
        .agg(*first_two_sources)
        .toDF("passage", "quoted", "repeated")
    )
    matched_quotes = lookup_join(quotes, sources, ["passage"], "inner").filter(
        "quoted < message"
    )
    unambiguous_chars = F.sum(
        F.when(
            F.isnull("repeated") | (F.col("repeated") >= F.col("message")),
            F.col("chars"),
        )
    )
    candidates = matched_quotes.groupBy(*_MESSAGE_KEY, "level", "quoted")
    candidates = candidates.agg(
        unambiguous_chars.alias("chars"), F.collect_set("block").alias("blocks")
    )
    priority = F.when(
        F.isnotnull("chars"), F.struct(-F.col("level"), "chars", "quoted")
    )
    traced_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
        "traced_blocks"
    )
    return candidates.groupBy(*_MESSAGE_KEY).agg(
        F.max(priority)["quoted"].alias("quoted"), traced_blocks
    )
