"""Reconstruct clean conversations from messages with quoted replies, using only Spark built-ins.

Mailing list and forum replies quote their parent message, adding one ``>`` per nesting level. The
quotes identify the parent, but have no value as training text once it is resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import with_global_index
from shelfrank.sources.scratch import Materializer, scratch_table, workspace

# The placeholders are the message role and text, in that order.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_MULTILINE_FLAGS = "(?md)"
_CODE_BLOCK_PATTERN = r"^```(?s:.*?)^```"
_QUOTE_PREFIX_PATTERN = r"(?:[ \t]*+>)*+"
_LINE_CONTENT_PATTERN = r"[ \t]*+\S.*"
# Consecutive non-blank lines with the same quote prefix.
_PARAGRAPH_PATTERN = rf"^({_QUOTE_PREFIX_PATTERN}){_LINE_CONTENT_PATTERN}(?:\n\1(?![ \t]*+>){_LINE_CONTENT_PATTERN})*+"
_ATTRIBUTION_PATTERN = r"^.*wrote:[ \t]*+\n++(?=[ \t]*+>)"
_QUOTED_LINE_PATTERN = r"^[ \t]*+>.*\n*+"


def format_conversations(
    messages: DataFrame, template: str = CHAT_TEMPLATE, max_messages: int = 500
) -> DataFrame:
    """Build conversations in reply order from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Quoted paragraphs and lines are hashed, ignoring case, whitespace and line wrapping, and joined
    to the first message in the conversation that contains them unquoted. A message's parent is the
    latest earlier message it quotes at the shallowest quote depth with a match. Messages without a
    parent start a new thread. Threads are ordered by their first turn and messages within a thread
    by turn, so every reply follows its parent and interleaved threads are separated. All quoted
    lines are removed, along with any preceding attribution line ending in "wrote:"; fenced code
    blocks are preserved.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_replies``, ``n_unlinked`` (messages with only
    unmatched quotes), ``messages`` (turn, role, reply_to, depth, text) and the ``text`` rendered
    with ``template``. Conversations longer than ``max_messages`` are split into parts, so nothing
    is dropped and no single row or task holds an entire oversized conversation.

    Rows with a null ``conv_id`` form one conversation, null turns sort last, a null role becomes
    "unknown" and null text is treated as empty. Duplicate rows are counted once; distinct messages
    with the same turn are ordered by hash. Texts are never truncated, extra columns are ignored,
    and empty input gives an empty result.
    """
    keyed_df = _with_message_key(messages)
    with workspace(messages.sparkSession) as materialize:
        links_df = materialize(
            _link_replies(materialize(_hash_passages(keyed_df)), materialize)
        )
        threads_df = _resolve_threads(
            links_df.filter("parent IS NOT NULL"), materialize
        )
        positions_df = scratch_table(
            _assign_message_positions(
                keyed_df, links_df, threads_df, max_messages, materialize
            )
        )
    message_struct = F.struct(
        "message.turn",
        "role",
        F.col("parent.turn").alias("reply_to"),
        "depth",
        _strip_quoted_text(F.col("text")).alias("text"),
    )
    is_reply = F.isnotnull("parent")
    entry = F.struct(
        "position",
        message_struct.alias("message"),
        is_reply.alias("is_reply"),
        (F.isnotnull("quote_depth") & ~is_reply).alias("is_unlinked"),
    )
    by_part = keyed_df.join(positions_df.hint("shuffle_hash"), "message").groupBy(
        "message.conv_id", "part"
    )
    parts_df = by_part.agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    sorted_messages = F.col("entries.message")
    turns = F.transform(
        sorted_messages, lambda msg: F.format_string(template, msg["role"], msg["text"])
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.size("entries").alias("n_messages"),
        F.size(F.array_remove("entries.is_reply", False)).alias("n_replies"),
        F.size(F.array_remove("entries.is_unlinked", False)).alias("n_unlinked"),
        sorted_messages.alias("messages"),
        F.array_join(turns, "").alias("text"),
    )


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Add a non-null ``message`` key that sorts by conversation and turn."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n")
    fingerprint = F.xxhash64(role, text).alias("fingerprint")
    key = F.struct("conv_id", F.isnull("turn").alias("lacks_turn"), "turn", fingerprint)
    return messages.select(key.alias("message"), role.alias("role"), text.alias("text"))


def _strip_quoted_text(text: Column) -> Column:
    # Code blocks match first and are preserved through the $1 backreference.
    pattern = f"{_MULTILINE_FLAGS}({_CODE_BLOCK_PATTERN})|{_ATTRIBUTION_PATTERN}|{_QUOTED_LINE_PATTERN}"
    return F.btrim(F.regexp_replace(text, pattern, "$1"), F.lit(" \t\n"))


def _hash_passages(keyed_df: DataFrame) -> DataFrame:
    """Hash each paragraph and each of its lines, with its ``quote_depth`` (0 for unquoted text)."""
    prose = F.regexp_replace("text", _MULTILINE_FLAGS + _CODE_BLOCK_PATTERN, "")
    paragraphs = F.regexp_extract_all(
        prose, F.lit(_MULTILINE_FLAGS + _PARAGRAPH_PATTERN), F.lit(0)
    )
    quote_prefix = F.regexp_extract("paragraph", f"^{_QUOTE_PREFIX_PATTERN}", 0)
    paragraphs_df = keyed_df.select(
        "message", F.explode(paragraphs).alias("paragraph")
    ).select(
        "message",
        F.regexp_count(quote_prefix, F.lit(">")).alias("quote_depth"),
        F.lower(
            F.regexp_replace("paragraph", rf"{_MULTILINE_FLAGS}^[ \t>]+", "")
        ).alias("wording"),
    )
    passage = F.explode(F.array_union(F.array("wording"), F.split("wording", "\n")))
    normalized = F.trim(F.regexp_replace("passage", r"(?U)\s{2,}|[^\S ]", " "))
    digest = F.struct("message.conv_id", F.xxhash64(normalized).alias("hash"))
    return paragraphs_df.withColumn("passage", passage).select(
        "message", "quote_depth", digest.alias("digest")
    )


def _link_replies(passages_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each message that contains quotes, with its maximum quote depth and ``parent``."""
    unquoted_by_digest = passages_df.filter("quote_depth = 0").groupBy("digest")
    # Materializing forces a new shuffle for the join, so Spark can split heavily quoted (skewed) keys.
    originals_df = materialize(
        unquoted_by_digest.agg(F.min("message").alias("original"))
    )
    quotes_df = passages_df.filter("quote_depth > 0").join(
        originals_df, "digest", "left"
    )
    is_earlier = F.col("original") < F.col("message")
    candidate = F.when(is_earlier, F.struct(-F.col("quote_depth"), "original"))
    return quotes_df.groupBy("message").agg(
        F.max("quote_depth").alias("quote_depth"),
        F.max(candidate)["original"].alias("parent"),
    )


def _resolve_threads(replies_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Find each reply's root message (``thread``) and ``depth`` by pointer jumping."""
    ancestors_df = replies_df.select(
        "message", F.col("parent").alias("thread"), F.lit(1).alias("depth")
    )
    while True:
        updated_df = ancestors_df.join(
            ancestors_df.toDF("thread", "further", "steps"), "thread", "left"
        ).select(
            "message",
            F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
            F.isnotnull("further").alias("has_moved"),
        )
        updated_df = materialize(updated_df)
        ancestors_df = updated_df.drop("has_moved")
        if updated_df.filter("has_moved").isEmpty():
            return ancestors_df


def _assign_message_positions(
    keyed_df: DataFrame,
    links_df: DataFrame,
    threads_df: DataFrame,
    max_messages: int,
    materialize: Materializer,
) -> DataFrame:
    """Index messages in reply order using only their keys, and split conversations into parts."""
    keys_df = keyed_df.select("message").distinct()
    linked_df = keys_df.join(links_df, "message", "left").join(
        threads_df, "message", "left"
    )
    threaded_df = linked_df.withColumn(
        "thread", F.coalesce("thread", "message")
    ).fillna({"depth": 0})
    indexed_df = with_global_index(
        materialize(threaded_df), ["thread", "message"], "position"
    )
    indexed_df = indexed_df.withColumn("conversation", F.struct("message.conv_id"))
    starts_df = materialize(
        indexed_df.groupBy("conversation").agg(F.min("position").alias("start"))
    )
    part = F.expr(f"(position - start) DIV {max_messages:d}").alias("part")
    joined_df = indexed_df.join(starts_df, "conversation")
    return joined_df.select(
        "message", "parent", "quote_depth", "depth", "position", part
    )
