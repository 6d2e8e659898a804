"""Reconstruct conversations from email and forum messages by matching quoted text.

Quoted and original passages are hashed the same way and joined on the hash. Each quoted passage votes for the most
recent earlier message that contains it as original text. This is an as-of join, so a boilerplate phrase produces one
row per quotation rather than all pairs. Reply chains are then resolved to their roots by pointer doubling.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from deedbook.functions.sql import to_columns
from deedbook.llm.corpus import bloom_semi_join, text_key
from deedbook.llm.quote_levels import hash_passages, split_message
from deedbook.llm.words import map_text_batches
from deedbook.operators.graphs import find_roots
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.sequences import (
    number_rows,
    build_ordered_groups,
    previous_non_null,
    running_total,
)

_PASSAGES_SCHEMA = "array<struct<level: int, hash: long, weight: double>>"
_PARSED_SCHEMA = f"struct<parts: array<struct<levels: array<int>, text: string>>, wholes: {_PASSAGES_SCHEMA}, sentences: {_PASSAGES_SCHEMA}>"
# Parts never contain a carriage return, so it is a safe placeholder for quotes, later collapsed to one blank line.
_MARKED_TEXT_SQL = r"""array_join(transform(parts, part -> CASE
    WHEN size(part.levels) > 0 AND btrim(part.text, '\n') = '' OR arrays_overlap(part.levels, linked) THEN '\r'
    ELSE part.text END), '\n')"""
_CONTENT_SQL = rf"array_join(array_remove(transform(split({_MARKED_TEXT_SQL}, '\r'), said -> btrim(said, '\n')), ''), '\n\n')"


def link_replies(
    messages: DataFrame,
    order: Sequence[str],
    thread: Sequence[str] = (),
    min_share: float = 0.5,
) -> DataFrame:
    """Link each message to its parent. ``messages`` needs ``role``, ``text`` and the ``order`` and ``thread`` columns.

    ``order`` defines the send order, nulls first. A quote level is linked to the most recent message whose own text
    matches it in full. Failing that, it is linked to the message with the most weighted sentence votes, provided they
    cover at least ``min_share`` of the level; ties go to the later message. The parent is the source of the shallowest
    linked level, so missing messages are skipped. If ``thread`` columns are given, quotes are matched only within a
    thread, and a message with no linked quote replies to the previous message. Lines starting with ``>`` that are
    neither linked nor attributed remain in the content.

    Returns ``conversation_id`` (the root message's id), ``position`` (0-based, replies after their parents),
    ``message_id`` (1-based, in send order), ``reply_to``, ``quote_level`` (null unless linked by a quote), ``depth``,
    ``role``, ``content`` with quotes removed, and the ``thread`` and ``order`` columns in the struct ``source``.

    Rows are deduplicated on the required input columns; remaining ordering ties are broken by a hash of role and text.
    Null text is treated as empty, and null is a regular role or thread value. Other columns are ignored, and empty
    input returns no rows.
    """
    source_cols = list(dict.fromkeys([*thread, *order]))
    keyed = messages.select(
        struct(*source_cols).alias("source"),
        to_json(struct(lit(0), *thread)).alias("thread"),
        text_key("role", *source_cols).alias("row_key"),
        "role",
        map_text_batches("text", _PARSED_SCHEMA, lambda: _parse_messages).alias(
            "parsed"
        ),
    )
    parsed, row_count = materialize_and_measure(
        keyed.selectExpr("* EXCEPT (parsed)", "parsed.*"), "count(*)"
    )
    distinct_messages = parsed.select("source", "thread", "row_key").distinct()
    ordered = build_ordered_groups(
        distinct_messages, [], ["source", "row_key"], row_count, is_costly=True
    )
    ordered = ordered.scan(
        message_id=running_total(), thread_before=previous_non_null("thread")
    ).rows
    message_ids = materialize(
        ordered.selectExpr(
            "row_key",
            "message_id",
            f"{bool(thread)} AND thread = thread_before AS follows",
        )
    )
    quote_aggs = to_columns(
        "min(level) AS quote_level",
        "min_by(original, level) AS original",
        "collect_list(level) AS linked",
    )
    quote_sources = (
        _resolve_quote_sources(parsed, message_ids, min_share)
        .groupBy("message_id")
        .agg(*quote_aggs)
    )
    reply_to_sql = "coalesce(original, IF(follows, message_id - 1, NULL)) AS reply_to"
    links = materialize(
        message_ids.join(quote_sources, "message_id", "left").selectExpr(
            "* EXCEPT (original, follows)", reply_to_sql
        )
    )
    roots = find_roots(links.selectExpr("message_id AS node", "reply_to AS parent"))
    positions = number_rows(roots, "place", ["node"], by=["root"]).withColumnRenamed(
        "node", "message_id"
    )
    return (
        positions.join(links, "message_id")
        .join(first_per_group(parsed, ["row_key"], "row_key"), "row_key")
        .selectExpr(
            "root AS conversation_id",
            "place - 1 AS position",
            *(
                "message_id",
                "reply_to",
                "quote_level",
                "depth",
                "role",
                f"{_CONTENT_SQL} AS content",
                "source",
            ),
        )
    )


def format_chats(linked_messages: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Aggregate ``link_replies`` output into chats: ``conversation_id``, ``part``, ``messages`` and ChatML ``text``.

    Long conversations are split into parts to bound the row size. ``n_messages`` is the number of messages in a part,
    and ``n_quoting`` is the number linked by a quote. A null role is rendered as "user".
    """
    message = struct("position", "message_id", "reply_to", "role", "content", "source")
    parts = linked_messages.groupBy(
        "conversation_id", expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        *to_columns("count(*) AS n_messages", "count(quote_level) AS n_quoting"),
        sort_array(collect_list(message)).alias("messages"),
    )
    turn_sql = r"concat('<|im_start|>', coalesce(m.role, 'user'), '\n', m.content, '<|im_end|>\n')"
    return parts.selectExpr(
        "*", f"array_join(transform(messages, m -> {turn_sql}), '') AS text"
    )


def _parse_messages(texts: pa.Array) -> list[tuple]:
    return [
        (message.parts, *hash_passages(message.levels))
        for message in map(split_message, texts.to_pylist())
    ]


def _resolve_quote_sources(
    parsed: DataFrame, message_ids: DataFrame, min_share: float
) -> DataFrame:
    """Find the source message (``original``) of each quote ``level``: by full match, or else by sentence voting."""
    full_matches = _select_source_by_vote(
        _explode_passages(parsed, "wholes"), message_ids
    )
    full_matches, unmatched_count = materialize_and_measure(
        full_matches, "count_if(original IS NULL)"
    )
    if not unmatched_count:
        return full_matches
    sentences = _explode_passages(parsed, "sentences")
    unmatched_levels = full_matches.filter("original IS NULL").join(
        message_ids, "message_id"
    )
    quoted_sentences = bloom_semi_join(sentences, "row_key", unmatched_levels).join(
        unmatched_levels, ["row_key", "level"], "left_semi"
    )
    quoted_sentences = materialize(quoted_sentences)
    partial_matches = _select_source_by_vote(
        quoted_sentences.unionByName(
            bloom_semi_join(sentences.filter("level = 0"), "passage", quoted_sentences)
        ),
        message_ids,
    )
    return full_matches.union(partial_matches.filter(col("share") >= min_share)).filter(
        "original IS NOT NULL"
    )


def _explode_passages(parsed: DataFrame, passages_column: str) -> DataFrame:
    passages = parsed.select("row_key", "thread", inline(passages_column))
    return passages.selectExpr(
        "row_key", "level", "xxhash64(thread, hash) AS passage", "weight"
    )


def _select_source_by_vote(passages: DataFrame, message_ids: DataFrame) -> DataFrame:
    """For each quote level of each message, select the ``original`` with the highest vote ``share``, if any."""
    with_ids = skew_join(
        passages, message_ids.select("row_key", "message_id"), "row_key", "inner"
    ).drop("row_key")
    with_ids, row_count = materialize_and_measure(with_ids.distinct(), "count(*)")
    # Sort a message's quotes before its own text so that it cannot match itself as the source.
    by_passage = build_ordered_groups(
        with_ids, ["passage"], ["message_id", "-level"], row_count
    )
    votes = by_passage.scan(
        original=previous_non_null("IF(level = 0, message_id, NULL)")
    ).rows.filter("level > 0")
    vote_totals = votes.groupBy("message_id", "level", "original").agg(
        F.round(F.sum("weight"), 9).alias("share")
    )
    return first_per_group(
        vote_totals,
        ["message_id", "level"],
        "original IS NULL, share DESC, original DESC",
    )
