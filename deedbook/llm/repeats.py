"""Substring deduplication with sharded Aho-Corasick automata.

Documents are hash-partitioned into shards of a few megabytes. Each shard builds automata from only the recurring
passages it contains, so the cost scales with corpus size rather than corpus size times the number of automata.

1. *Find candidates.* Each window is represented by its anchor (minimizer), the smallest hash of its shorter n-grams.
   Identical windows have the same anchor and adjacent windows usually share one, so few anchors need to be counted.
2. *Confirm.* Text spans around recurring anchors are grouped by anchor and compared word by word. This yields the
   passages that actually recur, each with the first document that contains it.
3. *Locate.* Each shard compiles its confirmed passages into automata and scans all of its documents with them.

Hashes only determine which texts are compared, so collisions cost time but never change the result. To prevent skew
from duplicate documents or boilerplate phrases, each shard emits each anchor and span once, and windows with a hot
anchor are partitioned by their own hash instead. The texts are shuffled once, and all three steps reuse that shuffle.
"""

import re
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from deedbook.llm.corpus import text_key
from deedbook.llm.words import (
    SPACE_PATTERN,
    WORD_PATTERN,
    Words,
    ngram_hashes,
    offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    split_words,
)
from deedbook.operators.groups import skew_join
from deedbook.session import get_shuffle_partitions

_ANCHOR_WORDS = 5
_ROW_BYTES = 64
# Each word needs two trie nodes of about 80 bytes, so this limit keeps an automaton under 100 MB.
_AUTOMATON_WORDS = 500_000
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def find_repeats(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = 4 << 20,
    crowded_above: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed``,
    ``removed_spans`` (0-based word offsets) and the struct ``others`` with all input columns except the text.
    Windows are matched against the original input. Retained words keep their trailing whitespace.

    Texts with nothing to remove, including null and empty ones, are returned unchanged. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other columns may have any
    name, and empty input returns no rows. ``shard_bytes`` and ``crowded_above`` (the occurrence count above which an
    anchor is split as a hot key) affect only how the work is partitioned.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    group_sizes = docs.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes.select(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), -(-(total_bytes or 0) // shard_bytes)
    )
    if (max_duplicate_bytes or 0) <= shard_bytes:
        return _trim_repeated_spans(docs, window, num_shards, crowded_above)
    # Rows with the same id and text hash to one shard and would overflow it, so deduplicate first and join back.
    keyed = docs.select(
        text_key("doc_id").alias("row_key"), "doc_id", "text", _passthrough_columns()
    )
    trimmed = _trim_repeated_spans(
        keyed.drop("others").distinct(), window, num_shards, crowded_above
    )
    trimmed = trimmed.selectExpr("others.row_key", "* EXCEPT (doc_id, others)")
    return skew_join(keyed.drop("text"), trimmed, "row_key").drop("row_key")


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return ``docs`` with texts trimmed by ``find_repeats``, dropping rows whose words were all removed."""
    trimmed = find_repeats(docs, window).filter("n_removed = 0 OR n_removed < n_words")
    return trimmed.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _passthrough_columns() -> Column:
    return struct("*").dropFields("text").alias("others")


def _trim_repeated_spans(
    docs: DataFrame, window: int, num_shards: int, crowded_above: int
) -> DataFrame:
    sharded_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        col("doc_id").cast("long"),
        _passthrough_columns(),
        "text",
    )
    shards = sharded_docs.repartition("shard").groupBy("shard")
    anchor_counts = shards.applyInArrow(
        lambda shard: _count_anchors(shard, window, num_shards),
        "bucket long, anchors array<long>, counts array<long>, home long",
    )
    recurring_anchors = anchor_counts.groupBy("bucket").applyInArrow(
        lambda packed_counts: _find_recurring_anchors(packed_counts, crowded_above),
        "home long, anchors array<long>, crowded array<boolean>",
    )
    candidates = shards.cogroup(recurring_anchors.groupBy("home")).applyInArrow(
        lambda shard, packed_anchors: _find_candidate_spans(
            shard, packed_anchors, window, num_shards
        ),
        "bucket long, home long, start long, first_doc long, last_doc long, phrase string",
    )
    passages = candidates.groupBy("bucket").applyInArrow(
        lambda spans: _confirm_passages(spans, window),
        "home long, start long, length long, first_doc long",
    )
    output_schema = StructType(
        [
            *sharded_docs.select("doc_id", "others").schema,
            *StructType.fromDDL(_REMOVAL_SCHEMA),
        ]
    )
    return shards.cogroup(passages.groupBy("home")).applyInArrow(
        _trim_shard, output_schema
    )


def _read_shard(shard: pa.Table) -> tuple[pa.Table, Words, np.ndarray]:
    """Return a shard's rows, words and ids, sorted so that word positions are the same in every step."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        shard,
        split_words(shard["text"].combine_chunks()),
        shard["doc_id"].fill_null(0).to_numpy(),
    )


def _compute_windows(
    shard: pa.Table, words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of every window in rows with a non-null id. These rows must sort first."""
    starts = words.ngram_starts(window)
    starts = starts[starts < words.bounds[len(shard) - shard["doc_id"].null_count]]
    anchor_words = min(_ANCHOR_WORDS, window)
    min_hashes = ngram_hashes(hashes, anchor_words).view(np.int64)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return starts, min_hashes[starts]


def _count_anchors(shard: pa.Table, window: int, num_buckets: int) -> pa.Table:
    shard, words, _ = _read_shard(shard)
    starts, anchors = _compute_windows(shard, words, words.hashes(), window)
    run_starts, _ = _group_adjacent_windows(starts, anchors, window)
    anchors, counts = np.unique(anchors[run_starts], return_counts=True)
    packed_counts = _pack_by_partition(
        "bucket", anchors % num_buckets, anchors=anchors, counts=counts
    )
    return packed_counts.append_column(
        "home", pa.repeat(shard["shard"][0], len(packed_counts))
    )


def _find_recurring_anchors(packed_counts: pa.Table, crowded_above: int) -> pa.Table:
    anchors = pc.list_flatten(packed_counts["anchors"]).to_numpy()
    shard_ids = np.repeat(
        packed_counts["home"].to_numpy(),
        pc.list_value_length(packed_counts["anchors"]).to_numpy(),
    )
    anchor_idx = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(
        anchor_idx, pc.list_flatten(packed_counts["counts"]).to_numpy()
    )[anchor_idx]
    is_recurring = totals > 1
    return _pack_by_partition(
        "home",
        shard_ids[is_recurring],
        anchors=anchors[is_recurring],
        crowded=totals[is_recurring] > crowded_above,
    )


def _find_candidate_spans(
    shard: pa.Table, recurring_anchors: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Return the shard's distinct spans of windows with a recurring anchor, each with its min and max document id."""
    shard, words, doc_ids = _read_shard(shard)
    hashes = words.hashes()
    starts, anchors = _compute_windows(shard, words, hashes, window)
    anchor_idx = (
        pc.index_in(
            anchors, pc.list_flatten(recurring_anchors["anchors"]).combine_chunks()
        )
        .fill_null(-1)
        .to_numpy()
    )
    starts = starts[anchor_idx >= 0]
    anchors = anchors[anchor_idx >= 0]
    anchor_idx = anchor_idx[anchor_idx >= 0]
    is_hot = pc.list_flatten(recurring_anchors["crowded"]).to_numpy()[anchor_idx]
    shuffle_keys = np.where(
        is_hot, ngram_hashes(hashes, window).view(np.int64)[starts], anchors
    )
    run_starts, run_lengths = _group_adjacent_windows(starts, shuffle_keys, window)
    spans = pa.table(
        {
            "phrase": words.phrases(starts[run_starts], run_lengths + window - 1),
            "bucket": shuffle_keys[run_starts] % num_buckets,
            "start": starts[run_starts],
            "doc": doc_ids[words.text_at(starts[run_starts])],
        }
    )
    distinct_spans = spans.group_by(["phrase", "bucket"], use_threads=False).aggregate(
        [("start", "min"), ("doc", "min"), ("doc", "max")]
    )
    distinct_spans = distinct_spans.rename_columns(
        {"start_min": "start", "doc_min": "first_doc", "doc_max": "last_doc"}
    )
    return distinct_spans.append_column(
        "home", pa.repeat(shard["shard"][0], len(distinct_spans))
    )


def _group_adjacent_windows(
    starts: np.ndarray, values: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group adjacent windows with equal values. Runs over ``max_length`` occur only in repetitive text and are split."""
    run_starts, run_lengths = find_runs(starts - np.arange(len(starts)), values)
    return find_runs(
        np.repeat(run_starts, run_lengths),
        concat_ranges(np.zeros_like(run_starts), run_lengths) // max_length,
    )


def _confirm_passages(spans: pa.Table, window: int) -> pa.Table:
    """Split spans into passages whose windows all first occur in the same document.

    A passage is kept only if its span also occurs in a later document.
    """
    words = split_words(spans["phrase"].combine_chunks())
    starts = words.ngram_starts(window)
    span_idx = words.text_at(starts)
    window_ids = words.ngram_ids(starts, window)
    min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, spans["first_doc"].to_numpy()[span_idx])
    run_starts, run_lengths = find_runs(span_idx, min_doc_ids[window_ids])
    span_idx = span_idx[run_starts]
    first_doc = min_doc_ids[window_ids[run_starts]]
    passages = {
        "home": spans["home"].take(span_idx),
        "start": spans["start"].to_numpy()[span_idx]
        + starts[run_starts]
        - words.bounds[span_idx],
        "length": run_lengths + window - 1,
        "first_doc": first_doc,
    }
    return pa.table(passages).filter(first_doc < spans["last_doc"].to_numpy()[span_idx])


def _trim_shard(shard: pa.Table, passages: pa.Table) -> pa.Table:
    shard, words, doc_ids = _read_shard(shard)
    has_id = shard["doc_id"].is_valid().to_numpy()
    starts, lengths, first_docs = (
        passages[name].to_numpy() for name in ("start", "length", "first_doc")
    )
    encoded_words = _encode_word_ids(words.ids)
    is_removed = np.zeros(len(words.ids), bool)
    for batch in slice_by_size(lengths, _AUTOMATON_WORDS):
        ends, passage_idx = _locate_passages(
            encoded_words, starts[batch], lengths[batch]
        )
        match_lengths = lengths[batch][passage_idx]
        doc_idx = words.text_at(ends - 1)
        is_repeat = (
            (ends - match_lengths >= words.bounds[doc_idx])
            & has_id[doc_idx]
            & (first_docs[batch][passage_idx] < doc_ids[doc_idx])
        )
        is_removed[
            concat_ranges((ends - match_lengths)[is_repeat], match_lengths[is_repeat])
        ] = True
    n_removed = np.diff(offsets(is_removed)[words.bounds])
    texts = shard["text"].to_pylist()
    for row in np.flatnonzero(n_removed):
        is_kept = ~is_removed[words.bounds[row] : words.bounds[row + 1]]
        texts[row] = "".join(
            compress(
                re.findall(f"{WORD_PATTERN}{SPACE_PATTERN}*", texts[row]),
                is_kept.tolist(),
            )
        )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "others": shard["others"],
            "text": pa.array(texts, shard["text"].type),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": _build_spans(words, np.flatnonzero(is_removed)),
        }
    )


def _encode_word_ids(ids: np.ndarray) -> str:
    """Encode each word id as two characters from disjoint ranges, so that matches can only start at a word boundary.

    One character would suffice, but trie nodes scan their children linearly and the root would have one per word.
    """
    return (
        np.stack([1 + (ids & 127), 0x10000 + (ids >> 7)], axis=1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _locate_passages(
    encoded_words: str, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search ``encoded_words`` with an automaton of the passages. Return each match's end offset and passage index."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_idx, (start, end) in enumerate(
        zip((2 * starts).tolist(), (2 * (starts + lengths)).tolist())
    ):
        automaton.add_word(encoded_words[start:end], passage_idx)
    automaton.make_automaton()
    matches = np.fromiter(chain.from_iterable(automaton.iter(encoded_words)), np.int64)
    return matches[0::2] // 2 + 1, matches[1::2]


def _build_spans(words: Words, positions: np.ndarray) -> pa.Array:
    doc_idx = words.text_at(positions)
    run_starts, run_lengths = find_runs(doc_idx, positions - np.arange(len(positions)))
    spans = pa.StructArray.from_arrays(
        [(positions - words.bounds[doc_idx])[run_starts], run_lengths],
        ["first_word", "n_words"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx[run_starts], np.arange(len(words.bounds))), spans
    )


def _pack_by_partition(
    key_col: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack each column into lists, one row per partition id. Lists shuffle faster than individual rows."""
    order = np.argsort(partition_ids, kind="stable")
    run_starts, run_lengths = find_runs(partition_ids[order])
    list_columns = {
        name: pa.ListArray.from_arrays(offsets(run_lengths), values[order])
        for name, values in columns.items()
    }
    return pa.table({key_col: partition_ids[order[run_starts]], **list_columns})
