"""Detect benchmark items in training documents using BM25 retrieval followed by a question and answer overlap check.

Each document is split into passages with 50% overlap, and each passage is a query against the benchmark index.
Index entries are at most half a passage long, so any entry in a document is fully contained in at least one passage.
Retrieval ignores word order; the overlap check counts only words that appear in the same order as in the item.
The index is broadcast, so the documents are never shuffled.
"""

import pickle
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

from deedbook.llm import bm25
from deedbook.llm.corpus import temp_column_name
from deedbook.llm.words import (
    WORD_PATTERN,
    Words,
    offsets,
    map_text_batches,
    concat_ranges,
    split_terms,
)
from deedbook.operators.lineage import (
    IterationCheckpoint,
    materialize,
    materialize_and_measure,
)
from deedbook.operators.sequences import build_ordered_groups, running_total

ENTRY_WORDS = 64
NGRAM_SIZE = 4
MIN_SHARED_WORDS = 8

_MATCHES_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"

# Term offsets of an item's index entries. A question or answer too short to match on its own is extended with
# adjacent words from the other part, and one longer than ENTRY_WORDS is split into equal chunks.
_PARTS_SQL = f"""array_distinct(array(
    struct(0 AS start, least(greatest(asked, {MIN_SHARED_WORDS}), size(terms)) AS end),
    struct(greatest(least(asked, size(terms) - {MIN_SHARED_WORDS}), 0) AS start, size(terms) AS end)))"""
_NUM_CHUNKS_SQL = f"ceil((part.end - part.start) / {ENTRY_WORDS})"
_CHUNK_OFFSET_SQL = (
    f"int(part.start + (part.end - part.start) * ({{}}) DIV {_NUM_CHUNKS_SQL})"
)
_ENTRIES_SQL = f"""flatten(transform({_PARTS_SQL}, part -> transform(sequence(1, {_NUM_CHUNKS_SQL}), piece ->
    struct({_CHUNK_OFFSET_SQL.format("piece - 1")} AS start, {_CHUNK_OFFSET_SQL.format("piece")} - {_CHUNK_OFFSET_SQL.format("piece - 1")} AS length))))"""
_ENTRY_TERMS_SQL = "transform(entries, entry -> array_distinct(slice(terms, entry.start + 1, entry.length)))"


class _BenchmarkIndex(NamedTuple):
    """Indexed benchmark items. In ``words``, text ``2 * i`` is item ``i``'s question and ``2 * i + 1`` its answer."""

    item_ids: list
    words: Words
    entry_items: np.ndarray
    index: bm25.InvertedIndex


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` rows into ``(item_id, question, answer)``.

    The answer starts at the last "Answer:" or "Solution:" label. If there is none, it is the last third of the words.
    """
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    label_positions = transform(
        "words", lambda word, i: when(word.rlike("(?i)^(answer|solution):"), i)
    )
    question_length = coalesce(
        array_max(label_positions), ceil(array_size("words") * 2 / 3).cast("int")
    )
    return items.select("item_id", words.alias("words")).select(
        "item_id",
        array_join(F.slice("words", 1, question_length), " ").alias("question"),
        array_join(
            F.slice("words", question_length + 1, array_size("words")), " "
        ).alias("answer"),
    )


def with_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    name: str = "matches",
    min_score: float = 0.45,
    min_overlap: float = 0.6,
    index_chars: int = 16 << 20,
) -> DataFrame:
    """Add or replace column ``name`` with the ``items`` (``item_id, question, answer``) found in each document.

    Questions and answers are indexed separately. A passage retrieves every entry for which it reaches at least the
    fraction ``min_score`` of the entry's own BM25 score. An item's word is shared if it is part of a 4-gram (or of the
    whole item, if shorter) that also occurs in the document near the passage. Case and punctuation are ignored, and in
    scripts written without spaces each character is a word. An item matches if at least ``min_overlap`` of its question
    or answer is shared, along with at least eight words in total (or all words of a shorter item).
    Matches are structs of ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``, sorted by item.

    Each row is evaluated independently and keeps its other columns, so ids may be null or duplicated. Null or empty
    texts and items match nothing, and empty input returns no rows. Items are deduplicated, and a missing question or
    answer has an overlap of 0. An item made of one or two common words will match nearly every document.

    Each index shard holds ``index_chars`` characters of items plus at most one more item. Every shard requires its own
    pass over the documents, and only one is broadcast at a time. Sharding does not affect the result.
    """
    indexes, shards = _build_indexes(items, min_score, index_chars)
    checkpoint = IterationCheckpoint(
        docs.withColumn(name, array().cast(_MATCHES_SCHEMA))
    )
    broadcast_index = None
    result_df = checkpoint.rows
    for shard in shards:
        if broadcast_index:
            checkpoint.advance(result_df)
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            indexes.filter(f"shard = {shard}").first().packed
        )
        shard_matches = map_text_batches(
            "text",
            _MATCHES_SCHEMA,
            partial(_make_search_fn, broadcast_index, min_overlap),
        )
        result_df = checkpoint.rows.withColumn(name, concat(name, shard_matches))
    return result_df


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``with_benchmark_matches`` finds no matches."""
    matches_col = temp_column_name()
    return (
        with_benchmark_matches(docs, items, matches_col, **options)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def _build_indexes(
    items: DataFrame, min_score: float, index_chars: int
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame with one serialized index (``packed``) per ``shard`` of items, and the sorted shard ids."""
    distinct_items = (
        items.selectExpr("bigint(item_id) AS item_id", "question", "answer")
        .fillna("")
        .distinct()
    )
    terms_struct = arrow_udf(
        _extract_terms, "struct<terms: array<string>, asked: int>"
    ).asNondeterministic()("question", "answer")
    tokenized = (
        distinct_items.withColumn("split", terms_struct)
        .select(*distinct_items.columns, "split.*")
        .filter("size(terms) > 0")
    )
    tokenized, num_items, num_entries, total_length = materialize_and_measure(
        tokenized.selectExpr("*", f"{_ENTRIES_SQL} AS entries"),
        *(
            "count(*)",
            "sum(size(entries))",
            "sum(aggregate(entries, 0, (total, entry) -> total + entry.length))",
        ),
    )
    if not num_items:
        return tokenized, []
    size_sql = "length(question) + length(answer)"
    with_cumulative_size = (
        build_ordered_groups(tokenized, [], distinct_items.columns, num_items)
        .scan(reach=running_total(size_sql))
        .rows
    )
    shard_sql = f"(reach - ({size_sql})) DIV {index_chars}"
    sharded = materialize(
        with_cumulative_size.selectExpr(
            "* EXCEPT (question, answer)", f"{shard_sql} AS shard"
        )
    )
    shard_doc_freqs = (
        sharded.selectExpr("shard", f"explode(flatten({_ENTRY_TERMS_SQL})) AS term")
        .groupBy("shard", "term")
        .count()
    )
    vocabularies = shard_doc_freqs.selectExpr(
        "shard AS owner", "term", "sum(count) OVER (PARTITION BY term) AS holders"
    )

    def build_shard_index(shard: pa.Table, vocabulary: pa.Table) -> pa.Table:
        stats = bm25.CollectionStats(
            vocabulary["holders"].to_numpy(), num_entries, total_length / num_entries
        )
        serialized = _serialize_index(
            shard.sort_by("reach"),
            vocabulary["term"].combine_chunks(),
            stats,
            min_score,
        )
        return pa.table({"shard": shard["shard"][:1], "packed": [serialized]})

    cogrouped = sharded.groupBy("shard").cogroup(vocabularies.groupBy("owner"))
    indexes = cogrouped.applyInArrow(build_shard_index, "shard long, packed binary")
    return materialize_and_measure(indexes, "sort_array(collect_set(shard))")


def _extract_terms(questions: pa.Array, answers: pa.Array) -> pa.Array:
    """Return each item's terms and the number of terms in its question."""
    words = split_terms(
        pc.binary_join_element_wise(questions, answers, pa.scalar(" ", questions.type))
    )
    terms = pa.ListArray.from_arrays(words.bounds, words.vocabulary.take(words.ids))
    return pa.StructArray.from_arrays(
        [terms, split_terms(questions).counts.astype(np.int32)], ["terms", "asked"]
    )


def _serialize_index(
    items: pa.Table, vocabulary: pa.Array, stats: bm25.CollectionStats, min_score: float
) -> bytes:
    terms = items["terms"].combine_chunks()
    entries = items["entries"].combine_chunks()
    term_ids = pc.index_in(terms.flatten(), vocabulary).to_numpy()
    bounds = offsets(terms.value_lengths().to_numpy())
    entry_items = entries.value_parent_indices().to_numpy()
    starts, lengths = (
        entries.flatten().field(name).to_numpy() for name in ("start", "length")
    )
    index = bm25.build_index(
        term_ids[concat_ranges(bounds[entry_items] + starts, lengths)],
        lengths,
        stats,
        min_score,
    )
    part_bounds = np.sort(
        np.concatenate([bounds, bounds[:-1] + items["asked"].to_numpy()])
    )
    # Use plain tuples: pickle resolves classes by name, and this package is not installed on the executors.
    return pickle.dumps(
        (
            items["item_id"].to_pylist(),
            (term_ids, part_bounds, vocabulary),
            entry_items,
            tuple(index),
        )
    )


def _make_search_fn(shared: Broadcast, min_overlap: float) -> Callable:
    item_ids, words, entry_items, index = pickle.loads(shared.value)
    return partial(
        _match_items,
        _BenchmarkIndex(
            item_ids, Words(*words), entry_items, bm25.InvertedIndex(*index)
        ),
        min_overlap,
    )


def _match_items(
    items: _BenchmarkIndex, min_overlap: float, texts: pa.Array
) -> list[list[tuple]]:
    words = split_terms(texts).numbered_as(items.words.vocabulary)
    passage_counts = np.maximum(-(-words.counts // ENTRY_WORDS) - 1, 1)
    passage_docs = np.repeat(np.arange(len(texts)), passage_counts)
    starts = words.bounds[passage_docs] + ENTRY_WORDS * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    lengths = np.minimum(2 * ENTRY_WORDS, words.bounds[passage_docs + 1] - starts)
    query_ids = np.repeat(np.arange(len(starts)), lengths)
    term_ids = words.ids[concat_ranges(starts, lengths)]
    best_matches = [{} for _ in range(len(texts))]
    for passage, entry, score in bm25.search(
        items.index, query_ids[term_ids >= 0], term_ids[term_ids >= 0]
    ):
        doc, item = passage_docs[passage], int(items.entry_items[entry])
        item_start, answer_start, item_end = items.words.bounds[
            2 * item : 2 * item + 3
        ].tolist()
        context_start = max(
            starts[passage] - (item_end - item_start), words.bounds[doc]
        )
        context_end = min(
            starts[passage] + lengths[passage] + (item_end - item_start),
            words.bounds[doc + 1],
        )
        shared_positions = _find_shared_word_positions(
            items.words.ids[item_start:item_end].tolist(),
            words.ids[context_start:context_end].tolist(),
        )
        question_hits = sum(
            position < answer_start - item_start for position in shared_positions
        )
        overlaps = question_hits / max(answer_start - item_start, 1), (
            len(shared_positions) - question_hits
        ) / max(item_end - answer_start, 1)
        if max(overlaps) >= min_overlap and len(shared_positions) >= min(
            MIN_SHARED_WORDS, item_end - item_start
        ):
            best_matches[doc][item] = max(
                best_matches[doc].get(item, ()),
                (len(shared_positions), round(score, 6), *overlaps),
            )
    return [
        [(items.item_ids[item], *doc_matches[item][1:]) for item in sorted(doc_matches)]
        for doc_matches in best_matches
    ]


def _find_shared_word_positions(item: list[int], context: list[int]) -> set[int]:
    """Return the positions in ``item`` covered by an n-gram that also occurs in ``context``."""
    n = min(NGRAM_SIZE, len(item))
    ngrams = list(zip(*(item[offset:] for offset in range(n))))
    shared_ngrams = set(ngrams).intersection(
        zip(*(context[offset:] for offset in range(n)))
    )
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram in shared_ngrams
        for offset in range(n)
    }
