"""Inverted trigram index that narrows a substring search to a small set of candidate rows.

Rows are grouped into *pages* of 64 consecutive ids. A posting holds a trigram, a page, and a bitmap of the rows in that
page that contain the trigram. Posting lists therefore never need to be collected, even for frequent trigrams, and are
intersected with bitwise operations. Every character of a word starts a trigram, so words of one or two letters can be
looked up by prefix.

Postings are many times larger than their source text, so they are never shuffled. Instead, pages are hash-partitioned
into *segments* of bounded size, and one task builds and sorts each segment's postings. A search probes every segment.

Updating a row appends delta postings that toggle its bit for each trigram added or removed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from deedbook.functions.text import fold_case
from deedbook.operators.lineage import materialize_and_measure, union_all

# Maximum number of pages to push down as a scan filter, which lets the scan skip all other pages.
MAX_PUSHED_PAGES = 128
# Using more trigrams of a long query would enlarge the plan while adding little selectivity.
_TRIGRAMS_PER_TEXT = 32
# This many registry rows produce about a million postings, which one task can group and sort in memory.
SEGMENT_ROWS = 50_000


def with_page(df: DataFrame) -> DataFrame:
    """Add each row's ``page`` and its ``bit`` within that page, derived from the integer id in the first column."""
    id_col = df.columns[0]
    return df.selectExpr(
        "*",
        f"shiftright(bigint({id_col}), 6) AS page",
        f"shiftleft(1L, int({id_col} & 63)) AS bit",
    )


def build_postings(
    paged: DataFrame, columns: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``page``, ``bits``) for the case-folded text in the columns, in sorted segments.

    ``max_rows`` is an upper bound on the row count, if one is known.
    """
    return _build_segments(
        paged, columns, "bit_or(bit)", paged.count() if max_rows is None else max_rows
    )


def diff_postings(
    before: DataFrame, after: DataFrame, columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Build XOR delta postings between two versions of at most ``max_rows`` rows, in sorted segments."""
    versions = union_all(
        [
            before.selectExpr("*", "false AS _is_new"),
            after.selectExpr("*", "true AS _is_new"),
        ]
    )
    return _build_segments(
        versions,
        columns,
        "bit_or(IF(_is_new, 0, bit)) ^ bit_or(IF(_is_new, bit, 0))",
        2 * max_rows,
    )


def merge_postings(postings: DataFrame) -> DataFrame:
    """Compact postings to one per trigram and page by XORing their bitmaps, dropping empty results."""
    return (
        postings.groupBy("trigram", "page")
        .agg(bit_xor("bits").alias("bits"))
        .filter("bits <> 0")
    )


def find_candidate_rows(
    paged: DataFrame, postings: DataFrame, queries: Sequence[str]
) -> DataFrame:
    """Return a superset of the matches: rows that contain, or once contained, the word trigrams of any one query."""
    query_terms = [
        _extract_query_prefixes(paged, query)[:_TRIGRAMS_PER_TEXT] for query in queries
    ]
    if not query_terms or not all(query_terms):
        return paged.drop("page", "bit")
    filters = {
        term: col("trigram").startswith(term) for terms in query_terms for term in terms
    }
    bitmaps = {
        term: bit_or(when(condition, col("bits")).otherwise(0))
        for term, condition in filters.items()
    }
    bits = reduce(
        Column.bitwiseOR,
        (reduce(Column.bitwiseAND, map(bitmaps.get, terms)) for terms in query_terms),
    )
    pages = (
        postings.filter(reduce(or_, filters.values()))
        .groupBy("page")
        .agg(bits.alias("bits"))
        .filter("bits <> 0")
    )
    pages, page_count = materialize_and_measure(pages, "count(*)")
    if page_count <= MAX_PUSHED_PAGES:
        # Parquet prunes on each ORed equality, but only on the minimum and maximum of a long IN list.
        paged = paged.filter(
            " OR ".join(["false", *(f"page = {page}" for page, _ in pages.collect())])
        )
    return (
        paged.join(pages, "page").filter("bits & bit <> 0").drop("page", "bit", "bits")
    )


def _build_segments(
    paged: DataFrame, columns: Sequence[str], bitmap_sql: str, max_rows: int
) -> DataFrame:
    """Build postings by applying the aggregate ``bitmap_sql`` per trigram and page, with one partition per segment."""
    text = fold_case(concat_ws(" ", *columns, lit(" ")))
    trigrams = regexp_extract_all(text, lit("(?s)(?=([^ ]..))."))
    occurrences = paged.repartition(max_rows // SEGMENT_ROWS + 1, "page").withColumn(
        "trigram", explode(trigrams)
    )
    postings = occurrences.groupBy("trigram", "page").agg(
        expr(bitmap_sql).alias("bits")
    )
    return postings.filter("bits <> 0").sortWithinPartitions("trigram", "page")


def _extract_query_prefixes(df: DataFrame, query: str) -> list[str]:
    """Return the query's word trigrams and any shorter words, case-folded in the same way as the indexed text."""
    (folded,) = df.sparkSession.sql("VALUES (0)").select(fold_case(lit(query))).first()
    return sorted(
        {
            word[start : start + 3]
            for word in folded.split()
            for start in range(max(len(word) - 2, 1))
        }
    )
