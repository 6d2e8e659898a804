"""Free-text search over the columns of any table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, contains, explode, lit, when

from deedbook.functions.text import fold_case
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.sequences import number_rows


def search(df: DataFrame, queries: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return one row per query and matching input row, with the query in an added ``search_text`` column.

    A row matches if every word of the query is a literal substring of one of the columns, ignoring case and the
    difference between ё and е. Columns missing from ``df`` are skipped. A blank query, or a search
    with no columns, matches every row. All queries are evaluated in a single pass.
    """
    search_columns = [column for column in columns if column in df.columns]
    # Words contain no whitespace, so they cannot match across the separator between columns.
    searchable_text = fold_case(concat_ws(" ", *search_columns))
    match_exprs = [
        when(_contains_all_words(query if search_columns else ""), lit(query))
        for query in dict.fromkeys(queries)
    ]
    exploded_df = df.withColumn("_haystack", searchable_text).select(
        explode(array(*match_exprs).cast("array<string>")).alias("search_text"), "*"
    )
    return exploded_df.filter("search_text IS NOT NULL").drop("_haystack")


def ranked_search(
    df: DataFrame,
    queries: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Run ``search`` and add a 1-based ``sort_position`` per query, placed after the first column of ``df``."""
    matches_df, match_count = materialize_and_measure(
        search(df, queries, columns), "count(*)"
    )
    key_column, *other_columns = df.columns
    ranked_df = number_rows(
        matches_df, "sort_position", order_by, by=["search_text"], largest=match_count
    )
    return ranked_df.select("search_text", key_column, "sort_position", *other_columns)


def _contains_all_words(query: str) -> Column:
    conditions = (contains("_haystack", fold_case(lit(word))) for word in query.split())
    return reduce(and_, conditions, lit(True))
