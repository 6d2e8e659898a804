"""Persisted trigram index for a mart that remains usable while jobs update its source tables.

The index records the layout of each source table. Later writes identify the few rows that may be stale. A search
recomputes those rows from the source tables and reads the rest from the index. A refresh upserts only the stale rows and
appends deltas for their postings, so a status change writes about a dozen postings instead of the row's hundreds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from deedbook.operators import marts, trigrams
from deedbook.operators.groups import build_range_filter
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.mart_changes import (
    CHANGE_KEY_COLUMNS,
    find_affected_ids,
    evaluate_for_ids,
)
from deedbook.sources.increments import read_changes_since
from deedbook.sources.warehouse import (
    Append,
    Change,
    SetWatermark,
    Merge,
    Replace,
    Tables,
)

# Rebuild the index, dropping superseded postings, once refreshes have overwritten this fraction of its rows.
REBUILD_THRESHOLD = 0.5


class SearchIndex:
    """Manages the ``<name>_rows`` and ``<name>_postings`` tables for a mart whose first column is an integer id."""

    def __init__(
        self,
        tables: Tables,
        name: str,
        definition: str,
        get_search_columns: Callable[[DataFrame], list[str]],
    ) -> None:
        self._tables = tables
        self._definition = definition
        self._searched = get_search_columns
        self._rows = f"{name}_rows"
        self._postings = f"{name}_postings"
        self._mark = f"search_index:{name}"
        self._layouts = {
            source: tables.layout(source)
            for source in marts.get_referenced_tables(definition)
        }
        self._stored = tables.marks.get(self._mark)

    def rows_for(self, search_terms: Sequence[str]) -> DataFrame:
        """Return an up-to-date superset of the rows matching any search term, or the full mart if the index is unusable."""
        if self._is_current:
            return self._possible_hits(search_terms)
        stale_ids, _ = self._outdated_ids()
        if stale_ids is None:
            return marts.evaluate_definition(self._definition, self._tables)
        unchanged_df = self._possible_hits(search_terms).join(
            stale_ids, stale_ids.columns, "left_anti"
        )
        return unchanged_df.unionByName(
            evaluate_for_ids(self._definition, self._tables, stale_ids)
        )

    def changes(self) -> list[Change]:
        """Return the changes to commit to bring the index up to date."""
        if self._is_current:
            return []
        stale_ids, stale_count = self._outdated_ids()
        if (
            stale_ids is None
            or self._stored["refreshed"] + stale_count
            > REBUILD_THRESHOLD * self._stored["built"]
        ):
            return self._build()
        return self._refresh(stale_ids, stale_count)

    def postings(self) -> DataFrame:
        """Return the stored postings, one per trigram and page. Only a refreshed index has deltas to merge."""
        postings = self._tables[self._postings]
        return (
            trigrams.merge_postings(postings) if self._stored["refreshed"] else postings
        )

    @property
    def _is_current(self) -> bool:
        return bool(self._stored) and self._stored["layouts"] == self._layouts

    def _possible_hits(self, search_terms: Sequence[str]) -> DataFrame:
        return trigrams.find_candidate_rows(
            self._tables[self._rows], self._tables[self._postings], search_terms
        )

    def _outdated_ids(self) -> tuple[DataFrame | None, int]:
        """Return the ids of potentially stale rows and their count, or ``(None, 0)`` if any row could be stale."""
        if not self._stored:
            return None, 0
        change_dfs = [
            read_changes_since(
                self._tables, source, CHANGE_KEY_COLUMNS[source], previous_layout
            )
            for source, previous_layout in self._stored["layouts"].items()
            if previous_layout != self._layouts[source]
        ]
        if any(df is None for df in change_dfs):
            return None, 0
        id_column = self._tables[self._rows].columns[0]
        return materialize_and_measure(
            find_affected_ids(self._tables, change_dfs, id_column), "count(*)"
        )

    def _build(self) -> list[Change]:
        paged_df = trigrams.with_page(
            marts.evaluate_definition(self._definition, self._tables)
        )
        paged_df, row_count = materialize_and_measure(paged_df, "count(*)")
        return [
            Replace(self._rows, paged_df.orderBy("page")),
            Replace(
                self._postings,
                trigrams.build_postings(paged_df, self._searched(paged_df), row_count),
            ),
            SetWatermark(
                self._mark,
                {"layouts": self._layouts, "built": row_count, "refreshed": 0},
            ),
        ]

    def _refresh(self, stale_ids: DataFrame, stale_count: int) -> list[Change]:
        stale_keys = trigrams.with_page(stale_ids)
        old_df = (
            self._tables[self._rows]
            .filter(build_range_filter(stale_keys, "page"))
            .join(stale_keys, ["page", "bit"], "left_semi")
        )
        new_df = materialize(
            trigrams.with_page(
                evaluate_for_ids(self._definition, self._tables, stale_ids)
            )
        )
        return [
            Merge(self._rows, new_df.orderBy("page"), removed=stale_keys),
            Append(
                self._postings,
                trigrams.diff_postings(
                    old_df, new_df, self._searched(new_df), stale_count
                ),
            ),
            SetWatermark(
                self._mark,
                self._stored
                | {
                    "layouts": self._layouts,
                    "refreshed": self._stored["refreshed"] + stale_count,
                },
            ),
        ]
