"""Skew-tolerant running totals, lag/lead values and row numbers within ordered groups.

A plain window sorts each group in one task, which fails when one document, batch or search holds a third of
the rows. This module detects oversized groups by sampling and range-partitions them into blocks. The window is
evaluated per block, then adjusted using one summary row from each of the group's other blocks. Sampling affects
only the block boundaries, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit, to_json

from deedbook.functions.sql import to_columns
from deedbook.operators.lineage import materialize
from deedbook.session import get_shuffle_partitions, task_rows

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 20
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WindowScan(NamedTuple):
    """SQL templates for a window function that can be evaluated per block and then combined."""

    value: str
    within_block: str
    block_summary: str
    across_blocks: str
    combined: str


def running_total(value: str = "1") -> WindowScan:
    """Build a scan for the cumulative sum of a non-null integer expression, including the current row."""
    return WindowScan(
        value,
        "sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        "sum({value})",
        "sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "{local} + coalesce({carried}, 0)",
    )


def previous_non_null(value: str) -> WindowScan:
    """Build a scan for the nearest non-null value before the current row."""
    return _build_neighbour_scan(value, "lag", "max_by")


def next_non_null(value: str) -> WindowScan:
    """Build a scan for the nearest non-null value after the current row."""
    return _build_neighbour_scan(value, "lead", "min_by")


def _build_neighbour_scan(value: str, offset_func: str, agg_func: str) -> WindowScan:
    offset_sql = offset_func + "({value}) IGNORE NULLS OVER ({window})"
    summary_sql = agg_func + "({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return WindowScan(
        value, offset_sql, summary_sql, offset_sql, "coalesce({local}, {carried})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by ``build_ordered_groups``. Consecutive scans share one shuffle and one sort."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool
    # Same data as _rows, but pre-shuffle until a scan adds columns, so that block summaries aggregate map-side.
    _to_summarize: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows, including the columns added by scans."""
        return self._rows.drop("_block")

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan. A scan may reference columns added by earlier calls."""
        partition_cols = (
            [*self._by, "_block"] if self._is_cut or not self._by else self._by
        )
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(self._order)}"
        exprs = [
            f"{s.within_block.format(value=s.value, window=window)} AS {name}"
            for name, s in scans.items()
        ]
        df = self._rows.selectExpr("*", *exprs)
        if self._is_cut:
            combined = {
                name: expr(s.combined.format(local=name, carried=f"_{name}"))
                for name, s in scans.items()
            }
            # Safe to broadcast: one row per block, and at most twice as many blocks as boundaries.
            df = df.join(broadcast(self._carried(scans)), "_block", "left")
            df = df.withColumns(combined).drop(*(f"_{name}" for name in scans))
        return replace(self, _rows=df, _to_summarize=df)

    def reordered(self, order: Sequence[str]) -> "OrderedGroups":
        """Reorder the groups, optionally by scan columns. If no group was split, this only requires a sort."""
        if self._is_cut:
            return build_ordered_groups(materialize(self.rows), self._by, order)
        return replace(self, _order=order)

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute each scan's carry-over value per block from the other blocks in the group."""
        order = _build_struct_sql(self._order)
        window = "PARTITION BY _group ORDER BY _block"
        aggs, carry_exprs = [], ["_block"]
        for name, scan in scans.items():
            aggs.append(
                expr(scan.block_summary.format(value=scan.value, order=order)).alias(
                    name
                )
            )
            carry_exprs.append(
                f"{scan.across_blocks.format(value=name, window=window)} AS _{name}"
            )
        # Keep _group in the grouping key: as an aggregate, it would force a sort of all rows even for plain sums.
        keys = "_block", expr(f"{_build_struct_sql(self._by)} AS _group")
        return (
            self._to_summarize.filter("_block IS NOT NULL")
            .groupBy(*keys)
            .agg(*aggs)
            .selectExpr(*carry_exprs)
        )


def build_ordered_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    largest: int | None = None,
    is_costly: bool = False,
) -> OrderedGroups:
    """Partition rows for window scans grouped by the ``by`` columns. An empty ``by`` means one global group.

    ``order`` lists SQL expressions, sorted ascending with nulls first, that must be unique within a group.
    ``largest`` is a known upper bound on the row count, which avoids a count action. Input large enough to need
    splitting is read several times; set ``is_costly`` to materialize it first in that case.
    """
    row_count = df.count() if largest is None else largest
    boundaries = []
    if row_count > task_rows(df.sparkSession):
        df = materialize(df) if is_costly else df
        boundaries = _find_block_boundaries(df, by, order, row_count)
    if by and not boundaries:
        return OrderedGroups(df, by, order, False, df)
    with_blocks = _with_block_id(df, by, order, boundaries)
    # Without the explicit shuffle, rows that are already partitioned by group would stay in one task.
    return OrderedGroups(
        with_blocks.repartition(*by, "_block"), by, order, bool(boundaries), with_blocks
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    largest: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, in the given order."""
    return (
        build_ordered_groups(df, by, order, largest)
        .scan(**{output_col: running_total()})
        .rows
    )


def descending(int_expr: str) -> str:
    """Return a descending sort key for an integer expression. Unlike negation, bitwise NOT cannot overflow."""
    return f"~({int_expr})"


def nulls_last(*columns: str) -> list[str]:
    """Return sort keys that order by each column with nulls last."""
    return [key for column in columns for key in (f"{column} IS NULL", column)]


def collapse_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    value_cols: Sequence[str],
    largest: int | None = None,
) -> DataFrame:
    """Collapse each key's events, ordered by time and id, into one validity period per run of equal values.

    Returns the key, a 1-based ``run_number``, the values, ``valid_from``, ``valid_to`` (the start of the next run,
    null for the last), ``first_row_id`` and ``row_count``. Comparison is null-safe.
    """
    state = _build_struct_sql(value_cols)
    events = (
        build_ordered_groups(df, [key], [time_col, id_col], largest)
        .scan(state_before=previous_non_null(state), next_time=next_non_null(time_col))
        .scan(run_number=running_total(f"int(NOT {state} <=> state_before)"))
        .rows
    )
    return events.groupBy(key, "run_number", *value_cols).agg(
        *to_columns(
            f"min({time_col}) AS valid_from",
            "IF(count(next_time) = count(*), max(next_time), NULL) AS valid_to",
            f"min({id_col}) FILTER (WHERE NOT {state} <=> state_before) AS first_row_id",
            "count(*) AS row_count",
        )
    )


def _build_struct_sql(columns: Sequence[str]) -> str:
    fields = (f"'c{index}', {column}" for index, column in enumerate(columns or ["0"]))
    return f"named_struct({', '.join(fields)})"


def _place(by: Sequence[str], order: Sequence[str]) -> str:
    return f"named_struct('grp', {_build_struct_sql(by)}, 'at', {_build_struct_sql(order)})"


def _find_block_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str], row_count: int
) -> list[str]:
    """Return the sort keys at which large groups are split into blocks, in order and serialized as JSON."""
    spark = df.sparkSession
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    rows_per_block = max(task_rows(spark), row_count // max_blocks)
    samples_per_block = min(_SAMPLES_PER_BLOCK, rows_per_block)
    boundaries = (
        df.selectExpr(f"{_place(by, order)} AS place")
        .sample(samples_per_block / rows_per_block, seed=0)
        .selectExpr(
            "place",
            "row_number() OVER (PARTITION BY place.grp ORDER BY place.at) AS position",
        )
        .filter(f"position % {samples_per_block} = 0")
        .orderBy("place")
        .limit(2 * max_blocks)
    )
    return [
        boundary
        for (boundary,) in boundaries.select(
            to_json("place", _LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]


def _with_block_id(
    df: DataFrame, by: Sequence[str], order: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add ``_block``, a block id that is unique across all groups, or null if the group is not split."""
    sort_key = expr(_place(by, order))
    key_type = df.select(sort_key).dtypes[0][1]
    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), f"array<{key_type}>", _LOSSLESS_JSON_OPTIONS
    )
    # Binary search for the number of boundaries at or before the row. The loop is unrolled because Spark
    # generates code for plain expressions, whereas lambdas are interpreted and several times slower.
    steps, offset = [], "0"
    for stride in (
        1 << power for power in reversed(range(len(boundaries).bit_length()))
    ):
        steps.append(
            f"{offset} + IF(get(_cuts, {offset} + {stride - 1}) <= _place, {stride}, 0) AS _passed_{stride}"
        )
        offset = f"_passed_{stride}"
    block_id_sql = f"""CASE _place.grp WHEN get(_cuts, {offset} - 1).grp THEN 2 * {offset}
        WHEN get(_cuts, {offset}).grp THEN 2 * {offset} + 1 END"""
    with_offsets = df.withColumns(
        {"_place": sort_key.cast(key_type), "_cuts": boundary_array}
    ).selectExpr("*", *steps)
    with_blocks = with_offsets.selectExpr(*df.columns, f"{block_id_sql} AS _found")
    # A filter cannot be pushed through a generator, so explode stops the optimizer inlining the search into one.
    return with_blocks.selectExpr(
        "* EXCEPT (_found)", "explode(array(_found)) AS _block"
    )
