"""Surrogate keys for new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedbook.operators.sequences import build_ordered_groups, running_total


def assign_ids(
    df: DataFrame,
    id_col: str,
    last_id: int,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add the column ``id_col`` with consecutive ids starting at ``last_id + 1``, in ``order_by`` order.

    ``max_rows`` is an upper bound on the row count, if known.
    """
    numbered = build_ordered_groups(df, [], order_by, max_rows, is_costly=True).scan(
        **{id_col: running_total()}
    )
    return numbered.rows.withColumn(id_col, expr(f"{id_col} + {last_id}"))
