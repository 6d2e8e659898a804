"""Scans over range-partitioned groups match native window functions and spread skewed keys across tasks."""

import pytest

from deedbook.operators.sequences import (
    descending,
    next_non_null,
    nulls_last,
    build_ordered_groups,
    previous_non_null,
    running_total,
)
from deedbook.session import TASK_ROWS_SETTING
from tests.support.exports import assert_same_rows


def make_skewed_df(session, num_rows):
    """Build a DataFrame with a third of its rows on one hot key, a sixth on the null key, and a few per other key."""
    return session.range(num_rows).selectExpr(
        "IF(id = 0, -9223372036854775808, id * 7919 % 100003) AS row_id",
        r"""CASE WHEN id % 3 = 0 THEN 'hot \\ "\'' WHEN id % 6 <> 1 THEN string(id DIV 9) END AS key""",
        "TIMESTAMP_NTZ '2025-03-30 02:30:00' + make_dt_interval(0, 0, 0, id % 17 * 0.000001) AS time",
        "IF(id % 5 = 0, NULL, element_at(array('я', 'Z', '😀', '～'), int(id % 4) + 1)) AS name",
        "IF(id % 97 < 2, id, NULL) AS rare",
    )


@pytest.mark.parametrize(
    ("by", "order", "window"),
    [
        (["key"], ["time", "row_id"], "PARTITION BY key ORDER BY time, row_id"),
        (
            [],
            [*nulls_last("name"), descending("row_id")],
            "ORDER BY name NULLS LAST, row_id DESC",
        ),
    ],
)
def test_scans_match_native_window_functions(strained, by, order, window):
    df = make_skewed_df(strained, 1500)
    groups = build_ordered_groups(df, by, order)
    groups = groups.scan(
        place=running_total(),
        before=previous_non_null("rare"),
        after=next_non_null("rare"),
    )
    groups = groups.scan(total=running_total("coalesce(before, 0)"))
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS place",
        f"last(rare, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before",
        f"first(rare, true) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after",
    ).selectExpr("*", f"sum(coalesce(before, 0)) OVER ({window}) AS total")
    assert_same_rows(groups.rows, expected_df)


def test_hot_key_in_single_input_partition_is_spread_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "500")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(session, 60_000).repartition("key")
    numbered_df = (
        build_ordered_groups(df, ["key"], ["row_id"]).scan(place=running_total()).rows
    )
    task_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task", "place")
        .groupBy("task")
        .agg({"place": "count"})
    )
    assert max(count for _, count in task_counts_df.collect()) < 60_000 / 8
