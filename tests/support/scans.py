"""Inspect a query's file scan metrics and the intermediate tables a job materializes."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq

from deedbook.sources.folders import new_scratch_path, scratch_scope


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df, table_name):
    """Run the query and return the file count, row count and partition filters for each scan of the table."""
    df.collect()
    return [
        SimpleNamespace(
            files=scan.metrics().apply("numFiles").value(),
            rows=scan.metrics().apply("numOutputRows").value(),
            partition_filters=scan.partitionFilters().mkString(", "),
        )
        for scan in _iter_file_scans(df._jdf.queryExecution().executedPlan())
        if f"/{table_name}/" in scan.relation().location().rootPaths().mkString(" ")
    ]


def count_scanned_rows(df, table_name):
    return sum(scan.rows for scan in collect_scan_metrics(df, table_name))


@contextmanager
def intermediate_tables(spark):
    """Yield a list that is populated on exit with the columns and row count of each table materialized in the block."""
    table_stats = []
    with scratch_scope(spark):
        yield table_stats
        for table_dir in Path(urlparse(new_scratch_path(spark)).path).parent.iterdir():
            files = [pq.ParquetFile(file) for file in table_dir.glob("*.parquet")]
            row_count = sum(file.metadata.num_rows for file in files)
            table_stats.append(
                SimpleNamespace(columns=files[0].schema_arrow.names, rows=row_count)
            )


def _iter_file_scans(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_file_scans(plan.children().apply(index))
