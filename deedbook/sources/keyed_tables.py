"""Warehouse tables that support point lookups by key without a full scan.

All pruning is done by Spark and Parquet. Tables are hash-partitioned by key, so a lookup reads only the partitions
for the requested keys. Within those, the key predicate is pushed down to the reader, which uses Bloom filters to skip
row groups. Looking up a missing key therefore reads almost no rows.
"""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, pmod, xxhash64

from deedbook.model.tables import TABLES
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize_and_measure, union_all
from deedbook.session import task_rows
from deedbook.sources.warehouse import (
    Change,
    SetWatermark,
    Merge,
    Replace,
    Warehouse,
    declared_schema,
)

# Every lookup lists all partitions, so their number is capped. Larger tables have more row groups per partition.
MAX_BUCKETS = 1024
# Pushing down more keys than this slows query planning. Larger key sets are semi-joined to the pruned partitions instead.
MAX_PUSHED_KEYS = 2000
# Repartition a table once its files exceed this multiple of the row count its buckets were sized for.
BUCKET_GROWTH_FACTOR = 4


class KeyedTable:
    """A warehouse table declared in ``model.tables.LOOKUP_TABLES``."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name
        self._key = TABLES[name].key[1]
        self._mark = f"keyed:{name}"

    def fill(
        self, build: Callable[[], DataFrame], sources: Sequence[str] = ()
    ) -> list[Change]:
        """Return the changes that populate the table from ``build`` if it is missing or any source has changed.

        An up-to-date table keeps its rows, but is repartitioned if it has outgrown its buckets.
        """
        watermark = self._warehouse.marks.get(self._mark)
        if not watermark or any(
            self._warehouse.changed_in(source) > watermark["version"]
            for source in sources
        ):
            return self._replace(build())
        return (
            self._replace(self._warehouse[self._name].drop("bucket"))
            if self._is_outgrown()
            else []
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the same-named column of ``keys_df``, which is evaluated eagerly."""
        bucketed_keys = self._with_bucket(
            keys_df.select(self._key).dropna().distinct(), self._buckets
        )
        # Hex-encode the keys so that arbitrary values can be embedded safely as SQL literals.
        collected_keys = bucketed_keys.select("bucket", F.hex(self._key)).take(
            MAX_PUSHED_KEYS + 1
        )
        df = self._warehouse[self._name]
        if len(collected_keys) <= MAX_PUSHED_KEYS:
            df = df.filter(
                _build_in_predicate("bucket", {bucket for bucket, _ in collected_keys})
            )
            df = df.filter(
                _build_in_predicate(
                    self._key, [f"string(X'{key}')" for _, key in collected_keys]
                )
            )
        else:
            df = df.filter(
                _build_in_predicate(
                    "bucket", bucketed_keys.select(collect_set("bucket")).first()[0]
                )
            )
            df = skew_join(df, bucketed_keys.drop("bucket"), self._key, "left_semi")
        return df.drop("bucket")

    def merge(self, df: DataFrame, removed: DataFrame | None = None) -> Change:
        """Return the change that upserts ``df`` and deletes the rows in ``removed`` that are not also in ``df``."""
        removed = removed and self._with_bucket(removed, self._buckets)
        return Merge(self._name, self._with_bucket(df, self._buckets), removed)

    def kept_current(self) -> SetWatermark:
        """Return the watermark for a commit that updates both the table and its sources, so ``fill`` does not rebuild it."""
        return SetWatermark(
            self._mark,
            {"buckets": self._buckets, "version": self._warehouse.version + 1},
        )

    def _replace(self, df: DataFrame) -> list[Change]:
        df, row_count = materialize_and_measure(df, "count(*)")
        num_buckets = min(
            math.ceil(row_count / task_rows(df.sparkSession)) or 1, MAX_BUCKETS
        )
        watermark = SetWatermark(
            self._mark, {"buckets": num_buckets, "version": self._warehouse.version}
        )
        return [Replace(self._name, self._with_bucket(df, num_buckets)), watermark]

    def _is_outgrown(self) -> bool:
        """Return whether the table needs more buckets.

        Only Parquet footers are read, so superseded rows are counted too. They add as much lookup cost as live rows.
        """
        spark = self._warehouse.spark
        folders = self._warehouse.folders(self._name)
        if len(folders) == 1 or self._buckets == MAX_BUCKETS:
            return False
        raw_df = union_all(
            spark.read.schema(declared_schema(self._name)).parquet(folder)
            for folder in folders
        )
        return raw_df.count() > BUCKET_GROWTH_FACTOR * self._buckets * task_rows(spark)

    @property
    def _buckets(self) -> int:
        return self._warehouse.marks[self._mark]["buckets"]

    def _with_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(self._key), num_buckets).cast("int")
        )


def _build_in_predicate(column: str, literals: Collection[int | str]) -> str:
    return (
        f"{column} IN ({', '.join(map(str, sorted(literals)))})"
        if literals
        else "false"
    )
