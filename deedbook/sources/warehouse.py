"""Tables stored as plain Parquet folders, with atomic multi-table commits.

A job writes only its new and changed rows, each set to a new folder, and then publishes a small manifest listing
the folders of every table. Readers use the latest manifest, so they see either all of a job's writes or none of
them, and an interrupted job leaves only unreferenced files. Files are never modified or deleted, and the export
that a warehouse was initialized from is read in place. Only one job may write at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from deedbook.model.tables import (
    EXPORTED_TABLES,
    NESTED_TABLES,
    FREQUENTLY_UPDATED_TABLES,
    OVERLAY_TABLE_NAMES,
    TABLES,
    id_column,
)
from deedbook.operators.groups import (
    first_per_group,
    build_range_filter,
    disable_broadcast,
)
from deedbook.operators.lineage import union_all
from deedbook.session import run_concurrently
from deedbook.sources.folders import Folder, resolve_output_folder

CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]

# Fan-in for tiered compaction of append and change folders. After n commits a table has O(log n) folders, and no row
# has been rewritten more than log n times. Change folders cost more to read, so they are compacted sooner.
APPEND_FOLDING, MERGE_FOLDING = 8, 4


@dataclass(frozen=True)
class Append:
    """Append rows whose keys have never been in the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows`` by the table's key, and delete the keys in ``removed`` that are not also in ``rows``."""

    table: str
    rows: DataFrame
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. An optional ``write`` callback saves them to a folder in a custom layout."""

    table: str
    rows: DataFrame
    write: Callable[[DataFrame, str], None] | None = None


@dataclass(frozen=True)
class SetWatermark:
    """Record a job's progress."""

    name: str
    value: Any


Change = Append | Merge | Replace | SetWatermark


class StaleTableError(ValueError):
    """Raised when a table has changed both in a warehouse and in the source it was initialized from."""


@cache
def declared_schema(table: str) -> StructType:
    """Return the schema used to read and write a table."""
    return StructType.fromDDL(TABLES[table].schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).limit(0).select().to(schema)


class Tables(Mapping[str, DataFrame]):
    """Read-only mapping of table names to DataFrames, for an export or a warehouse as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._manifest = _read_latest_manifest(spark, folder) or _build_export_manifest(
            spark, folder
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            rows = self._unnest(name) if name in NESTED_TABLES else self._read(name)
            self._opened[name] = (
                self._overlay(rows, OVERLAY_TABLE_NAMES[name])
                if OVERLAY_TABLE_NAMES.get(name) in self
                else rows
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    def __contains__(self, name: object) -> bool:
        """Return whether the table is stored. Tables that only jobs write read as empty until their first write."""
        return (
            NESTED_TABLES[name].owner if name in NESTED_TABLES else name
        ) in self._manifest["tables"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """Progress watermarks that jobs committed together with their rows."""
        return self._manifest["marks"]

    def location(self, name: str) -> str:
        """Return the table's base folder, which holds its last full write."""
        return self._manifest["tables"][name]["parts"][0]

    def folders(self, name: str) -> list[str]:
        """Return all of a table's folders, starting with its ``location``. Earlier ones may hold superseded rows."""
        return (
            self._manifest["tables"][name]["parts"]
            + self._manifest["tables"][name]["changes"]
        )

    def layout(self, name: str) -> dict:
        """Return the table's manifest entry. It can be stored in a watermark and changes whenever the rows do."""
        return copy.deepcopy(
            self._manifest["tables"].get(name, {"parts": [], "changes": []})
        )

    def changed_in(self, name: str) -> int:
        """Return the version in which the table's rows last changed, or 0 if they are still in their initial state."""
        sources = (
            (NESTED_TABLES[name].owner,)
            if name in NESTED_TABLES
            else (name, OVERLAY_TABLE_NAMES.get(name))
        )
        return max(
            self._manifest["tables"].get(source, {}).get("version", 0)
            for source in sources
        )

    def unseen(self, rows: DataFrame, ledger: str) -> DataFrame:
        """Return the rows whose key is not yet in the ``ledger`` table, skipping its files outside their key range."""
        if ledger not in self:
            return rows
        (key,) = TABLES[ledger].key
        return rows.join(
            self[ledger].filter(build_range_filter(rows, key)), key, "left_anti"
        )

    def _schema(self, name: str) -> StructType:
        if TABLES[name].schema:
            return declared_schema(name)
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def _scan(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        # Spark's partition discovery needs a single root path, and an exported table may be partitioned.
        num_separate_scans = len(folders) if TABLES[name].partition_by else 1
        path_groups = [[folder] for folder in folders[:num_separate_scans]] + [
            folders[num_separate_scans:]
        ]
        return union_all(
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        )

    def _changes(self, name: str, folders: list[str]) -> DataFrame:
        return self._scan(
            name, StructType(self._schema(name).fields + CHANGE_FIELDS), folders
        )

    def _read(self, name: str, entry: dict | None = None) -> DataFrame:
        if name in EXPORTED_TABLES and name not in self:
            raise KeyError(f"The export holds no {name}.parquet")
        entry = entry or self._manifest["tables"].get(
            name, {"parts": [], "changes": []}
        )
        schema = self._schema(name)
        key = list(TABLES[name].key)
        rows = self._scan(name, schema, entry["parts"])
        if not entry["changes"]:
            return rows
        changes = self._changes(name, entry["changes"])
        latest_changes = (
            changes
            if len(entry["changes"]) == 1
            else first_per_group(changes, key, "_version DESC")
        )
        unchanged = rows.join(
            (
                disable_broadcast(changes)
                if name in FREQUENTLY_UPDATED_TABLES
                else changes
            ),
            key,
            "left_anti",
        )
        current = union_all([unchanged, latest_changes.filter("NOT _removed")])
        return current.selectExpr(*schema.names)

    def _overlay(self, rows: DataFrame, overlay_table: str) -> DataFrame:
        key, *columns = self[overlay_table].columns
        overrides = {
            column: expr(f"IF(_newer IS NULL, {column}, _newer.{column})")
            for column in columns
        }
        joined = rows.join(
            self[overlay_table].select(key, struct(columns).alias("_newer")),
            key,
            "left",
        )
        return joined.withColumns(overrides).drop("_newer")

    def _unnest(self, name: str) -> DataFrame:
        parent_table, column = NESTED_TABLES[name]
        exploded = self[parent_table].selectExpr(
            id_column(parent_table), f"posexplode({column}) AS (list_position, element)"
        )
        return exploded.select("element.*", id_column(parent_table), "list_position")


class Warehouse(Tables):
    """Writable tables. All writes go under ``output``; ``source`` is never modified.

    If ``output`` already contains a warehouse, it resumes from the latest commit. Tables that no job has written
    there, such as pending uploads and requests, are read from the current state of ``source``. Tables that jobs have
    written can no longer track the source, so ``StaleTableError`` is raised if their source rows have changed. If
    ``output`` is omitted, a new folder is created in the cluster's shared folder.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str | None = None
    ) -> None:
        self.folder = str(Folder(spark, resolve_output_folder(spark, output)))
        self._log = _get_commit_log(spark, self.folder)
        self._commits = _count_commits(self._log)
        super().__init__(spark, source)
        export = Folder(spark, source)
        if self._commits and str(export) == self.folder:
            return
        source_entries = copy.deepcopy(self._manifest["tables"])
        for name, source_entry in source_entries.items():
            if source_entry["parts"] == [f"{export}/{name}.parquet"]:
                source_entry["stamp"] = export.stamp(f"{name}.parquet")
        if self._commits:
            self._manifest = _read_latest_manifest(spark, self.folder)
            self._follow(source_entries)
        self._manifest["origins"] = self._manifest.get("origins", {}) | source_entries

    @property
    def version(self) -> int:
        """The number of commits since the export."""
        return self._manifest["version"]

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write the changes concurrently, then publish them and the watermarks atomically."""
        if not changes and not marks:
            return
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["marks"].update(
            marks or {},
            **{
                mark.name: mark.value
                for mark in changes
                if isinstance(mark, SetWatermark)
            },
        )
        writes = [
            self._plan_write(change, manifest)
            for change in changes
            if not isinstance(change, SetWatermark)
        ]
        run_concurrently(self.spark, *writes)
        self._log.publish_text(
            _format_manifest_name(self._commits + 1), json.dumps(manifest, indent=1)
        )
        self._manifest, self._opened, self._commits = manifest, {}, self._commits + 1

    def compact(self, *tables: str) -> None:
        """Rewrite each table into a single folder, so that reads no longer have to merge its changes."""
        self.commit(*(Replace(table, self[table]) for table in tables))

    def _follow(self, source_entries: dict[str, dict]) -> None:
        """Sync the source tables that changed since the last commit, raising ``StaleTableError`` on a conflict."""
        tables = self._manifest["tables"]
        previous_entries = self._manifest.get("origins", {})
        version = self.version + 1
        for name, source_entry in source_entries.items():
            entry, previous_entry = tables.get(
                name, {"parts": [], "changes": []}
            ), previous_entries.get(name)
            if source_entry == previous_entry:
                continue
            if not any(
                folder.startswith(f"{self.folder}/{name}/")
                for folder in entry["parts"] + entry["changes"]
            ):
                tables[name] = copy.deepcopy(source_entry) | {"version": version}
                self._manifest["version"] = version
            elif previous_entry and not self._have_same_rows(
                name, previous_entry, source_entry
            ):
                raise StaleTableError(
                    f"{name} has changed in the source since jobs wrote to it in {self.folder}. Use a new output."
                )

    def _have_same_rows(self, name: str, before: dict, after: dict) -> bool:
        """Compare two snapshots by checksum. A table overwritten in place cannot be compared and counts as changed."""
        if (before["parts"], before["changes"]) == (after["parts"], after["changes"]):
            return False
        checksum_exprs = (
            "count(*)",
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38)))",
        )
        return (
            len(
                {
                    self._read(name, entry).selectExpr(*checksum_exprs).first()
                    for entry in (before, after)
                }
            )
            == 1
        )

    def _plan_write(self, change: Change, manifest: dict) -> Callable[[], None]:
        """Register a new folder for the change in the pending manifest, and return a callable that writes it."""
        table_spec, rows = TABLES[change.table], change.rows
        entry = manifest["tables"].setdefault(
            change.table, {"parts": [], "changes": []}
        )
        entry["version"] = manifest["version"]
        folder_type = (
            "changes" if isinstance(change, Merge) and entry["parts"] else "parts"
        )
        folder = f"{self.folder}/{change.table}/{folder_type}/write={manifest['version']}-{uuid.uuid4().hex}"
        if table_spec.schema:
            rows = rows.to(declared_schema(change.table))
        else:
            entry["schema"] = rows.schema.toNullable().jsonValue()
        match change:
            case Append():
                entry["appends"] = entry.get("appends", 0) + 1
                if num_to_compact := _count_folders_to_compact(
                    entry["appends"], APPEND_FOLDING
                ):
                    compacted_parts = self._manifest["tables"][change.table]["parts"][
                        -num_to_compact:
                    ]
                    rows = rows.unionByName(
                        self._scan(
                            change.table, self._schema(change.table), compacted_parts
                        )
                    )
                    entry["parts"] = [
                        part for part in entry["parts"] if part not in compacted_parts
                    ]
                entry["parts"].append(folder)
            case Replace():
                entry.update(parts=[folder], changes=[], appends=0, merges=0)
                if change.write:
                    return lambda: change.write(rows, folder)
            case Merge() if folder_type == "parts":
                entry["parts"].append(folder)
            case Merge():
                rows = _build_change_rows(
                    rows, change.removed, list(table_spec.key), manifest["version"]
                )
                entry["merges"] = entry.get("merges", 0) + 1
                if num_to_compact := _count_folders_to_compact(
                    entry["merges"], MERGE_FOLDING
                ):
                    rows = rows.unionByName(
                        self._changes(change.table, entry["changes"][-num_to_compact:])
                    )
                    rows = first_per_group(rows, table_spec.key, "_version DESC")
                    del entry["changes"][-num_to_compact:]
                entry["changes"].append(folder)
        if table_spec.partition_by:
            rows = rows.hint(
                "rebalance", *table_spec.partition_by
            ).sortWithinPartitions(*table_spec.key)
        return (
            lambda: rows.write.options(**table_spec.write_options)
            .partitionBy(*table_spec.partition_by)
            .parquet(folder)
        )


def _count_folders_to_compact(number: int, fan_in: int) -> int:
    """Return how many earlier folders the write with this number compacts: ``fan_in - 1`` for each tier it fills."""
    return (
        0
        if number % fan_in
        else fan_in - 1 + _count_folders_to_compact(number // fan_in, fan_in)
    )


def _build_change_rows(
    rows: DataFrame, removed: DataFrame | None, key: list[str], version: int
) -> DataFrame:
    upserts = rows.selectExpr("*", f"{version}L AS _version", "false AS _removed")
    if removed is None:
        return upserts
    tombstones = removed.join(disable_broadcast(rows), key, "left_anti")
    tombstones = tombstones.selectExpr(
        *key, f"{version}L AS _version", "true AS _removed"
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def _get_commit_log(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/_commits")


def _format_manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _count_commits(commit_log: Folder) -> int:
    """Count commits by exponential search. Manifests are numbered consecutively, so no listing is needed."""
    count, step = 0, 1
    while step:
        if commit_log.has(_format_manifest_name(count + step)):
            count, step = count + step, step * 2
        else:
            step //= 2
    return count


def _read_latest_manifest(spark: SparkSession, folder: str) -> dict | None:
    commit_log = _get_commit_log(spark, folder)
    commit_count = _count_commits(commit_log)
    return (
        json.loads(commit_log.read_text(_format_manifest_name(commit_count)))
        if commit_count
        else None
    )


def _build_export_manifest(spark: SparkSession, folder: str) -> dict:
    export = Folder(spark, folder)
    existing_tables = [
        name for name in EXPORTED_TABLES if export.has(f"{name}.parquet")
    ]
    tables = {
        name: {"parts": [f"{export}/{name}.parquet"], "changes": []}
        for name in existing_tables
    }
    return {"version": 0, "tables": tables, "marks": {}}
