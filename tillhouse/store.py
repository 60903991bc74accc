"""A data warehouse stored as Parquet folders.

Every write goes to a new numbered folder, `<root>/<layer>/<table>/<number>-<replace|append>`, and becomes visible
only once its commit marker exists. The latest marker lists the table's active loads, each with its row counts and
key ranges. As a result, a failed job exposes no partial writes, an existing DataFrame remains a valid snapshot
while the table changes, a small batch can skip loads that cannot contain its keys, and nothing is ever deleted.
Only one application may write to a store at a time.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopFolder
from tillhouse.operators.constraints import (
    REJECT_FIELDS,
    REJECTED,
    conform_to_schema,
    list_violations,
)
from tillhouse.operators.joins import union_by_name, exclude_existing_keys
from tillhouse.operators.projection import with_columns, observe_metrics, project
from tillhouse.operators.ranges import KeyRanges
from tillhouse.operators.skew import task_count, get_rows_per_task
from tillhouse.rules import DateRange, Rules
from tillhouse.runtime import ZSTD_PARQUET_OPTIONS, materialize, scratch_scope
from tillhouse.tables import (
    CORE_TABLES,
    FACT_TABLES,
    Field,
    Table,
    get_dependent_tables,
)

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_LOADED"
# Lineage columns derived from a data file's path.
_ORIGIN_COLUMNS = {
    "table_name": "split_part(_metadata.file_path, '/', -4)",
    "load_no": "int(split_part(split_part(_metadata.file_path, '/', -3), '-', 1))",
    REJECTED: f"split_part(_metadata.file_path, '/', -2) = '{REJECTED}=true'",
}


@dataclass
class LoadReport:
    """The result of a single write, with any metrics the job uses to verify it."""

    table: str
    load_no: int | None = None
    stored: int = 0
    rejected: int = 0
    figures: dict[str, Any] = field(default_factory=dict)

    def verified_by(self, metrics: dict[str, Any]) -> LoadReport:
        log.info("%s: %s", self.table, metrics)
        self.figures.update(metrics)
        return self


@dataclass(frozen=True)
class _Load:
    """Metadata for a load folder, including min/max statistics for each of its table's `ranged_columns`."""

    folder: str
    stored: int
    rejected: int
    ranges: dict[str, list]


def _load_folder_glob(table: Table) -> str:
    return f"{table.layer}/{table.name}/[0-9]*"


def _parse_load_no(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


class Store:
    """Reads and writes the tables under one root folder.

    Writes accept rows with or without constraint check results. Rejected rows are stored alongside accepted
    rows in the same write, and can be read with `rejects` and `quarantine`.
    """

    def __init__(
        self, spark: SparkSession, root: str, calendar: DateRange | None = None
    ):
        """Initialise the store. `calendar` overrides the rule set's first and last day for the date dimension."""
        self.spark = spark
        self._calendar = calendar
        self._folder = HadoopFolder(spark, str(root))
        self._lock = threading.Lock()
        self.root = self._folder.path

    def read(self, table: Table, **key_ranges: KeyRanges) -> DataFrame:
        """Read the table's current snapshot, filtered by per-column `key_ranges`; empty if it was never written."""
        return self._read(table, table.fields, False, key_ranges)

    def read_with_load_no(self, table: Table) -> DataFrame:
        """Read the table with a `load_no` column identifying the write that stored each row."""
        return self._scan(
            table.fields, self._data_folders(self._live_loads(table), False), "load_no"
        )

    def read_across(self, tables: Iterable[Table], *fields: Field) -> DataFrame:
        """Read the accepted and rejected rows of multiple tables in one scan, adding `table_name` and `rejected`.

        Fields missing from a table are null.
        """
        loads = [load for table in tables for load in self._live_loads(table)]
        folders = self._data_folders(loads, False) + self._data_folders(loads, True)
        return self._scan(fields, folders, "table_name", REJECTED)

    def calendar(self, rules: Rules) -> DateRange:
        """Return the inclusive date range that this store's fact tables can reference."""
        return self._calendar or rules.calendar

    def is_empty(self, table: Table) -> bool:
        return not any(load.stored for load in self._live_loads(table))

    def size(self, table: Table) -> int:
        """Return the stored row count from load metadata, without scanning data."""
        return sum(load.stored for load in self._live_loads(table))

    def rejects(self, table: Table, **key_ranges: KeyRanges) -> DataFrame:
        """Read the rows rejected by the table's active loads, with their violations."""
        return self._read(
            table, dict.fromkeys((*table.fields, *REJECT_FIELDS)), True, key_ranges
        )

    def quarantine(
        self, tables: Iterable[Table] = (*CORE_TABLES, *FACT_TABLES)
    ) -> DataFrame:
        """Union the rejects of multiple tables, returning one row per rejected row and violating column."""
        return union_by_name(
            list_violations(self.rejects(table), table) for table in tables
        )

    def highest(self, table: Table, column: str) -> int:
        """Return the maximum of a numeric column in the table's `ranged_columns`, or 0, without scanning data."""
        return max(
            (load.ranges[column][1] or 0 for load in self._live_loads(table)), default=0
        )

    def last_serial(self, table: Table) -> int:
        """Return the highest surrogate key in use, or 0."""
        return self.highest(table, table.serial)

    def append(self, table: Table, df: DataFrame) -> LoadReport:
        """Append rows. Empty loads are omitted from the commit marker, so replays do not slow down later reads."""
        existing_loads = self._live_loads(table)
        load = self._write(table, df, self._next_folder(table, "append"))
        self._commit(load.folder, [*existing_loads, load])
        return LoadReport(
            table.name, _parse_load_no(load.folder), load.stored, load.rejected
        )

    def replace(
        self, table: Table, df: DataFrame, *, cascade: bool = True
    ) -> LoadReport:
        """Overwrite the table. With `cascade`, truncate dependent tables before committing the new data."""
        load = self._write(table, df, self._next_folder(table, "replace"))
        for dependent in get_dependent_tables(table) if cascade else ():
            self.truncate(dependent)
        self._commit(load.folder, [load])
        return LoadReport(
            table.name, _parse_load_no(load.folder), load.stored, load.rejected
        )

    def truncate(self, table: Table) -> None:
        """Truncate the table. Takes a lock because parent tables loading in parallel may call this concurrently."""
        with self._lock:
            if self._live_loads(table):
                self._commit(self._next_folder(table, "replace"), [])

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows that are not already in the table. `df` is read twice, so it should be a plain scan.

        Rows are matched by key. In constraint-checked input, a rejected row is matched by key and staging ordinal
        (`_ord`), so it is quarantined only once and never blocks a later valid row with the same key.
        """
        if not self._live_loads(table):
            return df
        key_ranges = {table.key: KeyRanges.of(df, table.key)}
        rejected_df = self.rejects(table, **key_ranges).withColumnRenamed(
            "_ord", "_rejected_ord"
        )
        existing_df = union_by_name([self.read(table, **key_ranges), rejected_df])
        input_count = df.count()
        num_tasks = (
            task_count(self.spark, input_count + self.size(table))
            if input_count > get_rows_per_task(self.spark)
            else 1
        )
        if REJECTED not in df.columns:
            return exclude_existing_keys(df, existing_df, table.key, tasks=num_tasks)
        keyed_df = with_columns(df, _rejected_ord=f"if({REJECTED}, _ord, NULL)")
        return exclude_existing_keys(
            keyed_df, existing_df, table.key, "_rejected_ord", tasks=num_tasks
        ).drop("_rejected_ord")

    @scratch_scope()
    def insert_absent(self, table: Table, df: DataFrame) -> LoadReport:
        """Append rows whose keys are not already in the table. Keys in `df` must be unique.

        Existing rows are never updated, so replays are idempotent.
        """
        if self._live_loads(table):
            df = self.absent(table, materialize(conform_to_schema(df, table)))
        return self.append(table, df)

    def compact(self, table: Table, small_rows: int = 50_000_000) -> LoadReport:
        """Compact loads with fewer than `small_rows` rows, typically written by streams, into a single load.

        All accepted and rejected rows are preserved.
        """
        loads = self._live_loads(table)
        small_loads = [
            load for load in loads if load.stored + load.rejected < small_rows
        ]
        if len(small_loads) < 2:
            return LoadReport(table.name)
        folders = self._data_folders(small_loads, False) + self._data_folders(
            small_loads, True
        )
        df = self._scan(
            dict.fromkeys((*table.fields, *REJECT_FIELDS)), folders, REJECTED
        )
        compacted = self._write(table, df, self._next_folder(table, "append"))
        self._commit(
            compacted.folder,
            [*(load for load in loads if load not in small_loads), compacted],
        )
        return LoadReport(
            table.name,
            _parse_load_no(compacted.folder),
            compacted.stored,
            compacted.rejected,
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """List the folders of replaced and uncommitted loads, which a retention policy can delete between jobs."""
        marker_folder, loads = self._latest_marker(table)
        active_folders = {marker_folder, *(load.folder for load in loads)}
        return [
            f"{self.root}/{folder}"
            for folder in self._folder.glob(_load_folder_glob(table))
            if folder not in active_folders
        ]

    def _latest_marker(self, table: Table) -> tuple[str | None, list[_Load]]:
        for folder in self._folder.last_first(_load_folder_glob(table)):
            if (
                manifest_json := self._folder.read_text(f"{folder}/{_COMMIT_MARKER}")
            ) is not None:
                return folder, [_Load(**load) for load in json.loads(manifest_json)]
        return None, []

    def _live_loads(self, table: Table) -> list[_Load]:
        return self._latest_marker(table)[1]

    def _data_folders(self, loads: Iterable[_Load], rejected: bool) -> list[str]:
        non_empty_loads = (
            load for load in loads if (load.rejected if rejected else load.stored)
        )
        return [
            f"{self.root}/{load.folder}/{REJECTED}={str(rejected).lower()}"
            for load in non_empty_loads
        ]

    def _next_folder(self, table: Table, mode: str) -> str:
        last_load_no = next(
            map(_parse_load_no, self._folder.last_first(_load_folder_glob(table))), 0
        )
        return f"{table.layer}/{table.name}/{last_load_no + 1:09d}-{mode}"

    def _commit(self, folder: str, loads: Sequence[_Load]) -> None:
        manifest = [asdict(load) for load in loads if load.stored or load.rejected]
        self._folder.publish(f"{folder}/{_COMMIT_MARKER}", json.dumps(manifest))

    def _read(
        self,
        table: Table,
        fields: Iterable[Field],
        rejected: bool,
        key_ranges: dict[str, KeyRanges],
    ) -> DataFrame:
        loads = self._live_loads(table)
        for column in key_ranges.keys() & table.ranged_columns:
            loads = [
                load
                for load in loads
                if key_ranges[column].may_meet(*load.ranges[column])
            ]
        df = self._scan(fields, self._data_folders(loads, rejected))
        for column, ranges in key_ranges.items():
            df = df.filter(ranges.condition(column))
        return df

    def _scan(
        self, fields: Iterable[Field], folders: list[str], *origin_columns: str
    ) -> DataFrame:
        if not folders:
            null_columns = {
                field.name: f"CAST(NULL AS {field.type})" for field in fields
            }
            empty_df = project(
                self.spark.range(0).limit(0),
                _metadata="named_struct('file_path', string(NULL))",
            )
            return project(
                empty_df,
                **null_columns,
                **{name: _ORIGIN_COLUMNS[name] for name in origin_columns},
            )
        schema = ", ".join(f"`{field.name}` {field.type}" for field in fields)
        df = self.spark.read.schema(schema).parquet(*folders)
        return (
            with_columns(df, **{name: _ORIGIN_COLUMNS[name] for name in origin_columns})
            if origin_columns
            else df
        )

    def _write(self, table: Table, df: DataFrame, folder: str) -> _Load:
        df = conform_to_schema(df, table)
        path = f"{self.root}/{folder}"
        min_max_exprs = {
            f"{agg}_{name}": f"{agg}({name})"
            for name in table.ranged_columns
            for agg in ("min", "max")
        }
        if REJECTED in df.columns:
            sorted_df = (
                df.sortWithinPartitions(REJECTED, table.sorted_by)
                if table.sorted_by
                else df
            )
            count_exprs = {
                "stored": f"count_if(NOT {REJECTED})",
                "rejected": f"count_if({REJECTED})",
            }
            observed_df, observation = observe_metrics(
                sorted_df, **count_exprs, **min_max_exprs
            )
            observed_df.write.options(**ZSTD_PARQUET_OPTIONS).partitionBy(
                REJECTED
            ).parquet(path)
        else:
            # Write unchecked rows directly to the partition path to avoid the sort that `partitionBy` would add.
            observed_df, observation = observe_metrics(
                df, stored="count(*)", **min_max_exprs
            )
            observed_df.write.options(**ZSTD_PARQUET_OPTIONS).parquet(
                f"{path}/{REJECTED}=false"
            )
        metrics = observation.get
        ranges = {
            name: [metrics[f"min_{name}"], metrics[f"max_{name}"]]
            for name in table.ranged_columns
        }
        load = _Load(folder, metrics["stored"], metrics.get("rejected", 0), ranges)
        log.info(
            "%s: %d rows stored, %d rejected", table.name, load.stored, load.rejected
        )
        return load
