"""Read a drop folder, with one subfolder per department, as a DataFrame of files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopFolder
from tillhouse.functions.literals import Sql, literal
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize
from tillhouse.sources.decoding import EXTENSION
from tillhouse.sources.line_scanning import find_files_with_header
from tillhouse.sources.opening import list_files
from tillhouse.sources.routing import DEPARTMENTS
from tillhouse.sources.scanning import find_scannable_files
from tillhouse.sources.splitting import FileOpener, read_in_parts, read_whole_files

_TASK_BYTES = 128 << 20
_LISTING_BATCH_SIZE = 4096
# Parquet data can expand by this factor when decoded to text.
_PARQUET_EXPANSION_FACTOR = 64


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to the equivalent Arrow filesystem URI."""
    return quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe="/:@")


class DropFolder:
    """Lists and reads files in separate steps, so they can be filtered by name before any content is fetched.

    Executors access the folder through Arrow filesystems (local, HDFS, S3, GCS and Azure). Spark's own file listing
    would skip empty files and names that start with `_`.
    """

    def __init__(self, spark: SparkSession, path: str, part_bytes: int = 32 << 20):
        """CSV and Parquet files that may exceed `part_bytes` as text are split across multiple tasks."""
        self.spark = spark
        self.root = HadoopFolder(spark, str(path)).path
        self.part_bytes = part_bytes
        self._is_large_csv = f"({EXTENSION} = 'csv' AND size > {part_bytes})"

    def list(self) -> DataFrame:
        """Return the `file_path` and `size` of each file currently in the department folders."""
        uri = to_arrow_uri(self.root)

        def list_department_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = FileSystem.from_uri(uri)
            subfolders = {
                entry.base_name
                for entry in filesystem.get_file_info(FileSelector(base_path))
                if not entry.is_file
            }
            for department in subfolders.intersection(
                name for batch in batches for name in batch[0].to_pylist()
            ):
                for file_batch in batched(
                    list_files(filesystem, f"{base_path}/{department}"),
                    _LISTING_BATCH_SIZE,
                ):
                    names, sizes = zip(*file_batch)
                    yield pa.record_batch(
                        {
                            "file_path": [f"{department}/{name}" for name in names],
                            "size": sizes,
                        }
                    )

        departments_df = self.spark.createDataFrame(
            pa.table({"department": DEPARTMENTS})
        )
        return materialize(
            departments_df.mapInArrow(
                list_department_files, "file_path string, size bigint"
            )
        )

    def scannable(
        self, listing_df: DataFrame, read_pages: bool = False
    ) -> DataFrame | None:
        """Find large Parquet files that Spark can scan natively.

        Return the output of `find_scannable_files`, or None if there are no large Parquet files.
        """
        is_large = f"{EXTENSION} = 'parquet' AND size * {_PARQUET_EXPANSION_FACTOR} > {self.part_bytes}"
        opener, has_large_files = self._survey(listing_df, is_large)
        return (
            materialize(
                find_scannable_files(listing_df.filter(is_large), opener, read_pages)
            )
            if has_large_files
            else None
        )

    def headed(self, listing_df: DataFrame) -> DataFrame | None:
        """Find large CSV files that are candidates for a text scan.

        Return the output of `find_files_with_header`, or None if there are no large CSV files.
        """
        opener, has_large_files = self._survey(listing_df, self._is_large_csv)
        return (
            materialize(
                find_files_with_header(listing_df.filter(self._is_large_csv), opener)
            )
            if has_large_files
            else None
        )

    def fetch(self, listing_df: DataFrame) -> DataFrame:
        """Return the `content` or read `error` of the listed files, plus `part_no` if any file was split.

        Only CSV files are read here, so that Spark can detect their delimiters. The decoders read all other files
        from their `folder`, one at a time.
        """
        is_csv = f"({EXTENSION} = 'csv')"
        is_large = self._is_large_csv
        opener, has_large_files = self._survey(listing_df, is_large)
        non_csv_df = project(
            listing_df.filter(f"NOT {is_csv}"), "file_path", folder=literal(opener.uri)
        )
        small_csv_df = read_whole_files(
            listing_df.filter(f"{is_csv} AND NOT {is_large}"), opener
        )
        unsplit_df = union_by_name(
            [small_csv_df, non_csv_df.repartition(opener.tasks, "file_path")]
        )
        if not has_large_files:
            return unsplit_df
        return union_by_name(
            [
                with_columns(unsplit_df, part_no="0L"),
                read_in_parts(listing_df.filter(is_large), opener, self.part_bytes),
            ]
        )

    def _survey(self, listing_df: DataFrame, is_large: Sql) -> tuple[FileOpener, bool]:
        total_bytes, num_large_files = aggregate(
            listing_df, size="zeroifnull(sum(size))", large=f"count_if({is_large})"
        ).first()
        num_tasks = max(
            total_bytes // _TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        return FileOpener(to_arrow_uri(self.root), num_tasks), num_large_files > 0
