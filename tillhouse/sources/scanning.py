"""Stage large Parquet files from a drop folder using Spark's native Parquet reader.

Only the footers are read in Python. Files with the same schema share a scan, which Spark splits by row group and
prunes to the staging table's columns. Rows reach the table without a shuffle or an intermediate copy.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, validate_utf8
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.functions.literals import Sql, literal
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.sources import formats
from tillhouse.sources.decoding import FILE_NAME, SUCCESS
from tillhouse.sources.opening import RESOURCE_ERRORS
from tillhouse.sources.splitting import FileOpener
from tillhouse.tables import Table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Arrow type names to Spark type names, for types where both readers produce the same values.
_ARROW_TO_SPARK_TYPES = {
    "string": "string",
    "large_string": "string",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "bool": "boolean",
    "date32[day]": "date",
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
}
_FILES_PER_SCAN = 100_000
# Spark skips file names that start with an underscore and cannot resolve those containing a colon or backslash.
HAS_SCANNABLE_NAME = rf"NOT {FILE_NAME} RLIKE r'^_|[:\\]'"


def escape_scan_path(root: str, file_path: str) -> str:
    """Return the file's full path with glob metacharacters escaped."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{root}/{file_path}")


def decode_file_name(file_name: Sql) -> Sql:
    """Decode a URL-encoded file name from the scan metadata."""
    return f"if(contains({file_name}, '%'), url_decode(replace({file_name}, '+', '%2B')), {file_name})"


def _inspect_parquet_file(file: BinaryIO, read_pages: bool) -> Iterator[dict]:
    try:
        reader = ParquetFile(file)
        for _ in formats.iter_parquet_sheets(file) if read_pages else ():
            pass
    except RESOURCE_ERRORS:
        raise
    except Exception:
        # Fall back to the decoders, which report the error for this file.
        return
    schema = reader.schema_arrow
    value_types = (
        dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        for dtype in schema.types
    )
    spark_types = [_ARROW_TO_SPARK_TYPES.get(str(dtype)) for dtype in value_types]
    if all(spark_types) and len({name.lower() for name in schema.names}) == len(
        spark_types
    ):
        yield {
            "stored_names": schema.names,
            "stored_types": spark_types,
            "row_count": reader.metadata.num_rows,
        }


def find_scannable_files(
    files: DataFrame, opener: FileOpener, read_pages: bool
) -> DataFrame:
    """Return the Parquet `files` that Spark can scan, each as a chunk with its stored schema but no records.

    With `read_pages`, also read each file in full to exclude those with a valid footer but corrupt data pages.
    """
    columns = "stored_names array<string>, stored_types array<string>, row_count bigint"
    candidates_df = project(files.filter(HAS_SCANNABLE_NAME), "file_path")
    scannable_df = opener.map(
        candidates_df, partial(_inspect_parquet_file, read_pages=read_pages), columns
    ).filter("error IS NULL")
    return with_columns(
        scannable_df, status=literal(SUCCESS), headers="stored_names", first_row="0L"
    )


def _cast_to_string(name: str, dtype: str) -> Column:
    column = col("`" + name.replace("`", "``") + "`")
    if dtype == "string":
        return validate_utf8(column)
    return (
        column.cast("string")
        if dtype.endswith("int")
        else arrow_udf(formats.column_to_text, "string")(column)
    )


def _scan(
    spark: SparkSession, root: str, files: Sequence[dict], columns: dict, table: Table
) -> DataFrame:
    stored_fields = list(
        zip(columns["stored_names"], columns["stored_types"], strict=True)
    )
    schema = StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in stored_fields]
    )
    raw_df = spark.read.schema(schema).parquet(
        *(escape_scan_path(root, file["file_path"]) for file in files)
    )
    metadata = raw_df.metadataColumn("_metadata")
    column_exprs = dict.fromkeys(table.text_columns, lit(None).cast("string"))
    if "raw_index" in column_exprs:
        column_exprs["raw_index"] = metadata["row_index"].cast("string")
    column_exprs |= {
        name: _cast_to_string(*stored_fields[columns["headers"].index(name)])
        for name in column_exprs
        if name in columns["headers"]
    }
    df = raw_df.select(
        metadata["file_name"], metadata["row_index"], *column_exprs.values()
    ).toDF("_file", "row_index", *column_exprs)
    df = with_columns(df, _source_file=decode_file_name("_file"))
    joined_df = df.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(files))), "_source_file"
    )
    return project(
        joined_df,
        *column_exprs,
        "_source_file",
        _ord="first_ord + row_index",
        _ingested_at="ingested_at",
    )


def scan_staging_rows(root: str, files: DataFrame, table: Table) -> list[DataFrame]:
    """Return staging rows for the scannable `files` routed to `table`, using each file's `first_ord` and `ingested_at`.

    Paths are collected to the driver, as for any Spark scan. Each scan covers at most `_FILES_PER_SCAN` files,
    which bounds the size of its broadcast.
    """
    file_struct = (
        f"struct(file_path, first_ord, ingested_at, {FILE_NAME} AS _source_file)"
    )
    groups_df = aggregate(
        files,
        "stored_names",
        "stored_types",
        "headers",
        files=f"collect_list({file_struct})",
    )
    return [
        _scan(files.sparkSession, root, file_batch, group, table)
        for group in groups_df.toArrow().to_pylist()
        for file_batch in batched(group["files"], _FILES_PER_SCAN)
    ]
