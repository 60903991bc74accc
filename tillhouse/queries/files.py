"""Queries that discover, read and stage department source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.literals import literal
from tillhouse.jobs.staging import inspect_files, stage_files
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import with_columns, project
from tillhouse.queries.setting import new_store, read_options, source_files
from tillhouse.sources.decoding import (
    decode_files,
    filter_by_format,
    read_cells,
    repartition_for_decoding,
)
from tillhouse.sources.landing import (
    ROW_INDEX,
    route_chunks,
    detect_schema_drift,
    summarize_files,
)
from tillhouse.sources.routing import discover_files, route_files, get_staging_tables
from tillhouse.sources.sniffing import sniff_files
from tillhouse.tables import FILE_CHECKS


def route_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source file to a staging table based on its name or columns."""
    return route_files(source_files(spark, data_dir), read_options())


def sniff_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected delimiter and normalized headers of each CSV file."""
    return sniff_files(filter_by_format(source_files(spark, data_dir), "csv"))


def _read_source_cells(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    return read_cells(source_files(spark, data_dir), file_format, read_options())


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from all delimited files, using each file's own header and delimiter."""
    return _read_source_cells(spark, data_dir, "csv").drop("layout")


def read_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from row-oriented JSON documents: an array of objects or a single object."""
    return (
        _read_source_cells(spark, data_dir, "json")
        .filter("layout = 'json_rows'")
        .drop("layout", "column_index")
    )


def read_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from column-oriented JSON documents: one array or index-keyed object per column."""
    cells = _read_source_cells(spark, data_dir, "json").filter(
        "layout = 'json_columns'"
    )
    return cells.drop("layout", "column_index")


def read_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from all Parquet files as strings, using each file's own schema."""
    return _read_source_cells(spark, data_dir, "parquet").drop("layout")


def read_excel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from the first sheet of each Excel workbook."""
    return _read_source_cells(spark, data_dir, "excel").drop("layout")


def read_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from the first table of each HTML page."""
    return _read_source_cells(spark, data_dir, "html").drop("layout")


def read_pickle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from trusted pickle files containing columns, records or a DataFrame."""
    return _read_source_cells(spark, data_dir, "pickle").drop("layout", "column_index")


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's load status (loaded, skipped or failed) and row count."""
    store = new_store(spark)
    inspect_files(store, source_files(spark, data_dir), read_options())
    return store.read(FILE_CHECKS).select(
        "file_path", "target_table", "status", "staged_rows"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loadable file's missing and extra columns relative to its staging table schema."""
    discovered_files = discover_files(
        repartition_for_decoding(source_files(spark, data_dir))
    )
    return detect_schema_drift(
        summarize_files(
            route_chunks(decode_files(discovered_files, read_options(), records=False))
        )
    )


def _staged(
    spark: SparkSession, data_dir: str, department: str, columns: str
) -> DataFrame:
    """Stage one department and return the union of its tables, with each row's file path and row index."""
    store = new_store(spark)
    stage_files(store, source_files(spark, data_dir), [department], read_options())
    staged_rows = union_by_name(
        with_columns(store.read(table), target_table=literal(table.name))
        for table in get_staging_tables(department)
    )
    with_lineage = with_columns(
        staged_rows, file_path=f"'{department}/' || _source_file", row_index=ROW_INDEX
    )
    return project(
        with_lineage, "target_table", "file_path", "row_index", *columns.split()
    )


def stage_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product files as raw strings."""
    return _staged(
        spark, data_dir, "business", "product_id product_name product_type price"
    ).drop("target_table")


def stage_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the profile, job and card files as raw strings."""
    columns = (
        "user_id name gender birthdate street city state country device_address creation_date user_type "
        "job_title job_level credit_card_number issuing_bank"
    )
    return _staged(spark, data_dir, "customer", columns)


def stage_enterprise_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the merchant, staff and order-to-merchant files as raw strings."""
    columns = (
        "raw_index order_id merchant_id staff_id name job_level street state city country contact_number "
        "creation_date"
    )
    return _staged(spark, data_dir, "enterprise", columns)


def stage_marketing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the campaign and campaign transaction files as raw strings."""
    columns = (
        "raw_index campaign_id campaign_name campaign_description discount transaction_date order_id "
        "estimated_arrival availed"
    )
    return _staged(spark, data_dir, "marketing", columns)


def stage_operations_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order, delay, line price and line product files as raw strings."""
    columns = "order_id user_id estimated_arrival transaction_date delay_in_days price quantity product_name product_id"
    return _staged(spark, data_dir, "operations", columns)
