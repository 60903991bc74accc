"""Read a folder of exported staging tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.tables import Field, Table, staging_table

JOBS_AND_CARDS = staging_table(
    "cust_jobs_cards_raw",
    "feed raw_index user_id name job_title job_level credit_card_number issuing_bank",
)
MERCHANTS_AND_STAFF = staging_table(
    "ent_merchants_staff_raw",
    "feed raw_index merchant_id staff_id name job_level street state city country contact_number "
    "creation_date",
)
SOURCE_FILES = Table(
    "landing",
    "source_files",
    (
        Field("file_path"),
        Field("modified_at", tables.TIMESTAMP),
        Field("content", "binary"),
    ),
)

# Maps staging tables that share an export to the combined table and the `feed` value identifying their rows.
_COMBINED_TABLE_MAP = {
    tables.RAW_JOBS: (JOBS_AND_CARDS, "job"),
    tables.RAW_CARDS: (JOBS_AND_CARDS, "card"),
    tables.RAW_MERCHANTS: (MERCHANTS_AND_STAFF, "merchant"),
    tables.RAW_STAFF: (MERCHANTS_AND_STAFF, "staff"),
}
EXPORTED_TABLES = (
    *(table for table in tables.STAGING_TABLES if table not in _COMBINED_TABLE_MAP),
    JOBS_AND_CARDS,
    MERCHANTS_AND_STAFF,
)


class ExportFolder:
    """Reader for the thirteen staging tables and the source files table. Schemas are declared, never inferred."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        if table in _COMBINED_TABLE_MAP:
            combined_table, feed = _COMBINED_TABLE_MAP[table]
            return (
                self.read(combined_table)
                .filter(f"feed = '{feed}'")
                .selectExpr(*table.columns)
            )
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read an exported table as a streaming DataFrame, oldest files first."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal streaming source path must be a directory; a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
