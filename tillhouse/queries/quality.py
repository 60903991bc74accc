"""Data quality reports over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.setting import core_view
from tillhouse.reports import changes, quality, reconciliation
from tillhouse.rules import Rules
from tillhouse.sources.exports import EXPORTED_TABLES, ExportFolder
from tillhouse.tables import CORE_LINE_ITEMS, CORE_ORDERS, RAW_ORDERS


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged products, campaigns and users removed by each cleaning rule."""
    return quality.cleaning_audit(core_view(spark, data_dir))


def staging_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and whitespace-padded values in every staged string column."""
    return quality.missing_values(ExportFolder(spark, data_dir), EXPORTED_TABLES)


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in staging, with the number of distinct versions of each."""
    return quality.conflicting_ids(ExportFolder(spark, data_dir))


def order_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range of staged orders and the number of unparseable dates."""
    return quality.date_span(
        ExportFolder(spark, data_dir).read(RAW_ORDERS), "transaction_date"
    )


def rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line items and amounts that the batch rules would reject, by column and reason."""
    return quality.rejected_line_reasons(
        core_view(spark, data_dir, Rules.BATCH).checked(CORE_LINE_ITEMS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent row in orders and line items, under the weekly rules."""
    core = core_view(spark, data_dir)
    core.pin(CORE_ORDERS)
    return quality.orphan_references(core)


def side_row_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that a direct join to the side tables would duplicate, with their fan-out."""
    return quality.side_row_fanout(ExportFolder(spark, data_dir))


def line_pairing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price and product row counts differ."""
    return quality.line_pairing_gaps(ExportFolder(spark, data_dir))


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose results differ between the batch and weekly rules."""
    batch_core = core_view(spark, data_dir, Rules.BATCH)
    batch_core.pin(CORE_ORDERS)
    return changes.compare_rule_sets(
        batch_core, core_view(spark, data_dir, Rules.WEEKLY)
    )


def reconcile_staged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged price file with revenue, showing the amount dropped at each step."""
    return reconciliation.staged_revenue(core_view(spark, data_dir))
