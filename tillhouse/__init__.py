"""Tillhouse: a Spark ETL pipeline that cleans a shop's raw department exports and loads them into a star schema."""

from tillhouse.jobs.backfill import Backfill
from tillhouse.jobs.deliveries import deliver, load_delivery
from tillhouse.jobs.staging import stage_files
from tillhouse.jobs.warehouse import rebuild, refresh
from tillhouse.plans.core import CoreView
from tillhouse.rules import Rules
from tillhouse.runtime import session_builder
from tillhouse.sources.decoding import ReadOptions
from tillhouse.sources.exports import ExportFolder
from tillhouse.sources.folder import DropFolder
from tillhouse.store import Store

__all__ = [
    "Backfill",
    "CoreView",
    "DropFolder",
    "ExportFolder",
    "ReadOptions",
    "Rules",
    "Store",
    "deliver",
    "load_delivery",
    "rebuild",
    "refresh",
    "session_builder",
    "stage_files",
]
