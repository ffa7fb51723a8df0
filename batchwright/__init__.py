"""Incremental warehouse loading on PySpark: from dated text extracts to typed, audited tables."""

from batchwright.loads.backlog import catch_up, load_backlog, load_next_batch, reprocess
from batchwright.loads.batches import BatchRejected
from batchwright.loads.job import LoadJob
from batchwright.loads.lookup_load import load_lookups
from batchwright.merging.replica import Replica
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Category, Feed, Field
from batchwright.plans.run import Run
from batchwright.session import build_session
from batchwright.sources.delimited import land_files
from batchwright.sources.named import NamedWarehouse
from batchwright.sources.warehouse import Warehouse, open_branch, open_tables

__all__ = [
    "APPLICATIONS",
    "BatchRejected",
    "Category",
    "Feed",
    "Field",
    "LoadJob",
    "NamedWarehouse",
    "Replica",
    "Run",
    "Warehouse",
    "build_session",
    "catch_up",
    "land_files",
    "load_backlog",
    "load_lookups",
    "load_next_batch",
    "open_branch",
    "open_tables",
    "reprocess",
]
