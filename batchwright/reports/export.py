"""A denormalized export of the application table for reporting tools."""

from pyspark.sql import DataFrame

from batchwright.lookups.members import read_fact_with_names
from batchwright.operators.joins import join_dimension, measure_size
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.tables import SOURCE_REGISTRY, Table
from batchwright.sources.warehouse import Warehouse


def export_applications(warehouse: Warehouse) -> DataFrame:
    """Publish and return ``job_app_export``: ids resolved to names, partitioned by creation month.

    A new export replaces the previous one only once it is complete.
    """
    feed = APPLICATIONS
    name_columns = ["src_sys_name", "sub_src_sys_name"]
    systems = measure_size(warehouse.read(SOURCE_REGISTRY)).renamed(
        *feed.system_columns, *name_columns
    )
    fact_with_names = read_fact_with_names(warehouse, feed, folded=False)
    view = join_dimension(fact_with_names, systems, feed.system_columns).selectExpr(
        *feed.key_columns,
        *name_columns,
        *feed.conformed_types,
        "trunc(job_app_create_date, 'MONTH') AS create_month",
    )
    table = Table.like(view, "job_app_export", partitioned_by="create_month")
    # Rebalance to avoid small files within each month and to split oversized partitions.
    return warehouse.replace(table, view.hint("rebalance", "create_month"))
