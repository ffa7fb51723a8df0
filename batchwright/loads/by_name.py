"""Load from a staging database into a warehouse database using only their catalog names."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import quote_identifier, literal
from batchwright.loads.backlog import attempt
from batchwright.loads.batches import FactLoadResult
from batchwright.loads.execution_log import task_name
from batchwright.loads.job import LoadJob
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import CONTROL, EXECUTION_LOG, SOURCE_REGISTRY
from batchwright.sources.named import NamedWarehouse, register_view
from batchwright.sources.scratch import Scratch
from batchwright.sources.tables import Tables
from batchwright.sources.warehouse import Warehouse


def load_catalog_tables(
    spark: SparkSession, feed: Feed, staging_db: str, warehouse_db: str, run: Run
) -> Iterator[FactLoadResult]:
    """Load pending batches in strict mode, oldest first, until one fails; yield each result."""
    job = LoadJob(NamedWarehouse(spark, feed, staging_db, warehouse_db), feed, run)
    batches = job.find_batches()
    for batch in batches.pending_for_fact:
        yield (result := attempt(job, batch, batches))
        if result.error:
            return


def query_target_states(
    spark: SparkSession,
    feed: Feed,
    staging_db: str,
    warehouse_db: str,
    batch_date: date,
    run: Run,
) -> DataFrame:
    """Query each target's row counts and load state for one batch, using SQL on catalog tables."""
    target_rows_sql = " UNION ALL ".join(
        f"SELECT {literal(table.control_name)} AS target, etl_update_datetm "
        f"FROM {quote_identifier(warehouse_db, table.name)}"
        for table in (feed.fact, *(category.table for category in feed.categories))
    )
    return spark.sql(f"""
        WITH sizes AS (
            SELECT target, count(*) AS held,
                   count_if(etl_update_datetm = {literal(run.time)}) AS new
            FROM ({target_rows_sql}) GROUP BY target),
        recorded AS (
            SELECT target_tbl_name AS target, * FROM {quote_identifier(warehouse_db, CONTROL.name)}
            WHERE src_tbl_name = {literal(feed.extract.control_name)}
              AND src_file_date = {literal(batch_date)}),
        ended AS (
            SELECT task_name, count(*) AS loads FROM {quote_identifier(warehouse_db, EXECUTION_LOG.name)}
            WHERE event_step = 'LOAD' AND event_name = 'END' AND src_file_date = {literal(batch_date)}
            GROUP BY task_name),
        targets AS (
            SELECT explode(array({", ".join(map(literal, feed.targets))})) AS target, arrived
            FROM (SELECT CAST(max(loaded_at) AS timestamp_ntz) AS arrived
                  FROM {quote_identifier(staging_db, feed.extract_name)}
                  WHERE {BATCH_DATE} = {literal(batch_date)}))
        SELECT {literal(batch_date)} AS src_file_date, target,
               coalesce(held, 0) AS table_rows, coalesce(new, 0) AS stamped_rows, src_tbl_rec_cnt,
               reprocess_flag <=> 1 OR (src_tbl_load_datetm >= arrived) IS NOT TRUE AS pending,
               coalesce(loads, 0) AS loads_ended
        FROM targets
        LEFT JOIN sizes USING (target)
        LEFT JOIN recorded USING (target)
        LEFT JOIN ended ON task_name = {literal(task_name(""))} || target""")


@contextmanager
def trial_databases(tables: Tables, feed: Feed) -> Iterator[tuple[str, str]]:
    """Create temporary staging and warehouse databases that expose ``tables`` without copying."""
    spark, suffix = tables.spark, uuid.uuid4().hex
    targets = [feed.fact, *(category.table for category in feed.categories)]
    tables_by_db = {
        f"trial_staging_{suffix}": [feed.extract],
        f"trial_warehouse_{suffix}": [
            *targets,
            SOURCE_REGISTRY,
            CONTROL,
            EXECUTION_LOG,
        ],
    }
    with Scratch(spark, "databases") as scratch, ExitStack() as cleanup:
        for database, db_tables in tables_by_db.items():
            location = literal(f"{scratch.path}/{database}")
            spark.sql(f"CREATE DATABASE {database} LOCATION {location}")
            cleanup.callback(spark.sql, f"DROP DATABASE {database} CASCADE")
            for table in db_tables:
                if isinstance(tables, Warehouse):
                    register_view(tables, table, database)
                else:
                    (path,) = tables.folders_of(table)
                    spark.sql(f"""CREATE TABLE {database}.{table.name} ({table.ddl})
                                  USING parquet LOCATION {literal(path)}""")
        yield tuple(tables_by_db)
