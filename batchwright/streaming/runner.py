"""Read incoming files as a stream and run a job on each micro-batch."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from batchwright.plans.tables import EXECUTION_LOG, Table
from batchwright.sources.folders import Folder
from batchwright.sources.tables import EVENT_FOLDERS, Tables, plan_scans
from batchwright.sources.warehouse import Warehouse

# A task writes up to this many partitions concurrently. Only rows for further ones need sorting.
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


def read_file_stream(
    spark: SparkSession, table: Table, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    source = Folder(spark, path)
    # The streaming file source accepts a single file only as a glob pattern.
    pattern = (
        source.path
        if source.is_directory()
        else f"{source.path[:-1]}[{source.path[-1]}]"
    )
    return reader.parquet(pattern).selectExpr(*table.columns)


def replay_table(tables: Tables, table: Table) -> DataFrame | None:
    """Return a stream of the table's files, or None if it has none."""

    def create_reader() -> DataStreamReader:
        return tables.spark.readStream.schema(table.ddl)

    streams = []
    for options, folders in plan_scans(table, tables.folders_of(table)):
        if base := options.get("basePath"):
            subpaths = ",".join(folder.removeprefix(f"{base}/") for folder in folders)
            streams.append(
                create_reader().options(**options).parquet(f"{base}/{{{subpaths}}}")
            )
        else:
            streams += [
                read_file_stream(tables.spark, table, folder) for folder in folders
            ]
    if table is EXECUTION_LOG:
        event_folders = tables.folders.get(EVENT_FOLDERS, ())
        streams += [
            create_reader().json(f"{folder}/*/*.json") for folder in event_folders
        ]
    aligned_streams = [stream.selectExpr(*table.columns) for stream in streams]
    return reduce(DataFrame.union, aligned_streams) if aligned_streams else None


class StreamJob(ABC):
    """Base class for streaming jobs that apply each micro-batch to warehouse tables."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Columns dropped here are pruned from the scan."""
        return stream_df

    @abstractmethod
    def apply(self, rows: DataFrame, micro_batch_id: int) -> None:
        """Process one micro-batch of prepared rows and commit the result. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, such as "5 minutes".

        Without an interval, the query processes all available files and stops. The checkpoint is
        stored in the warehouse, so a restart resumes where the previous run stopped.
        """
        trigger_options = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root.path}/streams/{self.name}"
            )
            .trigger(**trigger_options)
            .foreachBatch(self._on_trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _on_trigger(self, rows: DataFrame, micro_batch_id: int) -> None:
        # The micro-batch uses the stream's cloned session, so this setting affects no other job.
        conf = rows.sparkSession.conf
        conf.set(_OPEN_FILES_CONF, conf.get(_OPEN_FILES_CONF, str(_MAX_OPEN_FILES)))
        self.warehouse.refresh()
        self.apply(rows, micro_batch_id)
