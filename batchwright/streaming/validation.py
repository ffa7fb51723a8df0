"""Route each incoming extract row exactly once to an accepted or a quarantine table."""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.operators.conform import with_validation_errors
from batchwright.operators.control import batch_sizes, select_batches
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import Table
from batchwright.sources.warehouse import Warehouse
from batchwright.streaming.runner import StreamJob


class ValidationStream(StreamJob):
    """Deduplicate and validate extract rows, appending each to the accepted or quarantine table.

    Both tables store the full raw row; ``reason`` and ``bad_columns`` are null for accepted rows.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Instead, each
    micro-batch is deduplicated against the output tables, reading only the row ids for its dates.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse, f"{feed.extract_name}_validation")
        self._feed = feed
        columns = {**feed.extract.columns, "reason": "string", "bad_columns": "string"}
        self.accepted = Table(
            f"{feed.extract_name}_accepted", columns, BATCH_DATE, self.name
        )
        self.quarantined = Table(
            f"{feed.extract_name}_quarantined", columns, BATCH_DATE, self.name
        )

    def apply(self, df: DataFrame, trigger_id: int) -> None:
        tables = [self.accepted, self.quarantined]
        new_df = df.distinct()
        if any(map(self.warehouse.folders_of, tables)):
            seen_ids_df = select_batches(
                self.routed(), list(batch_sizes(df))
            ).selectExpr("row_id")
            new_df = new_df.join(seen_ids_df, "row_id", "left_anti")
        route_expr = (
            f"IF(reason IS NULL, {', '.join(literal(table.name) for table in tables)})"
        )
        validated_df = with_validation_errors(new_df, self._feed)
        self.warehouse.transaction().append_routed(
            tables, validated_df, route_expr
        ).commit()

    def routed(self) -> DataFrame:
        """Return the union of the accepted and quarantine tables."""
        return self.warehouse.read(self.accepted).union(
            self.warehouse.read(self.quarantined)
        )
