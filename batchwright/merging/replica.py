"""A downstream replica of a fact table, kept in sync using only its change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.merging.change_feed import get_last_commit, read_images
from batchwright.operators.grouping import aggregate
from batchwright.operators.images import IS_RETRACTION
from batchwright.operators.joins import choose_join_hint
from batchwright.operators.source_systems import resolve_home_source
from batchwright.plans.feed import Feed
from batchwright.plans.tables import SOURCE_REGISTRY, Table
from batchwright.session import shuffle_partitions
from batchwright.sources.segments import SegmentedTable
from batchwright.sources.warehouse import Warehouse


class Replica:
    """Replicates a feed's fact table from the ``source`` warehouse to the ``target`` warehouse.

    The data and the last applied commit number are committed atomically, so a replica can lag or
    stop at any point and resume without skipping or reapplying a commit.
    """

    def __init__(self, source: Warehouse, target: Warehouse, feed: Feed):
        self._source = source
        self._target = target
        self._feed = feed
        self._home = resolve_home_source(source.read(SOURCE_REGISTRY), feed)
        self.table = Table(f"{feed.fact_name}_replica", feed.fact.columns)
        self._position = f"last commit in {self.table.name}"

    @property
    def position(self) -> int | None:
        """The last commit applied to the replica, or None before the initial snapshot."""
        return self._target.marks.get(self._position)

    def copy_fact(self) -> None:
        """Initialize or reset from a full snapshot. No other sync step reads the fact table."""
        transaction = self._target.transaction()
        self._segments().arrange(transaction, self._source.read(self._feed.fact))
        transaction.commit(
            **{self._position: get_last_commit(self._source, self._feed)}
        )

    def catch_up(self, max_commits: int | None = None) -> int:
        """Apply pending commits, oldest first and up to ``max_commits``, and return the count.

        A row changed by several commits is written once, in its final state. Raises
        ``ChangeFeedExpired`` if the replica is too far behind; call ``copy_fact`` to recover.
        """
        if self.position is None:
            raise LookupError(
                f"{self.table.name} has to be copied before it can follow"
            )
        pending = range(
            self.position + 1, get_last_commit(self._source, self._feed) + 1
        )[:max_commits]
        if pending:
            images = read_images(self._source, self._feed, self.position, pending[-1])
            replica = self._segments()
            transaction = self._target.transaction()
            replica.change(
                transaction,
                images.filter(IS_RETRACTION),
                self._lasting_rows(images, replica),
            )
            transaction.commit(**{self._position: pending[-1]})
        return len(pending)

    def differences(self) -> DataFrame:
        """Reconcile the replica with the fact table, returning rows found ``only_in`` one side."""
        sides = [
            (self._source.read(self._feed.fact), 1),
            (self._target.read(self.table), -1),
        ]
        fact, replica = (df.selectExpr("*", f"{sign} AS _side") for df, sign in sides)
        count_diffs = aggregate(
            fact.union(replica), list(self.table.columns), _side="sum(_side)"
        )
        only_in_expr = "IF(_side > 0, 'FACT', 'REPLICA') AS only_in"
        return count_diffs.filter("_side != 0").selectExpr(
            "* EXCEPT (_side)", only_in_expr
        )

    def _lasting_rows(self, images: DataFrame, replica: SegmentedTable) -> DataFrame:
        """Return the final row images not retracted by a later commit. Only keys are compared."""
        key = self._feed.match_key
        key_struct = f"struct({', '.join(self._feed.key_columns)})"
        retractions = images.filter(IS_RETRACTION).selectExpr(
            key, f"{key_struct} AS _gone", "commit_no AS _at"
        )
        join_hint = choose_join_hint(
            retractions, replica.buckets or shuffle_partitions(images.sparkSession)
        )
        retracted_keys = (
            replica.aligned(retractions).withColumnRenamed(key, "_key").hint(join_hint)
        )
        is_retracted = f"{key} = _key AND commit_no < _at AND array_contains(array(_gone), {key_struct})"
        return images.filter("is_final").join(
            retracted_keys, F.expr(is_retracted), "anti"
        )

    def _segments(self) -> SegmentedTable:
        return SegmentedTable(self._target, self._feed, self._home, self.table)
