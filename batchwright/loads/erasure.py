"""Apply data subject erasure requests to staging, the fact table and all derived tables.

A row is deleted if it contains a requested id or shares its key with a row that does. Because of
the second rule, the fact rows to delete cannot be recomputed once staging has been erased. The
receipt is therefore published first and serves as the plan for resuming an interrupted run.
"""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import is_in
from batchwright.functions.text import fold
from batchwright.merging.change_feed import apply_images, write_images
from batchwright.operators.control import batch_sizes, select_batches
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, measure_size, store_sized
from batchwright.operators.source_systems import resolve_home_source
from batchwright.plans.feed import BATCH_DATE, Feed, Field
from batchwright.plans.tables import SOURCE_REGISTRY, Table
from batchwright.sources.landing import stage_rows
from batchwright.sources.scratch import Scratch
from batchwright.sources.segments import SegmentedTable
from batchwright.sources.tables import get_partition_value
from batchwright.sources.warehouse import Transaction, Warehouse


class ErasureMismatch(Exception):
    """The number of rows to delete does not match the receipt. The table is left unchanged."""


def receipts_table(feed: Feed) -> Table:
    """Define the audit table of deletions per ``erasure`` and key. It stores no requested ids."""
    count_columns = dict.fromkeys(
        ("requests", "extract_rows", "batches", "fact_rows"), "bigint"
    )
    columns = {"erasure": "bigint", feed.match_key: "string", **count_columns}
    return Table(f"{feed.fact_name}_erasures", columns, partitioned_by="erasure")


def erase(
    warehouse: Warehouse, feed: Feed, subject: Field, requests_df: DataFrame
) -> DataFrame:
    """Erase the data subjects whose ``subject`` id is in the first column of ``requests_df``.

    Returns the receipt, with one row per affected key (blank keys appear as ''). It counts the
    distinct ``requests`` matched, the deleted ``extract_rows``, the ``batches`` they span, and the
    deleted ``fact_rows``. Rows from other source systems are retained. Repeating completed requests
    deletes nothing and returns no rows. No load or landing may run concurrently, and an interrupted
    erasure must be rerun before any other.

    Matching rows are also deleted from quarantine. Earlier change images are redacted to their
    keys, and replicas receive a DELETE. Older file versions are deleted if this ``warehouse``
    instance wrote them. Any others appear in its ``unused_folders`` and must be deleted by the
    retention job.
    """
    with Scratch(warehouse.spark, "erasure") as scratch:
        ids_df = requests_df.selectExpr(
            f"{fold(subject.rule.read(f'`{requests_df.columns[0]}`'))} AS _who"
        )
        requested_ids = store_sized(ids_df.filter("_who != ''").distinct(), scratch)
        return _Erasure(warehouse, feed, subject, requested_ids, scratch).run()


class _Erasure:
    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        subject: Field,
        requested_ids: Sized,
        scratch: Scratch,
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._subject = subject
        self._home = resolve_home_source(warehouse.read(SOURCE_REGISTRY), feed)
        self._requested = requested_ids
        self._scratch = scratch
        self._receipts = receipts_table(feed)
        self._unfinished = f"unfinished erasure of {feed.fact_name}"

    def run(self) -> DataFrame:
        warehouse = self._warehouse
        erasure_id = self._plan()
        receipt_df = (
            warehouse.read(self._receipts)
            .filter(f"erasure = {erasure_id}")
            .drop("erasure")
        )
        keys_to_erase = measure_size(
            receipt_df.selectExpr(f"{self._feed.match_key} AS _key").filter(
                "_key != ''"
            )
        )
        extract_count, fact_count = receipt_df.selectExpr(
            "sum(extract_rows)", "sum(fact_rows)"
        ).first()
        self._erase_staging(keys_to_erase, extract_count or 0)
        self._erase_fact(keys_to_erase, fact_count or 0)
        warehouse.remove_own_unused_folders()
        receipt_folders = warehouse.folders_of(self._receipts)
        warehouse.transaction().point(self._receipts, receipt_folders).commit(
            **{self._unfinished: None}
        )
        return receipt_df

    def _plan(self) -> int:
        """Publish the receipt, unless an interrupted run already did, and return the erasure id."""
        warehouse = self._warehouse
        feed = self._feed
        requested_df = self._requested.rows
        digest = list(
            requested_df.selectExpr("count(*)", "bit_xor(xxhash64(_who))").first()
        )
        if unfinished := warehouse.marks.get(self._unfinished):
            if unfinished["requests"] != digest:
                raise ValueError(
                    f"erasure {unfinished['number']} must be rerun with its requests"
                )
            return unfinished["number"]

        staged_df = self._identified(warehouse.read(feed.extract))
        fact_df = self._identified(self._home.own_rows(warehouse.read(feed.fact)))
        combined_df = staged_df.select("_key", "_asked", BATCH_DATE).unionByName(
            fact_df.select("_key", "_asked"), allowMissingColumns=True
        )
        matched_keys_df = (
            combined_df.filter("_asked IS NOT NULL AND _key != ''")
            .select("_key")
            .distinct()
        )
        receipt_df = aggregate(
            _flag_for_erasure(
                combined_df, store_sized(matched_keys_df, self._scratch)
            ).filter("_goes"),
            ["_key"],
            requests="count(DISTINCT _asked)",
            extract_rows=f"count({BATCH_DATE})",
            batches=f"count(DISTINCT {BATCH_DATE})",
            fact_rows=f"count(*) - count({BATCH_DATE})",
        )
        previous_ids = (
            get_partition_value(self._receipts, f)
            for f in warehouse.folders_of(self._receipts)
        )
        erasure_id = max(map(int, previous_ids), default=0) + 1
        numbered_df = receipt_df.selectExpr(
            "*", f"_key AS {feed.match_key}", f"{erasure_id}L AS erasure"
        )
        transaction = warehouse.transaction().append(self._receipts, numbered_df)
        transaction.commit(
            **{self._unfinished: {"number": erasure_id, "requests": digest}}
        )
        return erasure_id

    def _erase_staging(self, keys_to_erase: Sized, expected_deletes: int) -> None:
        """Rewrite only the batch dates that have rows to delete. A rerun is a no-op."""
        warehouse = self._warehouse
        table = self._feed.extract
        flagged_df = _flag_for_erasure(
            self._identified(warehouse.read(table)), keys_to_erase
        )
        if dates := list(batch_sizes(flagged_df.filter("_goes"))):
            transaction = warehouse.transaction().drop_dates(table, dates)
            stage_rows(
                transaction,
                self._feed,
                select_batches(flagged_df, dates).filter("NOT _goes"),
            )
            _verify_deletes_and_commit(transaction, table, expected_deletes)

    def _erase_fact(self, keys_to_erase: Sized, expected_deletes: int) -> None:
        warehouse, feed = self._warehouse, self._feed
        transaction = warehouse.transaction()
        quarantine_df = _flag_for_erasure(
            self._identified(warehouse.read(feed.quarantine)), keys_to_erase
        )
        if dates := list(batch_sizes(quarantine_df.filter("_goes"))):
            retained_df = select_batches(quarantine_df, dates).filter("NOT _goes")
            transaction.drop_dates(feed.quarantine, dates).append(
                feed.quarantine, retained_df
            )
        self._blank_images(transaction, keys_to_erase)

        fact_df = self._identified(self._home.own_rows(warehouse.read(feed.fact)))
        deletes_df = self._blanked(
            _flag_for_erasure(fact_df, keys_to_erase).filter("_goes"), "true"
        ).selectExpr(
            "*",
            f"_key AS {feed.match_key}",
            "date(NULL) AS src_file_date",
            "'DELETE' AS image",
            "false AS is_final",
        )
        if image_folders := write_images(warehouse, feed, deletes_df):
            apply_images(
                transaction,
                feed,
                SegmentedTable(warehouse, feed, self._home),
                image_folders,
            )
            _verify_deletes_and_commit(transaction, feed.fact, expected_deletes)
        else:
            transaction.commit()

    def _blank_images(self, transaction: Transaction, keys_to_erase: Sized) -> None:
        """Redact change images rather than delete them, so lagging replicas see no commit gaps."""
        table = self._feed.images
        should_redact = f"_goes AND {self._home.is_own}"
        images_df = _flag_for_erasure(
            self._identified(self._warehouse.read(table)), keys_to_erase
        )
        if commits := [
            n
            for (n,) in images_df.filter(should_redact)
            .select("commit_no")
            .distinct()
            .collect()
        ]:
            folders = transaction.folders_of(table)
            retained = [
                folder
                for folder in folders
                if int(get_partition_value(table, folder)) not in commits
            ]
            redacted_df = self._blanked(
                images_df.filter(is_in("commit_no", commits)), should_redact
            )
            transaction.point(table, retained).append(table, redacted_df).write()

    def _blanked(self, df: DataFrame, condition: str) -> DataFrame:
        pii_columns = self._feed.attribute_types
        return df.selectExpr(
            *(
                f"IF({condition}, NULL, {c}) AS {c}" if c in pii_columns else c
                for c in df.columns
            )
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        """Add the match ``_key`` and ``_asked`` (subject id, if requested) to raw or typed rows."""
        is_raw = BATCH_DATE in df.columns
        key_expr, subject_expr = (
            f.value if is_raw else f.target for f in (self._feed.key, self._subject)
        )
        requested_ids = self._requested.selecting("_who", "_who AS _asked")
        keyed_df = df.selectExpr(
            "*", f"{fold(key_expr)} AS _key", f"{fold(subject_expr)} AS _who"
        )
        return join_dimension(keyed_df, requested_ids, ["_who"])


def _flag_for_erasure(keyed_df: DataFrame, keys_to_erase: Sized) -> DataFrame:
    flagged_keys = keys_to_erase.selecting("_key", "true AS _listed")
    flag_expr = "_listed IS NOT NULL OR _asked IS NOT NULL AS _goes"
    return join_dimension(keyed_df, flagged_keys, ["_key"]).selectExpr("*", flag_expr)


def _verify_deletes_and_commit(
    transaction: Transaction, table: Table, expected_deletes: int
) -> None:
    """Check the net delete count from the stored rows in removed and added folders, then commit."""
    transaction.write()
    warehouse = transaction.warehouse
    old, new = (set(state.folders_of(table)) for state in (warehouse, transaction))
    removed, added = (
        warehouse.scan(table, sorted(folders)).count()
        for folders in (old - new, new - old)
    )
    if removed - added != expected_deletes:
        raise ErasureMismatch(
            f"{table.name} would lose {removed - added} rows instead of {expected_deletes}"
        )
    transaction.commit()
