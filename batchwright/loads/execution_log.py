"""Execution log writer. Each step logs a START event followed by END, ERROR or FAILED."""

import json
import time
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from batchwright.loads.batches import Batch
from batchwright.plans.run import Run
from batchwright.plans.tables import EXECUTION_LOG
from batchwright.sources.folders import SequentialJsonLog
from batchwright.sources.warehouse import (
    LOG_FOLDER,
    EMPTY_EVENTS_FILE,
    Transaction,
    Warehouse,
)

MESSAGE_WIDTH = 255

Event = dict[str, str | int | None]

# Each feed allocates event ids from its own range. All ids are exactly representable as doubles.
_ID_RANGES = 1 << 23
_IDS_PER_RANGE = 1 << 30


def task_name(target: str) -> str:
    """Return the task name used to log a target's load."""
    return f"LOAD_{target}"


@dataclass(frozen=True)
class Counts:
    """The row counts of an END event."""

    records_affected: int = 0
    records_inserted: int = 0
    records_updated: int = 0

    @classmethod
    def merged(cls, inserted: int, updated: int = 0) -> "Counts":
        return cls(inserted + updated, inserted, updated)


class ExecutionLog:
    """Appends a run's events to the feed's log folder as JSON lines.

    Appending needs no Spark job or commit, so events are written whenever a load starts or ends,
    survive an aborted transaction, and never block other feeds.

    A load's final events can only be written after it commits. To survive a crash in between, they
    are also stored in the commit as a *transactional outbox*, along with the sequence number of
    their log file. The next run writes that file if it is missing, giving exactly-once delivery.
    """

    def __init__(self, warehouse: Warehouse, feed_name: str, run: Run):
        self._warehouse = warehouse
        self._feed_name = feed_name
        self._run = run
        self._began = time.monotonic()
        self._files = SequentialJsonLog(warehouse.root, f"{LOG_FOLDER}/{feed_name}")
        self._last_file = 0
        self._outbox = f"log outbox of {feed_name}"
        self._waiting: list[Event] = []
        self._written: list[range] = []
        self._failed_steps: dict[str, str] = {}

    @contextmanager
    def step(
        self, name: str, batches: Sequence[Batch]
    ) -> Iterator[dict[Batch, Counts]]:
        """Log a block as a step of each batch's task. Yields a dict for optional END counts."""
        tasks = {
            batch: (batch.target_tbl_name, batch.src_file_date) for batch in batches
        }
        for task in tasks.values():
            self._add(*task, "START", name, f"began {name}", Counts())
        counts: dict[Batch, Counts] = {}
        try:
            yield counts
        except Exception as error:
            for task in tasks.values():
                self._add_failure(*task, name, error)
            raise
        for batch, task in tasks.items():
            self._add(
                *task, "END", name, f"finished {name}", counts.get(batch, Counts())
            )

    @contextmanager
    def load(self, batches: Sequence[Batch]) -> Iterator[dict[Batch, Counts]]:
        """Log the LOAD step. START is flushed immediately so that killed runs appear in the log."""
        try:
            with self.step("LOAD", batches) as counts:
                self.flush()
                yield counts
        except Exception:
            self.flush()
            raise
        self.flush()

    def commit(self, transaction: Transaction, totals: Mapping[Batch, Counts]) -> None:
        """Commit as the load's final step, CONTROL, recording ``totals`` in the outbox."""
        with self.step("CONTROL", list(totals)):
            end_events = [
                self._event(
                    b.target_tbl_name,
                    b.src_file_date,
                    "END",
                    step,
                    f"finished {step}",
                    n,
                )
                for step, counts in (
                    ("CONTROL", dict.fromkeys(totals, Counts())),
                    ("LOAD", totals),
                )
                for b, n in counts.items()
            ]
            outbox = {
                "file": self._last_file + 1,
                "events": [*self._waiting, *end_events],
            }
            transaction.commit(**{self._outbox: outbox})

    def deliver_outbox(self) -> None:
        """Write the outbox of the feed's last commit if its run crashed before flushing it."""
        outbox = self._warehouse.marks.get(self._outbox)
        if (
            outbox
            and not self._waiting
            and self._files.count(self._last_file) < outbox["file"]
        ):
            self._append(outbox["events"])

    @contextmanager
    def discovery(self, targets: Sequence[str]) -> Iterator[None]:
        """Wrap batch discovery. Only failures are logged, as FAILED events with no batch date."""
        self.deliver_outbox()
        try:
            yield
        except Exception as error:
            for target in targets:
                self._add_failure(target, None, "LOAD", error)
            self.flush()
            raise

    def flush(self) -> None:
        """Write the buffered events."""
        if not self._waiting:
            return
        ids, self._waiting = self._append(self._waiting), []
        if self._written and self._written[-1].stop == ids.start:
            ids = range(self._written.pop().start, ids.stop)
        self._written.append(ids)

    def read_back(self) -> DataFrame:
        """Read this run's events from storage."""
        run_filter = " OR ".join(
            f"log_id BETWEEN {ids[0]} AND {ids[-1]}" for ids in self._written
        )
        return self._warehouse.read(EXECUTION_LOG).filter(run_filter or "false")

    def _append(self, events: Sequence[Event]) -> range:
        """Write events to a new file, continuing the feed's id sequence, and return their ids."""
        file_count = self._files.count(self._last_file)
        last_id = self._last_id(file_count)
        ids = range(last_id + 1, last_id + 1 + len(events))
        lines = (
            json.dumps({"log_id": i, **event})
            for i, event in zip(ids, events, strict=True)
        )
        self._files.add(file_count + 1, "\n".join(lines))
        self._last_file = file_count + 1
        return ids

    def _last_id(self, file_count: int) -> int:
        """Return the feed's last log id. The adopted log is scanned only before its first event."""
        if file_count:
            return json.loads(self._files.read(file_count).rpartition("\n")[2])[
                "log_id"
            ]
        id_range = _log_id_range(self._feed_name)
        for other_feed in set(self._warehouse.root.names(LOG_FOLDER)) - {
            self._feed_name,
            EMPTY_EVENTS_FILE,
        }:
            if _log_id_range(other_feed) == id_range:
                raise ValueError(
                    f"{self._feed_name} would share log ids with {other_feed}; rename it"
                )
        existing_df = self._warehouse.read(EXECUTION_LOG).filter(
            f"log_id BETWEEN {id_range[0]} AND {id_range[-1]}"
        )
        return existing_df.selectExpr(f"coalesce(max(log_id), {id_range[0]})").first()[
            0
        ]

    def _add_failure(
        self, target: str, batch_date: date | None, step: str, error: Exception
    ) -> None:
        """Buffer a step's ERROR event, or a load's FAILED event naming the step that failed."""
        if step != "LOAD":
            self._failed_steps[target] = step
        failed_step = self._failed_steps.pop(target, step) if step == "LOAD" else step
        message = f"FAILED: {task_name(target)}: {failed_step}: {type(error).__name__}: {error}"
        self._add(
            target,
            batch_date,
            "FAILED" if step == "LOAD" else "ERROR",
            step,
            message,
            Counts(),
        )

    def _add(
        self,
        target: str,
        batch_date: date | None,
        event: str,
        step: str,
        message: str,
        counts: Counts,
    ) -> None:
        self._waiting.append(
            self._event(target, batch_date, event, step, message, counts)
        )

    def _event(
        self,
        target: str,
        batch_date: date | None,
        event: str,
        step: str,
        message: str,
        counts: Counts,
    ) -> Event:
        event_time = self._run.time + timedelta(seconds=time.monotonic() - self._began)
        return {
            "task_name": task_name(target),
            "src_file_date": batch_date and batch_date.isoformat(),
            "event_name": event,
            "event_step": step,
            "message": message[:MESSAGE_WIDTH],
            "event_time": event_time.isoformat(),
            **asdict(counts),
        }


def _log_id_range(feed_name: str) -> range:
    first_id = zlib.crc32(feed_name.encode()) % _ID_RANGES * _IDS_PER_RANGE
    return range(first_id, first_id + _IDS_PER_RANGE)
