"""Log streaming query lifecycle and progress events to a table."""

import math
import threading
from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    SourceProgress,
)

from tidemill.session import session_settings
from tidemill.sinks.tables import AppendTable
from tidemill.sources.tables import create_small_dataframe
from tidemill.streaming.control import COUNT_STATE_ROWS

EVENT_SCHEMA = """
    query_name string, run_id string, event string, trigger_no bigint, input_rows bigint,
    duration_ms bigint, watermark string, state_rows bigint, late_rows_dropped bigint,
    sources array<struct<
        description: string, start_offset: string, end_offset: string,
        input_rows: bigint, input_rate: double, processed_rate: double
    >>,
    sink struct<description: string, output_rows: bigint>, observed map<string, string>, failure string
"""
END_EVENT_WAIT_SECONDS = 60


def _source_status(source: SourceProgress) -> dict:
    """Extract a source's progress metrics. Undefined rates (first or zero-duration trigger) are recorded as 0."""
    rates = {
        "input_rate": source.inputRowsPerSecond,
        "processed_rate": source.processedRowsPerSecond,
    }
    offsets = {"start_offset": source.startOffset, "end_offset": source.endOffset}
    return {
        "description": source.description,
        "input_rows": source.numInputRows,
        **{
            name: None if offset in ("None", "null") else offset
            for name, offset in offsets.items()
        },
        **{
            name: rate if rate and math.isfinite(rate) else 0.0
            for name, rate in rates.items()
        },
    }


class ProgressLog(StreamingQueryListener):
    """Writes the ``started``, ``progress`` and ``ended`` events of the named queries (all by default) to a table.

    Use it as a context manager spanning the queries' lifetimes. The buffer is flushed every ``flush_every``
    events to bound memory use for long-running queries. The ``sources`` column holds each source's offsets
    and throughput, and ``observed`` holds the metrics from ``DataFrame.observe``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Collection[str] = (),
        flush_every: int = 100,
    ):
        self._session = spark
        self._names = set(names)
        self._flush_every = flush_every
        self._settings = ExitStack()
        self._table = AppendTable(spark, path, EVENT_SCHEMA)
        self._running: dict[str, str] = {}
        self._unwritten: list[dict] = []
        self._changed = threading.Condition()

    def __enter__(self) -> "ProgressLog":
        self._settings.enter_context(session_settings(self._session, COUNT_STATE_ROWS))
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *failure) -> None:
        self._settings.close()
        # Events arrive in order but on another thread, so a query's log is complete after its termination event.
        with self._changed:
            all_terminated = self._changed.wait_for(
                lambda: not self._running, END_EVENT_WAIT_SECONDS
            )
        self._session.streams.removeListener(self)
        with self._changed:
            self._flush()
        if not all_terminated and not any(failure):
            raise TimeoutError(
                f"no end was reported for {sorted(self._running.values())}"
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if not self._names or event.name in self._names:
            with self._changed:
                self._running[str(event.runId)] = event.name or str(event.id)
                self._record(str(event.runId), "started")

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        output_rows = event.progress.sink.numOutputRows
        observed_metrics = [row.asDict() for row in progress.observedMetrics.values()]
        self._record(
            str(progress.runId),
            "progress",
            trigger_no=progress.batchId,
            input_rows=progress.numInputRows,
            duration_ms=progress.durationMs.get("triggerExecution"),
            watermark=progress.eventTime.get("watermark"),
            state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
            late_rows_dropped=sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
            sources=[_source_status(source) for source in progress.sources],
            sink={
                "description": progress.sink.description,
                "output_rows": output_rows if output_rows >= 0 else None,
            },
            observed={
                name: str(value)
                for row in observed_metrics
                for name, value in row.items()
                if value is not None
            },
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._record(str(event.runId), "ended", failure=event.exception)
            self._running.pop(str(event.runId), None)
            self._changed.notify_all()

    def _record(self, run_id: str, event: str, **details) -> None:
        with self._changed:
            if run_id in self._running:
                self._unwritten.append(
                    dict(
                        query_name=self._running[run_id],
                        run_id=run_id,
                        event=event,
                        **details,
                    )
                )
            if len(self._unwritten) >= self._flush_every:
                self._flush()

    def _flush(self) -> None:
        if self._unwritten:
            self._table.append(
                create_small_dataframe(self._session, self._unwritten, EVENT_SCHEMA),
                self._table.next_batch(),
            )
            self._unwritten = []
