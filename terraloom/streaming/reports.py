"""Per-batch streaming metrics, collected from Spark's query progress events."""

import threading
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import listener

from terraloom.sources.outputs import Outputs, log

_OBSERVATION_NAME = "readings"
_TIMEOUT_SECONDS = 60


class BatchProgressReporter(listener.StreamingQueryListener):
    """Reports each completed batch of one query run as `<name>_progress`, and unregisters itself on termination.

    Row counts come from observed metrics, so reporting needs no extra scan.
    """

    def __init__(self, outputs: Outputs, name: str):
        self.query_name = f"{name}_{uuid.uuid4().hex}"
        self._outputs = outputs
        self._name = name
        self._run_id = None
        self._ended = threading.Event()

    @staticmethod
    def tallied(readings: DataFrame, is_accepted: Column) -> DataFrame:
        n_accepted = count_if(is_accepted)
        latest_file_date = F.max("file_date").cast("string").alias("newest_file")
        return readings.observe(
            _OBSERVATION_NAME,
            n_accepted.alias("accepted"),
            (count("*") - n_accepted).alias("refused"),
            latest_file_date,
        )

    def wait(self) -> None:
        """Wait, up to a timeout, until a terminated query is fully reported. Listener events arrive asynchronously."""
        if not self._ended.wait(_TIMEOUT_SECONDS):
            log.warning(
                "The last batches of %s may be missing from the reports.", self._name
            )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self.query_name or "addBatch" not in progress.durationMs:
            return
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        state_operators = progress.stateOperators
        n_late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        )
        self._outputs.report(
            f"{self._name}_progress",
            batch=progress.batchId,
            **(
                metrics.asDict()
                if metrics
                else {"accepted": 0, "refused": 0, "newest_file": None}
            ),
            too_late=n_late_rows,
            state_keys=sum(operator.numRowsTotal for operator in state_operators),
            seconds=progress.batchDuration / 1000,
        )
        if n_late_rows:
            log.warning(
                "Batch %d of %s had files so old that their state was gone.",
                progress.batchId,
                self._name,
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._outputs.spark.streams.removeListener(self)
            self._ended.set()
