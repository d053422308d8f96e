"""Track task completion so that an interrupted run can be resumed."""

import logging
import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from stakescope.sources.markers import MarkerFile

log = logging.getLogger(__name__)


class TaskProgress:
    """Records which run last completed each task, along with the task's result.

    Runs overwrite the same tables, so a task's completion marker is cleared before it starts.
    This stops a run from mistaking another run's partial write for its own completed output.
    """

    def __init__(
        self, spark: SparkSession, marker_dir: str, run: str, retry_seconds: float = 0
    ):
        self.spark = spark
        self.folder = marker_dir
        self.run = run
        self.retry_seconds = retry_seconds

    def is_finished(self, task: str) -> bool:
        return self._record(task) is not None

    def result(self, task: str) -> Any:
        """Return a task's result for this run; raise ``RuntimeError`` if it has not completed."""
        record = self._record(task)
        if record is None:
            raise RuntimeError(f"Task {task} of run {self.run} has not finished")
        return record["result"]

    def forget(self, task: str) -> None:
        self._marker(task).unset()

    def finish(
        self, task: str, task_fn: Callable[[], Any], settings: str | None = None
    ) -> None:
        """Execute a task unless this run has already completed it with the same ``settings``.

        A failed task is retried once; a second failure propagates.
        """
        record = self._record(task)
        if record and record.get("settings") == settings:
            log.info("Task %s has already finished", task)
            return
        self.forget(task)
        try:
            result = task_fn()
        except Exception:
            log.exception("Task %s failed and will be tried once more", task)
            time.sleep(self.retry_seconds)
            result = task_fn()
        self._marker(task).write(finished_by=self.run, settings=settings, result=result)

    def _record(self, task: str) -> dict | None:
        record = self._marker(task).read()
        return record if record and record["finished_by"] == self.run else None

    def _marker(self, task: str) -> MarkerFile:
        return MarkerFile(self.spark, f"{self.folder}/{task}")
