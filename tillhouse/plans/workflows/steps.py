"""Run job steps and log their outcomes."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

from tillhouse.session import run_concurrently
from tillhouse.sources.joblog import JobLog
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_STEP_NAME = "run"

Step = Callable[[], object]


class StepFailed(RuntimeError):
    """Raised when a failed step aborts the job."""


class LoggedRun:
    """Context manager that records a run's start, end and step outcomes in the warehouse job log.

    A failed step logs a warning if ``keep_going`` is set, and otherwise raises ``StepFailed``.
    """

    def __init__(self, warehouse: Warehouse, job: str, *, keep_going: bool) -> None:
        self._spark = warehouse.spark
        self._log = JobLog(warehouse, job)
        self._keep_going = keep_going
        self._outcome = "succeeded"

    def __enter__(self) -> LoggedRun:
        self._log.record(RUN_STEP_NAME, "started")
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._log.record(RUN_STEP_NAME, "failed" if exc_type else self._outcome)

    def step(self, name: str, action: Step) -> None:
        start_time = time.perf_counter()
        try:
            action()
        except Exception as error:
            self._log.record(
                name, "failed", time.perf_counter() - start_time, str(error)
            )
            if not self._keep_going:
                raise StepFailed(f"Step {name} failed") from error
            logger.warning("Step %s failed and the run goes on: %s", name, error)
            self._outcome = "ended_with_warnings"
        else:
            self._log.record(name, "succeeded", time.perf_counter() - start_time)

    def side_by_side(self, steps: Mapping[str, Step]) -> None:
        """Run independent steps concurrently."""
        run_concurrently(self._spark, lambda name: self.step(name, steps[name]), steps)
