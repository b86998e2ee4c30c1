"""Audit log of job runs in a warehouse."""

from __future__ import annotations

import itertools
import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillhouse.sources import files
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOG_DIR = "job_log"
LOG_SCHEMA = (
    "job string, run_id string, entry_no int, logged_at timestamp, "
    "step string, outcome string, seconds double, detail string"
)


class JobLog:
    """Log for one job run. Each entry is written immediately as a JSON file to survive a crash."""

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._warehouse = warehouse
        self._job = job
        self._run_id = uuid.uuid4().hex
        self._numbers = itertools.count(1)

    def record(
        self,
        step: str,
        outcome: str,
        seconds: float | None = None,
        detail: str | None = None,
    ) -> None:
        entry = {
            "job": self._job,
            "run_id": self._run_id,
            "entry_no": next(self._numbers),
            "logged_at": datetime.now(UTC).isoformat(),
            "step": step,
            "outcome": outcome,
            "seconds": seconds,
            "detail": detail,
        }
        logger.info("%s: %s %s", self._job, step, outcome)
        path = f"{self._warehouse.folder}/{LOG_DIR}/{self._run_id}-{entry['entry_no']}.json"
        files.write_text(self._warehouse.spark, path, json.dumps(entry))


def read_job_log(warehouse: Warehouse) -> DataFrame:
    """Return the log entries of all job runs in a warehouse."""
    return warehouse.spark.read.schema(LOG_SCHEMA).json(f"{warehouse.folder}/{LOG_DIR}")
