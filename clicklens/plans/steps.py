"""Named pipeline steps with Spark job groups, timing and error reporting."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clicklens.session import job_group

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a pipeline step fails. Tables written by earlier steps are complete."""

    def __init__(self, step_name: str, cause: Exception):
        super().__init__(f"step {step_name} failed: {cause}")
        self.step_name = step_name


@contextmanager
def step(spark: SparkSession, name: str, description: str) -> Iterator[None]:
    """Run a block in its own job group, log its outcome and duration, and wrap errors in ``StepFailed``."""
    start_time = time.monotonic()
    with job_group(spark, name, description):
        try:
            yield
        except Exception as error:
            log.error("%s failed after %.1f s", name, time.monotonic() - start_time)
            raise StepFailed(name, error) from error
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
