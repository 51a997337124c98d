"""Retry idempotent jobs on failure."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(
    job: Callable[[], Result], retries: int = 1, delay_seconds: float = 0.0
) -> Result:
    """Run ``job``, retrying up to ``retries`` times. Retried failures are logged; the final failure is raised."""
    for attempt in range(1, retries + 1):
        try:
            return job()
        except Exception as error:
            log.warning(
                "attempt %d of %d failed, trying again: %r", attempt, retries + 1, error
            )
            time.sleep(delay_seconds)
    return job()
