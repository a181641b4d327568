"""Run job steps with checkpoints so that interrupted runs can be resumed."""

import logging
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from smeltery.operators.quality import QualityGateError
from smeltery.schemas import SchemaError
from smeltery.session import generate_unique_name
from smeltery.tables.lake import Lake

log = logging.getLogger(__name__)


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{generate_unique_name()}"


@dataclass(frozen=True)
class Run:
    """A single job run. Pass the ID of an earlier run to resume it.

    ``stop_after`` ends the run after the named step completes. ``retry_delay`` is the number of
    seconds to wait before retrying a failed step.
    """

    id: str = field(default_factory=new_run_id)
    stop_after: str | None = None
    retry_delay: float = 0

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.id):
            raise ValueError(
                f"a run id has only letters, digits, _ and -, unlike {self.id!r}"
            )

    def execute(
        self, lake: Lake, job: str, steps: Mapping[str, Callable[[], object]]
    ) -> None:
        """Execute this run's pending steps in order, retrying each at most once.

        Steps share data only through tables and must be idempotent, replacing their output on a
        rerun. A marker file under the lake's ``_runs`` directory records each completed step.
        """
        if self.stop_after is not None and self.stop_after not in steps:
            raise ValueError(
                f"{job} has no step {self.stop_after}, only {', '.join(steps)}"
            )
        for name, step in steps.items():
            marker_path = lake.location("_runs", job, self.id, name)
            if not lake.files.exists(marker_path):
                _with_one_retry(f"{job}.{name}", step, self.retry_delay)
                lake.files.write_text(marker_path, datetime.now(UTC).isoformat())
                log.info("run %s finished %s.%s", self.id, job, name)
            if name == self.stop_after:
                break


@contextmanager
def gate_may_fail() -> Iterator[Counter[str]]:
    """Log and suppress ``QualityGateError``, recording its violations in the yielded counter."""
    violations = Counter()
    try:
        yield violations
    except QualityGateError as error:
        log.error("%s", error)
        violations.update(error.violations)


def _with_one_retry(name: str, step: Callable[[], object], delay: float) -> None:
    """Run a step with one retry. Quality and schema errors are deterministic, so they fail fast."""
    try:
        step()
    except (QualityGateError, SchemaError):
        raise
    except Exception as error:
        log.warning("%s failed and is tried once more: %s", name, error)
        time.sleep(delay)
        step()
