"""Run metadata and manifests shared by all jobs."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from quotelake.sources.control import Journal, Record, utc_now

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single job execution, timed from the creation of this object."""

    started_at: datetime = field(default_factory=utc_now)

    @property
    def id(self) -> str:
        """Run identifier, sortable by start time."""
        return self.started_at.strftime("%Y%m%dT%H%M%S%f")

    def record(self, manifests: Journal, **details: object) -> None:
        """Write the run manifest: run id, start and end times, and job-specific ``details``."""
        finished_at = utc_now()
        manifests.append(
            {
                "run_id": self.id,
                "started_at": self.started_at,
                "finished_at": finished_at,
                **details,
            }
        )
        log.info(
            "run %s took %s; its manifest is in %s",
            self.id,
            finished_at - self.started_at,
            manifests.folder,
        )


def with_titles(
    results: Iterable[Record], id_field: str, titles: Mapping[int, str]
) -> list[Record]:
    """Add a descriptive ``title`` to each result and sort the results by ``id_field``."""
    return sorted(
        ({**result, "title": titles[result[id_field]]} for result in results),
        key=lambda row: row[id_field],
    )
