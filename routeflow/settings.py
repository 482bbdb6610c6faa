"""Routing configuration for a deployment."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.functions.times import MINUTE
from routeflow.operators.persons import PersonMapping
from routeflow.operators.routing import EVEN, ODD

FILTER, SPLIT = "filter", "split"

# Valid Kafka topic names.
_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]{1,249}")


@dataclass(frozen=True)
class RouteSettings:
    """Routing settings, validated on construction so invalid values fail before any data is read.

    job               filter (two independent filters) or split (one split); output directory name
    zone              time zone used to calculate a person's age
    window            duration of a file window
    even_topic        output topic for records with an even age
    odd_topic         output topic for all other records
    files_per_window  maximum files per branch and window in each batch; None splits by size
    mapping           transformation applied to each record before writing
    """

    job: str = SPLIT
    zone: str = "UTC"
    window: timedelta = MINUTE
    even_topic: str = EVEN
    odd_topic: str = ODD
    files_per_window: int | None = None
    mapping: PersonMapping | None = None

    def __post_init__(self) -> None:
        if self.job not in (FILTER, SPLIT):
            raise ValueError(f"the job must be {FILTER} or {SPLIT}, not {self.job!r}")
        try:
            ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError, OSError):
            raise ValueError(f"unknown time zone {self.zone!r}") from None
        if self.window <= timedelta(0):
            raise ValueError(f"window length must be positive, not {self.window}")
        if self.files_per_window is not None and self.files_per_window < 1:
            raise ValueError(
                f"files per window must be positive, not {self.files_per_window}"
            )
        for topic in (self.even_topic, self.odd_topic):
            if not _TOPIC_NAME_PATTERN.fullmatch(topic):
                raise ValueError(f"{topic!r} is not a valid topic name")

    def topic(self, branch_col: str = "branch") -> Column:
        """Return an expression that maps the branch in ``branch_col`` to its output topic."""
        return F.when(F.col(branch_col) == EVEN, self.even_topic).otherwise(
            self.odd_topic
        )


DEFAULT_SETTINGS = RouteSettings()
