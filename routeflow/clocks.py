"""The clock that all jobs in a deployment use to timestamp Kafka messages.

Ages and windows are derived from arrival time, so jobs are consistent and replays are reproducible
only if each message always gets the same timestamp. With the ``record`` clock, every job uses the
broker timestamp. With the ``wall`` clock, only the router knows a message's processing time, so it
writes an arrivals table that other jobs and replays read instead of the broker.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from routeflow.storage import FileSystem

WALL, RECORD = "wall", "record"


class DeploymentClock:
    """Clock mode, saved in ``base_dir`` by the first job to read Kafka and reused by later jobs."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._file = f"{base_dir}/clock.json"
        self._fs = FileSystem(spark, base_dir)

    def choose(
        self, requested_clock: str | None = None, routing_job: str | None = None
    ) -> str:
        """Return the active clock, saving it on first use. Only routers default to ``wall``."""
        preferred_clock = requested_clock or (WALL if routing_job else RECORD)
        self._fs.create_text(
            self._file, json.dumps({"clock": preferred_clock, "job": routing_job})
        )
        active_clock = self._saved()["clock"]
        if requested_clock not in (None, active_clock):
            raise ValueError(f"{self._folder} already goes by the {active_clock} clock")
        return active_clock

    def arrivals(self, routing_job: str | None = None) -> str | None:
        """Return a router's arrivals table path, or None if the wall clock is not in use.

        ``routing_job`` defaults to the deployment's first router.
        """
        config = self._saved()
        if config.get("clock") != WALL:
            return None
        return f"{self._folder}/arrivals/{routing_job or config['job']}"

    def _saved(self) -> dict:
        return json.loads(self._fs.read_text(self._file) or "{}")
