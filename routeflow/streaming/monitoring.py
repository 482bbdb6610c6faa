"""Live counts of a routing job's routed and rejected messages."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.operators.routing import EVEN, ODD, parity
from routeflow.sinks.publishing import OutputFolder

REJECT_REASONS = ("malformed", "unknown_field", "nested_value", "bad_age", "bad_dob")
OUTCOMES = (EVEN, ODD, *REJECT_REASONS)

logger = logging.getLogger(__name__)


class OutcomeCounters:
    """Tracks cumulative message counts by branch and reject reason in ``totals``.

    Any thread can read ``totals`` while the job runs. They are persisted to ``counters_dir`` after
    each batch, so other processes can read them, they survive restarts, and no batch counts twice.
    """

    def __init__(self, spark: SparkSession, counters_dir: str):
        self._folder = OutputFolder(spark, counters_dir)
        self._load()

    def record(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals and log its counts, as a warning if it has any rejects."""
        if batch_id <= self._load():
            return
        counts_df = decoded_df.groupBy(
            F.coalesce("reason", parity(F.col("age")))
        ).count()
        counts = dict.fromkeys(OUTCOMES, 0) | dict(counts_df.collect())
        totals = {
            outcome: self.totals[outcome] + counts[outcome] for outcome in OUTCOMES
        }
        self._folder.save_note(f"totals/{batch_id}", json.dumps(totals))
        self.totals = totals

        reject_counts = {
            reason: counts[reason] for reason in REJECT_REASONS if counts[reason]
        }
        logger.log(
            logging.WARNING if reject_counts else logging.INFO,
            "batch %d: read %d, routed %d even and %d odd, dropped %s",
            *(
                batch_id,
                sum(counts.values()),
                counts[EVEN],
                counts[ODD],
                reject_counts or "none",
            ),
        )

    def _load(self) -> int:
        """Load the persisted totals and return the ID of the last batch they include."""
        last_batch_id, totals_json = self._folder.last_note("totals")
        self.totals = (
            json.loads(totals_json) if totals_json else dict.fromkeys(OUTCOMES, 0)
        )
        return last_batch_id
