"""Alert on producers whose reject rate spikes above their historical baseline."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.functions.times import MINUTE, timestamp_literal
from routeflow.operators.persons import parse_persons
from routeflow.operators.routing import with_fixed_window
from routeflow.sources.tables import read_messages
from routeflow.storage import escape_glob, scratch_folder

REFERENCE_MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)

# Weight of the overall reject rate in each producer's estimate, as a pseudo-count of messages.
_PRIOR_WEIGHT = 4
# To rule out noise, alert only when the excess is above this many binomial standard deviations.
_MIN_Z_SCORE = 3
# Also require this absolute excess, since even tiny drift is significant in a very large window.
_MIN_EXCESS_RATE = 0.05


class RejectRateModel:
    """Baseline reject rate per producer, loaded from the ``folder`` written by ``learn``.

    Each producer's rate is shrunk toward the overall rate, so a producer with little history gets
    a smoothed estimate and an unseen producer gets the overall rate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "producer string, is_overall boolean, n_rows bigint, n_rejected bigint"
        history = spark.read.schema(schema).parquet(escape_glob(folder))
        overall = history.where("is_overall").first()
        self._overall_share = overall.n_rejected / overall.n_rows if overall else 0.0
        smoothed_rejects = F.col("n_rejected") + _PRIOR_WEIGHT * self._overall_share
        self._shares = history.where("NOT is_overall").select(
            F.col("producer").alias("known_producer"),
            (smoothed_rejects / (F.col("n_rows") + _PRIOR_WEIGHT)).alias("own_share"),
        )

    @classmethod
    def learn(cls, messages: DataFrame, folder: str) -> RejectRateModel:
        """Fit the model on messages from a baseline period and save it to a new folder."""
        is_overall = F.grouping("producer").cast("boolean").alias("is_overall")
        parse_persons(messages).rollup("producer").agg(
            is_overall, *_reject_count_columns()
        ).write.parquet(folder)
        return cls(messages.sparkSession, folder)

    def score(
        self, messages: DataFrame, window_length: timedelta = 5 * MINUTE
    ) -> DataFrame:
        """Return the counts, expected reject rate and alert flag for each producer and window."""
        windows = with_fixed_window(parse_persons(messages), length=window_length)
        windows = windows.groupBy("producer", "window_start").agg(
            *_reject_count_columns()
        )
        expected_rate = F.coalesce("own_share", F.lit(self._overall_share))
        excess_rate = F.col("n_rejected") / F.col("n_rows") - expected_rate
        std_error = F.sqrt(expected_rate * (1 - expected_rate) / F.col("n_rows"))
        is_alert = excess_rate > F.greatest(
            _MIN_Z_SCORE * std_error, F.lit(_MIN_EXCESS_RATE)
        )
        return windows.join(
            self._shares, F.expr("producer <=> known_producer"), "left"
        ).select(
            *windows.columns,
            expected_rate.alias("expected_share"),
            is_alert.alias("is_alert"),
        )


def learn_reject_alerts(
    spark: SparkSession, data_dir: str, learn_until: datetime = REFERENCE_MIDNIGHT
) -> DataFrame:
    """Fit the model on captured messages before ``learn_until`` and score the rest by window."""
    messages = read_messages(spark, data_dir)
    is_training = F.col("arrived_at") < timestamp_literal(learn_until)
    model = RejectRateModel.learn(
        messages.where(is_training), scratch_folder(spark, "reject-model")
    )
    return model.score(messages.where(~is_training))


def _reject_count_columns() -> tuple[Column, Column]:
    return F.count("*").alias("n_rows"), F.count("reason").alias("n_rejected")
