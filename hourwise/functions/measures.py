"""The six hourly measures of the mart, as one list of aggregate expressions.

Keeping them in a single ``agg`` lets Spark compute all of them in one pass
with a partial (map-side) and a final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourwise.settings import BATTERY_LOW_THRESHOLD, ERROR, MOVEMENT


def average_or_zero(column: str) -> Column:
    """Mean of the non-null values; 0.0 when the group has none."""
    return F.coalesce(F.avg(F.col(column)), F.lit(0.0))


def mart_measures(battery_threshold: int = BATTERY_LOW_THRESHOLD) -> list[Column]:
    """Aggregates giving the mart's measure columns, in mart order.

    Types are matched exactly ('movement' and 'error', case-sensitive and
    untrimmed); other spellings only count in the total.  A null battery
    reading is never low.
    """
    return [
        F.count(F.lit(1)).alias("telemetry_events_count"),
        F.count_if(F.col("event_type") == F.lit(MOVEMENT)).alias("movements_count"),
        average_or_zero("signal_level").alias("avg_signal_level"),
        average_or_zero("noise_level").alias("avg_noise_level"),
        F.count_if(F.col("event_type") == F.lit(ERROR)).alias("errors_count"),
        F.count_if(F.col("battery_level") < F.lit(battery_threshold)).alias(
            "battery_low_events"
        ),
    ]


MEASURE_COLUMNS = [
    "telemetry_events_count",
    "movements_count",
    "avg_signal_level",
    "avg_noise_level",
    "errors_count",
    "battery_low_events",
]
