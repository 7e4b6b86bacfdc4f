"""Operations on daily time series: DataFrames with one row per ``event_date``, or per day and segment."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, struct, when

from daybrief.functions.measures import relative_change
from daybrief.periods import Period

# Map each change column's suffix to the lag of its baseline, in days.
DAY_OVER_DAY = {"dod": 1}
WEEK_OVER_WEEK = {"wow": 7}
CHANGE_LAGS = DAY_OVER_DAY | WEEK_OVER_WEEK


def build_date_spine(
    spark: SparkSession, period: Period, step_days: int = 1
) -> DataFrame:
    """Generate one ``event_date`` every ``step_days`` days over the period, for filling gaps in a series."""
    offsets = spark.range(0, len(period), step_days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias("event_date")
    )


def join_daily(*series: DataFrame, how: str = "inner") -> DataFrame:
    """Join daily series on ``event_date``. 'inner' drops a day missing from any series; 'full' keeps it."""
    return reduce(lambda left, right: left.join(right, "event_date", how), series)


def filter_to_day(series: DataFrame, day: date) -> DataFrame:
    """Filter the series to ``day``. The result is empty if that day is missing."""
    return series.filter(col("event_date") == day)


def with_baselines(
    series: DataFrame,
    metrics: Sequence[str],
    lags: Mapping[str, int],
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<metric>_<suffix>`` for each lag: the metric's value that many calendar days earlier.

    Each row is exploded to the dates it is a baseline for, so a gap yields null rather than an adjacent
    row's value. A day that has a baseline but no input row is included, with ``observed`` set to false.
    """
    is_current = col("lag") == 0
    is_baseline = {suffix: col("lag") == days for suffix, days in lags.items()}
    current_row = struct(
        *(name for name in series.columns if name not in ("event_date", *segment_cols))
    )
    baselines = {
        f"{metric}_{suffix}": F.max(when(is_baseline[suffix], col(metric)))
        for metric in metrics
        for suffix in lags
    }
    return (
        series.withColumn("lag", explode(lit([0, *lags.values()])))
        .groupBy(date_add("event_date", "lag").alias("event_date"), *segment_cols)
        .agg(
            F.max(when(is_current, current_row)).alias("own"),
            *(expr.alias(name) for name, expr in baselines.items()),
        )
        .select(
            "event_date",
            *segment_cols,
            col("own").isNotNull().alias("observed"),
            "own.*",
            *baselines,
        )
    )


def with_changes(
    series: DataFrame, metrics: Sequence[str], lags: Mapping[str, int] = CHANGE_LAGS
) -> DataFrame:
    """Add ``<metric>_<suffix>`` for each lag: the relative change from that many calendar days earlier."""
    changes = {
        f"{metric}_{suffix}": relative_change(col(metric), col(f"{metric}_{suffix}"))
        for metric in metrics
        for suffix in lags
    }
    return (
        with_baselines(series, metrics, lags)
        .filter("observed")
        .drop("observed")
        .withColumns(changes)
    )


def chart_series(series: DataFrame, panels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Unpivot a wide series into chart points ``(panel, metric, event_date, value)``, preserving nulls."""
    metrics = [metric for panel_metrics in panels.values() for metric in panel_metrics]
    panel = coalesce(
        *(
            when(col("metric").isin(*panel_metrics), name)
            for name, panel_metrics in panels.items()
        )
    )
    points = series.unpivot("event_date", metrics, "metric", "value")
    return points.select(
        panel.alias("panel"), "metric", "event_date", col("value").cast("double")
    )
