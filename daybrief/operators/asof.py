"""As-of join: match each row to the nearest earlier or later event with the same join key."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, when

from daybrief.functions.clock import slot_number
from daybrief.operators.skew import SkewProfile

# Hot keys are partitioned into time slots of this width.
HOT_KEY_SLOT_WIDTH = timedelta(minutes=10)


def join_asof(
    df: DataFrame,
    events: DataFrame,
    skew: SkewProfile,
    alias: str,
    *,
    later: bool = False,
    strict: bool = False
) -> DataFrame:
    """Add column ``alias`` with the latest ``time`` in ``events`` at or before each row's ``time``, or null if none.

    ``later`` matches the earliest event at or after that time instead, and ``strict`` excludes equal timestamps.
    Both DataFrames must contain the join keys that ``skew`` was measured on, and each should be unique on those
    keys and ``time``. The match is undefined for rows with a null ``time``. If there are hot keys, both inputs
    are read twice, so they should be materialized.

    The inputs are unioned into one timeline per key, which avoids a pairwise join. Hot keys are partitioned
    across tasks by time slot, and each slot is seeded with the nearest event outside it.
    """
    join_keys, is_hot_key = skew.keys, skew.is_hot()
    nearest_agg, sort_order = (F.min, desc) if later else (F.max, asc)

    timeline = (
        events.select(
            *join_keys, "time", col("time").alias(alias), lit(False).alias("_asks")
        )
        .unionByName(df.withColumn("_asks", lit(True)), allowMissingColumns=True)
        .withColumn(
            "_slot",
            when(is_hot_key, slot_number("time", HOT_KEY_SLOT_WIDTH)).otherwise(0),
        )
    )

    if skew.parts:
        prior_slots = (
            Window.partitionBy(*join_keys)
            .orderBy(sort_order("_slot"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_events = (
            timeline.filter(is_hot_key)
            .groupBy(*join_keys, "_slot")
            .agg(nearest_agg(alias).alias(alias))
            .withColumn(alias, nearest_agg(alias).over(prior_slots))
            .withColumns({"time": col(alias), "_asks": lit(False)})
        )
        timeline = timeline.unionByName(carryover_events, allowMissingColumns=True)

    asof_window = (
        Window.partitionBy(*join_keys, "_slot")
        .orderBy(sort_order("time"), desc("_asks") if strict else asc("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(alias, nearest_agg(alias).over(asof_window))
        .filter("_asks")
        .select(*df.columns, alias)
    )
