"""Query plans for approximate metrics computed with bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.jobs.audience_sketches import AudienceSketches
from daybrief.metrics import sketches
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans.inputs import HISTORY
from daybrief.storage.scratch import new_scratch_path


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    out_dir: str | None = None,
) -> DataFrame:
    """Store daily sketches and use them to estimate DAU, WAU and MAU per OS, avoiding costly exact counts."""
    sketch_store = AudienceSketches(
        spark, out_dir or new_scratch_path(spark, "audience-sketches")
    )
    sketch_store.summarize(inputs.activity(spark, data_dir), period)
    return sketch_store.active_users(period)


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers and likers per post without shuffling every user ID of a viral post."""
    return sketches.approx_post_reach(inputs.feed(spark, data_dir))


def approx_return_matrix(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Use sketches to estimate how many of each day's active users return on each of the next 30 days."""
    return sketches.approx_return_matrix(inputs.activity(spark, data_dir), period)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load delay quantiles, which indicate how long a report should wait for late-arriving rows."""
    return sketches.approx_load_delay_quantiles(inputs.activity(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and posts that make up an estimated 1% or more of a day's feed rows."""
    return sketches.approx_heavy_hitters(inputs.feed(spark, data_dir))
