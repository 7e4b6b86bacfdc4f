"""The final report deliveries for each chat, reconstructed from the scheduler's attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from daybrief.functions import measures as m
from daybrief.jobs.outbox import CHART_SEQ, TEXT_SEQ
from daybrief.jobs.reports import APP_REPORT
from daybrief.operators.skew import join_lookup
from daybrief.periods import Period, report_day
from daybrief.storage.scratch import durable_table
from daybrief.storage.table import Table

# Report parts written for each attempt outcome. Attempts with any other outcome wrote nothing.
PARTS_WRITTEN = {"done": [TEXT_SEQ, CHART_SEQ], "failed_after_text": [TEXT_SEQ]}

_ENTRY_KEY = ["report", "as_of", "chat_id", "seq"]
_WRITE_SCHEMA = "report string, as_of date, chat_id bigint, seq int, attempt_id bigint"
_METRICS_SCHEMA = "writes bigint, views bigint, likes bigint, dau bigint"


class DeliveryLog:
    """An outbox deduplicated to one entry per report, run date, chat and part.

    A ledger records every write, so replay is idempotent and accepts attempts in any order or batch size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = Table(
            spark, f"{folder}/ledger", f"{_WRITE_SCHEMA}, started_at timestamp_ntz"
        )
        self.entries = Table(
            spark, f"{folder}/entries", f"{_WRITE_SCHEMA}, {_METRICS_SCHEMA}"
        )

    def replay(self, attempts_df: DataFrame, activity_df: DataFrame) -> None:
        """Upsert the entries written by ``attempts_df``, with metrics as of the latest attempt that wrote each."""
        parts = coalesce(
            *(
                when(col("outcome") == outcome, lit(seqs))
                for outcome, seqs in PARTS_WRITTEN.items()
            )
        )
        writes_df = attempts_df.withColumn("seq", explode(parts))
        first_run_date, last_run_date = writes_df.agg(
            F.min("as_of"), F.max("as_of")
        ).first()
        if first_run_date is None:
            return
        self.ledger.append_missing(writes_df, "attempt_id")

        entries_df = (
            self.ledger.read()
            .join(writes_df, _ENTRY_KEY, "left_semi")
            .groupBy(*_ENTRY_KEY)
            .agg(
                F.max(struct("started_at", "attempt_id")).alias("last"),
                count("*").alias("writes"),
            )
            .select(
                *_ENTRY_KEY,
                "last.*",
                "writes",
                date_sub("as_of", 1).alias("event_date"),
            )
        )
        report_period = Period(report_day(first_run_date), report_day(last_run_date))
        self.entries.upsert(
            _with_point_in_time_metrics(
                entries_df, activity_df.filter(report_period.covers())
            ),
            _ENTRY_KEY,
        )

    def read(self) -> DataFrame:
        return self.entries.read()


def _with_point_in_time_metrics(
    entries_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Add views, likes and DAU for each entry's event date, counting only rows loaded by its ``started_at``.

    Each row is bucketed by the first attempt for its date that could see it, and each user by their earliest row.
    This gives one row per date and attempt regardless of ``loaded_at`` granularity, which are then summed per entry.
    """
    loaded_at = col("loaded_at")
    cutoffs_df = entries_df.groupBy("event_date").agg(
        sort_array(collect_set("started_at")).alias("cutoffs")
    )
    first_visible_at = get(F.filter("cutoffs", lambda cutoff: cutoff >= loaded_at), 0)
    activity_df = join_lookup(
        activity_df, durable_table(cutoffs_df), "event_date"
    ).withColumn("loaded_at", first_visible_at)

    grouped_by_user = activity_df.filter(m.all_not_null("user_id")).groupBy(
        "event_date", "user_id"
    )
    first_loads_df = grouped_by_user.agg(
        F.min(loaded_at).alias("app"), F.min(when(m.in_feed(), loaded_at)).alias("feed")
    )
    user_counts_df = (
        first_loads_df.unpivot("event_date", ["app", "feed"], "audience", "loaded_at")
        .groupBy("event_date", "loaded_at")
        .agg(
            *(
                count_if(col("audience") == name).alias(f"{name}_users")
                for name in ("app", "feed")
            )
        )
    )
    event_counts_df = (
        activity_df.filter(m.in_feed())
        .groupBy("event_date", "loaded_at")
        .agg(m.count_views(), m.count_likes())
    )
    increments_df = event_counts_df.unionByName(
        user_counts_df, allowMissingColumns=True
    ).fillna(0)

    is_visible = loaded_at <= col("started_at")
    return (
        entries_df.join(increments_df, "event_date", "left")
        .withColumn(
            "dau",
            when(col("report") == APP_REPORT, col("app_users")).otherwise(
                col("feed_users")
            ),
        )
        .groupBy(*_ENTRY_KEY, "attempt_id", "writes")
        .agg(
            *(
                m.sum_where(is_visible, name).alias(name)
                for name in ("views", "likes", "dau")
            )
        )
    )
