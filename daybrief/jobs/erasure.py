"""Account erasure for a log store, covering actors and receivers, with a receipt that accounts for every row."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from daybrief.functions import measures as m
from daybrief.jobs.concurrency import run_concurrently
from daybrief.jobs.ledger import Ledger
from daybrief.jobs.log_store import LogStore
from daybrief.operators.skew import join_lookup
from daybrief.storage.scratch import durable_table
from daybrief.storage.table import NULL_PARTITION, Table

_CHANGED_COUNT_COLUMNS = ("erased_rows", "masked_rows")
_RETAINED_COUNT_COLUMNS = ("kept_rows", "kept_users", "kept_receivers")
_RECEIPT_SCHEMA = "log_name string, event_date date, " + ", ".join(
    f"{name} bigint" for name in (*_CHANGED_COUNT_COLUMNS, *_RETAINED_COUNT_COLUMNS)
)


class ErasureResult(NamedTuple):
    """The stored receipt and the superseded folders that must still be removed to complete the erasure."""

    receipt: DataFrame
    leftover_folders: list[str]


def get_accounts_by_latest_verdict(reviews_df: DataFrame, verdict: str) -> DataFrame:
    """Return each ``user_id`` whose latest review, ordered by time and then id, exactly matches ``verdict``."""
    latest_df = reviews_df.groupBy("user_id").agg(
        F.max(struct("reviewed_at", "review_id", "verdict")).alias("review")
    )
    return latest_df.filter(col("review.verdict") == verdict).select("user_id")


def erase_accounts(store: LogStore, accounts_df: DataFrame) -> ErasureResult:
    """Delete rows whose ``user_id`` is in ``accounts_df``, and null out matching receiver ids in the remaining rows.

    Only affected date partitions are rewritten. The receipt has one row per log and date and is keyed by the set of
    accounts, so reruns are idempotent. Superseded files are removed if this process wrote them, and reported
    otherwise. The quarantine table holds unparsed text and is not searched.
    """
    ids = durable_table(
        accounts_df.filter(m.all_not_null("user_id"))
        .select(col("user_id").cast("long"))
        .distinct()
    )
    account_count, digest = ids.agg(
        count("*"), F.hex(bit_xor(xxhash64("user_id")))
    ).first()
    ledger = Ledger(
        store, f"erasures/{account_count}-{digest or 0}", _CHANGED_COUNT_COLUMNS
    )
    run_concurrently(
        store.spark,
        *(partial(_erase_from_log, ledger, log_name, ids) for log_name in store.tables),
    )
    leftover_folders = store.remove_superseded()

    retained = store.read().groupBy("log_name", "event_date")
    retained = retained.agg(
        count("*"), count_distinct("user_id"), count_distinct("receiver_id")
    )
    counts_df = retained.toDF(
        "log_name", "event_date", *_RETAINED_COUNT_COLUMNS
    ).unionByName(ledger.read(), allowMissingColumns=True)
    receipt_table = Table(
        store.spark, f"{store.folder}/{ledger.name}/receipt", _RECEIPT_SCHEMA
    )
    receipt_table.overwrite(
        counts_df.groupBy("log_name", "event_date")
        .agg(*m.sum_columns(*_CHANGED_COUNT_COLUMNS, *_RETAINED_COUNT_COLUMNS))
        .fillna(0)
    )
    return ErasureResult(receipt_table.read(), leftover_folders)


def _erase_from_log(ledger: Ledger, log_name: str, ids: DataFrame) -> None:
    table = ledger.store.tables[log_name]
    should_erase = col("listed_user_id").isNotNull()
    should_mask = col("listed_receiver_id").isNotNull()
    counts_df = durable_table(
        _flag_erased_accounts(table.read(), ids)
        .filter(should_erase | should_mask)
        .groupBy("event_date")
        .agg(
            count_if(should_erase).alias("erased_rows"),
            count_if(~should_erase).alias("masked_rows"),
        )
    )
    if affected_days := [
        day or NULL_PARTITION
        for (day,) in counts_df.select(col("event_date").cast("string")).collect()
    ]:
        remaining_df = _flag_erased_accounts(table.read(affected_days), ids).filter(
            ~should_erase
        )
        masked_df = remaining_df.withColumn(
            "receiver_id", when(~should_mask, col("receiver_id"))
        )
        ledger.change(log_name, affected_days, masked_df, counts_df)


def _flag_erased_accounts(df: DataFrame, ids: DataFrame) -> DataFrame:
    for join_key in ("user_id", "receiver_id"):
        df = join_lookup(
            df,
            ids.toDF(join_key).withColumn(f"listed_{join_key}", lit(True)),
            join_key,
            "left",
        )
    return df
