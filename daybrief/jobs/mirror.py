"""Incremental sync of a table from logs that grow by adding new files."""

from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame

from daybrief.operators.activity import union_activity
from daybrief.sources.readers import Source, conform_log, read_log
from daybrief.sources.schemas import Log
from daybrief.storage.files import Location
from daybrief.storage.table import Table


def mirror(
    table: Table,
    logs: Mapping[Log, str],
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    own_rows: DataFrame | None = None,
) -> None:
    """Sync ``table`` with the current contents of the Parquet ``logs``, optionally aggregated by ``summarize``.

    The table records its input files in the same commit as their rows, so only new files are read. If a loaded file
    was modified, moved or deleted, the table is rebuilt from all files plus ``own_rows`` (rows with no source file).
    Without ``summarize``, the write is committed only if its row count matches the input.
    """
    spark = table.spark
    loaded_signatures = table.inputs()
    log_dfs = {log: read_log(spark, log, Source(path)) for log, path in logs.items()}
    files_by_log = {log: _files_by_signature(df) for log, df in log_dfs.items()}
    current_signatures = set().union(*files_by_log.values())
    if current_signatures == loaded_signatures:
        return

    def read_new_files(log: Log) -> DataFrame:
        paths = [
            path
            for signature, path in files_by_log[log].items()
            if signature not in loaded_signatures
        ]
        return (
            conform_log(spark.read.parquet(*paths), log)
            if paths
            else log_dfs[log].limit(0)
        )

    is_incremental = bool(loaded_signatures) and loaded_signatures < current_signatures
    df = union_activity(
        *(map(read_new_files, logs) if is_incremental else log_dfs.values())
    )
    if not is_incremental and own_rows is not None:
        df = union_activity(df, own_rows)
    df, expected_rows = (summarize(df), None) if summarize else (df, df.count())
    if is_incremental:
        table.append(
            df,
            expected_rows=expected_rows,
            inputs=current_signatures - loaded_signatures,
        )
    elif table.batches():
        raise ValueError(
            f"{table.path} holds deliveries or deletions that a rebuild from the logs would undo"
        )
    else:
        table.overwrite(df, expected_rows, inputs=current_signatures)


def _files_by_signature(df: DataFrame) -> dict[str, str]:
    return {
        Location(df.sparkSession, path).stamp(): path
        for path in map(unquote, df.inputFiles())
    }
