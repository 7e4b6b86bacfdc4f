"""Parsing and validation of raw JSON lines from a collector."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from daybrief.sources.schemas import LOGS

ACCEPTED = "ok"

# Event fields that may be missing or null, mapped to the type required for non-null values.
_OPTIONAL_FIELDS = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "receiver_id": "BIGINT",
    "action": "STRING",
    "os": "STRING",
    "source": "STRING",
}
EVENT_FIELDS = ("user_id", "post_id", "receiver_id", "action", "time", "os", "source")

# A cast accepts many timestamp formats, but events must use 'yyyy-MM-dd HH:mm:ss'.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# The maximum nesting depth, and digits per number, that Spark's JSON parser accepts.
_PARSER_LIMIT = 1000


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed event fields to each line; the fields are null unless the status is 'ok'.

    A line is rejected for the first reason that applies: 'unknown_log', 'malformed' (not a single JSON
    object), 'bad_field' (an ID or string field has the wrong type) or 'bad_time'. Payloads are parsed as
    variants to preserve each value's JSON type, which ``from_json`` would coerce.
    """
    payload = col("payload")
    # The parser ignores trailing content after the first JSON value. Parsing [payload, hash] forces it to read
    # everything: the sentinel hash is the second element only if the payload is exactly one value.
    sentinel = xxhash64(payload)

    def parse_with_sentinel(text: Column) -> Column:
        return try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )

    retry_payload = when(
        col("sealed").isNull() & (length(payload) > _PARSER_LIMIT), payload
    )
    parsed_with_fallback = coalesce(
        "sealed", parse_with_sentinel(_sanitize_payload(retry_payload))
    )
    parsed_df = lines_df.withColumn("sealed", parse_with_sentinel(payload)).withColumn(
        "sealed", parsed_with_fallback
    )
    is_object = payload.rlike(r"\A\s*\{") & (
        try_variant_get("sealed", "$[1]", "bigint") == sentinel
    )

    variant_fields = {
        name: try_variant_get("sealed", f"$[0].{name}", "variant")
        for name in _OPTIONAL_FIELDS
    }
    event_time = _parse_time(try_variant_get("sealed", "$[0].time", "string"))
    extracted_df = parsed_df.withColumns(
        {"is_object": is_object, "time": event_time, **variant_fields}
    )

    type_mismatches = [
        ~schema_of_variant(name).isin(dtype, "VOID")
        for name, dtype in _OPTIONAL_FIELDS.items()
    ]
    status = (
        when(
            _is_not_true(col("log_name").isin(*(log.name for log in LOGS))),
            "unknown_log",
        )
        .when(_is_not_true(col("is_object")), "malformed")
        .when(greatest(*type_mismatches), "bad_field")
        .when(col("time").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    typed_fields = {
        name: col(name).try_cast(dtype) for name, dtype in _OPTIONAL_FIELDS.items()
    }
    is_accepted = col("status") == ACCEPTED
    return extracted_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        *(
            when(is_accepted, typed_fields.get(name, col(name))).alias(name)
            for name in EVENT_FIELDS
        ),
    )


def _sanitize_payload(payload: Column) -> Column:
    """Replace nested values with ``[]`` and truncate numbers to 40 digits; return null if a nested value is invalid.

    Neither change affects a line's status or fields, since event fields cannot be nested or that large.
    """
    token_pattern = re.compile(
        r'"(?:[^"\\]|\\.)*+"?|[][{}]|[0-9]+|[^][{}"0-9]+', re.DOTALL
    )

    def sanitize(text: str) -> str | None:
        stack = [[]]
        for token in token_pattern.findall(text):
            if token in ("[", "{"):
                stack.append([token])
            elif token in ("]", "}") and len(stack) > 2:
                try:
                    json.loads("".join(stack.pop()) + token, parse_constant=int)
                except ValueError:
                    return None
                stack[-1].append("[]")
            else:
                stack[-1].append(token[:40] if token.isdigit() else token)
        return "".join(token for level in stack for token in level)

    @arrow_udf("string")
    def sanitize_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and sanitize(text) for text in payloads.to_pylist()], pa.string()
        )

    return sanitize_batch(payload)


def _parse_time(text: Column) -> Column:
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
