"""Input schema definitions and schema validation."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Log:
    """An event log definition: its ``log_name`` value, table name and schema."""

    name: str
    table: str
    schema: StructType


FEED = Log(
    name="feed",
    table="feed_actions",
    schema=_build_schema(
        user_id=LongType(),
        post_id=LongType(),
        action=StringType(),
        time=TimestampNTZType(),
        os=StringType(),
        source=StringType(),
        loaded_at=TimestampNTZType(),
    ),
)

MESSAGES = Log(
    name="message",
    table="message_actions",
    schema=_build_schema(
        user_id=LongType(),
        time=TimestampNTZType(),
        os=StringType(),
        source=StringType(),
        receiver_id=LongType(),
        loaded_at=TimestampNTZType(),
    ),
)

LOGS = (FEED, MESSAGES)

# The two daily reports do not read these columns, so they also run on logs that lack them.
UNUSED_BY_REPORTS = ("receiver_id", "loaded_at")

LANDING_LINES = _build_schema(
    line_id=LongType(),
    log_name=StringType(),
    loaded_at=TimestampNTZType(),
    payload=StringType(),
)

REPORT_RUNS = _build_schema(
    attempt_id=LongType(),
    report=StringType(),
    as_of=DateType(),
    chat_id=LongType(),
    attempt=IntegerType(),
    started_at=TimestampNTZType(),
    outcome=StringType(),
)

ACCOUNT_REVIEWS = _build_schema(
    review_id=LongType(),
    user_id=LongType(),
    reviewed_at=TimestampNTZType(),
    verdict=StringType(),
)

ACCOUNTS = _build_schema(user_id=LongType())

# Types that are accepted in place of a declared one.
_CONVERTIBLE = {
    LongType(): (IntegerType(), ShortType(), ByteType()),
    IntegerType(): (ShortType(), ByteType()),
    TimestampNTZType(): (TimestampType(),),
}


def check_schema(
    actual_schema: StructType,
    expected_schema: StructType,
    optional: Collection[str] = (),
) -> None:
    """Raise :class:`SchemaError` listing any missing required columns and incompatible types."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            if field.name not in optional:
                errors.append(f"'{field.name}' is missing")
        elif actual_type != field.dataType and actual_type not in _CONVERTIBLE.get(
            field.dataType, ()
        ):
            errors.append(
                f"'{field.name}' is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"The input does not match its declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` and select the columns in ``schema``, cast to their declared types.

    Extra columns are dropped and missing ``optional`` columns are filled with nulls. Timezone-aware timestamps
    are converted to local time in the session time zone, which therefore determines day boundaries.
    """
    check_schema(df.schema, schema, optional)
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_names.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )
