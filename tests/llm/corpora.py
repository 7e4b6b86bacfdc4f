"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "an er in on re st th ble ing tion ña ré ü".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Column names the operators use internally. Tests add them as map columns, which cannot be hashed, grouped or sorted.
CONFLICTING_COLUMNS = "doc row group key count weight rate copy first label words lines hash score spans digest page a.b".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        is_function_word = rng.random() < 0.25
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long text, unusual characters, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "one"),
        (9005, "Two WORDS"),
        (9006, "İSTANBUL ÉCOLE ΣΟΦΟΣ a\u00a0b\u2003c\x1cd\x00e 😀 漢字 end\r\n"),
        (9007, generate_prose(9007, 30_000)),
        (9008, "x" * 20_000),
        (9009, generate_prose(9009)),
        (9009, generate_prose(9009)),
        (9010, generate_prose(9010)),
        (9010, generate_prose(9011)),
        (None, generate_prose(9012)),
        (None, None),
        (-(2**63), generate_prose(9013)),
        (2**63 - 1, generate_prose(9014)),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows, padding missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema)).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(create_map(lit("k"), lit(1)).alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence] = (), partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows and append ``CONFLICTING_COLUMNS``."""
    schema = "doc_id bigint, text string, lang string, source string"
    return with_conflicting_columns(create_df(spark, rows, schema, partitions))


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
