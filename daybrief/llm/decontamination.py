"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from daybrief.llm import documents
from daybrief.llm.positional_index import (
    build_index,
    get_indexed_documents,
    search,
    terms,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Maximum number of words that can be inserted into a window for it to still count as a near match.
NEAR_SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Split each ``(item_id, text)`` into sliding windows of ``window_words`` terms. A shorter item is one window."""
    if window_words < 1:
        raise ValueError("A window has at least one word")
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("terms", start, window_words))
    return (
        benchmark.select(
            documents.text("item_id").alias("query_id"),
            terms(documents.text()).alias("terms"),
        )
        .select("query_id", explode(windows).alias("terms"))
        .filter(size("terms") > 0)
    )


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's overlap with the benchmark windows, allowing up to ``slop`` inserted words.

    Returns ``doc``, ``n_words``, the matched ``spans`` of word positions, the ``n_hit`` words they cover, the sorted
    ids of the matched ``items``, and ``contaminated``: whether at least ``min_hit_percent`` of the words matched.

    Documents and items that are null or have no words never match. Item ids are compared as strings, with null treated
    as empty; rows that share an id are one item. Duplicate documents each get an output row. With an empty benchmark
    all documents are clean, and an empty index returns no rows.
    """
    return _summarize_contamination(
        index,
        search(index, build_benchmark_windows(benchmark, window_words), slop),
        min_hit_percent,
    )


def measure_exact_and_near(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = NEAR_SLOP,
) -> DataFrame:
    """Return the :func:`measure_contamination` columns for exact matches, plus near-match counts from the same search.

    ``n_near_hit`` and ``n_near_items`` count the words and items that match when up to ``slop`` words may be
    inserted into a window. Both include exact matches, and inserted words count as matched.
    """
    matches = search(index, build_benchmark_windows(benchmark, window_words), slop)
    counts = {
        "n_near_hit": _count_covered_positions(col("spans")),
        "n_near_items": size("items").cast("long"),
    }
    near_counts = _aggregate_matches(matches).withColumns(counts).select("doc", *counts)
    return (
        _summarize_contamination(index, matches.filter("exact"), min_hit_percent)
        .join(near_counts, "doc", "left")
        .fillna(0, list(counts))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`measure_contamination` flags, leaving the rest unchanged."""
    contamination = measure_contamination(
        build_index(docs), benchmark, window_words, min_hit_percent, slop
    )
    return documents.exclude_documents(docs, contamination.filter("contaminated"))


def _summarize_contamination(
    index: DataFrame, matches: DataFrame, min_hit_percent: int
) -> DataFrame:
    n_hit = col("n_hit")
    return (
        get_indexed_documents(index)
        .join(_aggregate_matches(matches), "doc", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "items")})
        .withColumn("n_hit", _count_covered_positions(col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("query_id")).alias("items"),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reached"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]
