"""Quality rules with adaptive cutoffs per language and source, using only Spark SQL functions.

Fixed cutoffs for word length or symbols work for English prose but reject German or source code. Instead, each metric
gets a quantile sketch per language and source, and a document fails a rule if it is far outside its own group's
quartiles. Unlike a percentile cutoff, this removes nothing from a group without outliers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from daybrief.llm import documents, quantile_sketch
from daybrief.storage.scratch import durable_table

# Base check: shorter or more repetitive documents fail regardless of their group's distribution.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Cutoffs are this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 3.0
# A source with fewer documents in a language falls back to the language-wide cutoffs.
MIN_GROUP_DOCUMENTS = 100

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_QUARTILES = {"q1": 25, "q3": 75}


class Rule(NamedTuple):
    """A rule on ``count / unit``. Cutoffs are at least ``margin`` from the quartiles, since the IQR can be zero."""

    count: str
    unit: str
    margin: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.unit)


RULES = {
    "word_length": Rule("word_chars", "n_words", margin=1.5, two_sided=True),
    "symbols": Rule("n_symbols", "word_chars", margin=0.03),
    "capitals": Rule("n_capitals", "word_chars", margin=0.2),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", margin=0.4),
    "repeated_words": Rule("n_repeat_words", "n_words", margin=0.35),
}


def evaluate_documents(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the :func:`measure_documents` columns, ``failed_rules`` and a ``kept`` flag for each row.

    A document is kept if it passes the base check and every rule. Cutoffs are computed from all rows that pass the base
    check, including duplicates; rules are not applied to the other rows. Cutoffs are inclusive. A null language or
    source forms its own group, null or empty text fails the base check, and empty input returns no rows.
    """
    return _apply_rules(measure_documents(docs), iqr_multiplier, min_group_documents)


def drop_low_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, unchanged.

    Rows are materialized with their metrics, so the text is only joined to its group's cutoffs and is not shuffled.
    """
    metrics = measure_documents(docs, struct("*").alias("row"))
    return (
        _apply_rules(metrics, iqr_multiplier, min_group_documents)
        .filter("kept")
        .select("row.*")
    )


def measure_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc``, ``lang``, ``source``, any ``extra_cols``, a ``base_failed`` flag and these metrics for each row:

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total length;
    - ``n_symbols`` and ``n_capitals``: the number of characters in ``#*$%&|<>`` and in A-Z;
    - ``n_lines`` and ``n_dup_lines``: the number of non-blank lines, and of those that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    """
    text, lines = col("text"), col("lines")
    group_cols = (col(name).cast("string") for name in ("lang", "source"))
    rows = docs.select(documents.text(), documents.key(), *group_cols, *extra_cols)
    tokenized = rows.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    ).withColumn("windows", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
    }
    n_words = col("n_words")
    metrics = tokenized.select(
        *rows.columns[1:], *(counts[name].cast("long").alias(name) for name in counts)
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def sketch_measures(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the base check."""
    values = (rule.value().alias(name) for name, rule in RULES.items())
    wide = metrics.filter(~col("base_failed")).select("lang", "source", *values)
    unpivoted = wide.unpivot(["lang", "source"], list(RULES), "rule", "value")
    return quantile_sketch.sketch(unpivoted, ["lang", "source", "rule"], "value")


def compute_adaptive_cutoffs(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the ``low`` and ``high`` cutoffs for each ``lang``, ``source`` and ``rule`` that has a sketch."""
    sketches = durable_table(sketches)
    by_source = quantile_sketch.estimate_quantiles(
        sketches, ["lang", "source", "rule"], _QUARTILES
    )
    by_lang = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches, ["lang", "rule"]), ["lang", "rule"], _QUARTILES
    )
    join_key = struct("lang", "rule").alias("language")
    quartiles = struct(*_QUARTILES)
    joined = by_source.select("*", join_key).join(
        by_lang.select(join_key, quartiles.alias("pooled")), "language"
    )

    stats = when(col("total") >= min_group_documents, quartiles).otherwise(
        col("pooled")
    )
    margin = map_from_arrays(
        lit(list(RULES)), lit([rule.margin for rule in RULES.values()])
    )[col("rule")]
    tolerance = greatest(iqr_multiplier * (stats["q3"] - stats["q1"]), margin)
    two_sided = col("rule").isin(
        [name for name, rule in RULES.items() if rule.two_sided]
    )
    low = when(two_sided, stats["q1"] - tolerance).otherwise(0.0)
    high = stats["q3"] + tolerance
    return joined.select("lang", "source", "rule", low.alias("low"), high.alias("high"))


def _apply_rules(
    metrics: DataFrame, iqr_multiplier: float, min_group_documents: int
) -> DataFrame:
    metrics = durable_table(metrics)
    cutoffs = compute_adaptive_cutoffs(
        sketch_measures(metrics), iqr_multiplier, min_group_documents
    )
    by_rule = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
    groups = cutoffs.groupBy(_group_key()).agg(by_rule.alias("cutoffs"))
    sizes = metrics.groupBy(_group_key()).agg(F.count("*").alias("weight"))
    joined = documents.join_groups(
        metrics.select("*", _group_key()), sizes.join(groups, "group", "left"), "group"
    )

    def name_if_failed(name: str, rule: Rule) -> Column:
        cutoff = col("cutoffs")[name]
        return when(
            ~col("base_failed") & ~rule.value().between(cutoff["low"], cutoff["high"]),
            name,
        )

    return (
        joined.withColumn(
            "failed_rules",
            array_compact(array(*map(name_if_failed, RULES, RULES.values()))),
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("group", "cutoffs")
    )


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    count = size(words) - 2
    shifted = (F.slice(words, offset, count) for offset in (1, 2, 3))
    return when(count > 1, sort_array(arrays_zip(*shifted, sequence(lit(1), count))))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        current, previous = trigrams[i], trigrams[i - 1]
        return (
            (current["2"] == previous["2"])
            & (current["1"] == previous["1"])
            & (current["0"] == previous["0"])
        )

    def get_word_positions(i: Column) -> Column:
        return array(
            *(
                trigram["3"] + offset
                for trigram in (trigrams[i], trigrams[i - 1])
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    covered_positions = array_distinct(
        flatten(transform(duplicate_indices, get_word_positions))
    )
    return when(trigrams.isNull(), 0).otherwise(size(covered_positions))
