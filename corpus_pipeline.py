"""Pipeline that converts raw documents into token files for a training run.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage reads the full output of the previous stage, materialized as Parquet, so losing an executor only
recomputes part of one stage. Null text is treated as empty and dropped by the first stage; the second stage removes
duplicate rows. Extra columns pass through unchanged, and empty input produces empty output.
"""

import argparse
import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybrief.llm.decontamination import drop_contaminated
from daybrief.llm.mixing import mix_sources
from daybrief.llm.quality_rules import drop_low_quality
from daybrief.llm.queries import read_table, tokenize_and_verify
from daybrief.llm.resuming import get_file_signatures, load_or_compute
from daybrief.llm.simhash import drop_near_duplicates
from daybrief.session import build_session
from daybrief.storage.scratch import durable_table

Weights = Mapping[str | None, float]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Upsample or downsample sources to their target weights and shuffle. Copies keep the original document id."""
    return mix_sources(docs, weights, annotate=False)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids in the stored order of the mix, then read back and summarize each row."""
    return tokenize_and_verify(docs, out_dir, keep_order=True)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_ids", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    *,
    work_dir: str | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in a data folder and return a summary of the token files.

    ``weights`` sets each source's share of the mix; by default a source is weighted by the square root of its size.
    With ``work_dir``, intermediate outputs persist across applications, and a later run resumes from the first stage
    that did not finish or whose input has changed. Use a new ``work_dir`` after changing a stage's code.
    """
    stages = dict(STAGES)
    stages["source_mixing"] = partial(stages["source_mixing"], weights=weights)
    *selection_stages, (_, write_stage) = stages.items()

    def get_input_signatures(name: str, docs: DataFrame) -> list[str]:
        signatures = get_file_signatures(docs)
        if name == "benchmark_decontamination":
            signatures += get_file_signatures(read_table(spark, sf_dir, "benchmark"))
        if name == "source_mixing":
            signatures.append(repr(weights))
        return signatures

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in selection_stages:
        if work_dir:
            docs = load_or_compute(
                spark,
                f"{work_dir}/{name}",
                get_input_signatures(name, docs),
                partial(stage, spark, docs, sf_dir),
            )
        else:
            docs = durable_table(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, out_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token files."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and reuse it while its input is unchanged",
    )
    parser.add_argument(
        "--weights",
        type=json.loads,
        help='shares of the sources, such as {"web": 3, "books": 1}',
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    summary_df = run(
        spark, args.data_dir, args.out_dir, work_dir=args.work_dir, weights=args.weights
    )
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
