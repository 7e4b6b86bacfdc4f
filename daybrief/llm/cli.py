"""Single steps of corpus preparation, each from a Parquet table to a new folder.

The steps that filter or edit documents keep all their columns, so one's output is the next one's input.
"""

import json
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from daybrief.llm import decontamination, lines, quality_rules, simhash
from daybrief.llm.capture_index import build_capture_index
from daybrief.llm.mixing import mix_sources
from daybrief.llm.personal_data import fit_detector, mask_personal_data
from daybrief.llm.quality_model import drop_low_scores, fit_quality_model
from daybrief.llm.scoring import score_documents
from daybrief.llm.token_files import write_tokens
from daybrief.llm.warc import write_archives
from daybrief.session import build_session
from daybrief.storage.files import Location

# A step returns the rows to be stored in the output folder, unless it fills that folder itself.
Step = Callable[[DataFrame, Namespace], DataFrame | None]


def filter_by_rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return quality_rules.drop_low_quality(docs, args.spreads)


def filter_by_model(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that a classifier, trained on the corpus's own weak labels, takes for junk."""
    return drop_low_scores(
        docs, fit_quality_model(_load_training_docs(docs, args)), args.threshold
    )


def dedup_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that many documents share, such as menus and footers."""
    return lines.strip_repeated_lines(
        docs, args.min_documents, keep_first=args.keep_first
    )


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain passages of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, args.window_words, args.min_hit_percent, args.slop
    )


def mask(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by the name of its kind, such as <EMAIL>."""
    return mask_personal_data(
        docs, fit_detector(_load_training_docs(docs, args)), args.threshold
    )


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write how predictable each document is, as log probabilities and bits per byte."""
    return score_documents(docs, _load_training_docs(docs, args))


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat and thin the sources to target weights, in one random order."""
    return mix_sources(
        docs, args.weights, epochs=args.epochs, seed=args.seed, annotate=False
    )


def tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write token ids in files from which single documents can be read."""
    write_tokens(
        docs,
        args.output,
        args.tokenizer.read_text("utf-8"),
        args.end_id,
        args.keep_order,
    )


def archive(pages: DataFrame, args: Namespace) -> None:
    """Write web pages to WARC archives, and their index by URL and time to the subfolder 'index'."""
    write_archives(pages, args.output, args.time_column)
    build_capture_index(pages.sparkSession, args.output).write.parquet(
        f"{args.output}/index"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybrief.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="STEP")

    def number(default: float, meaning: str) -> dict:
        return {"type": type(default), "default": default, "help": meaning}

    flags = {
        "--spreads": number(
            quality_rules.IQR_MULTIPLIER,
            "interquartile ranges between a quartile and its cutoff",
        ),
        "--threshold": number(
            0.5, "the chance from which the classifier's answer counts as yes"
        ),
        "--training": {"help": "documents to learn from instead of the input"},
        "--shingle-words": number(simhash.SHINGLE_WORDS, "words in a shingle"),
        "--max-distance": number(
            simhash.MAX_DISTANCE,
            "bits in which the fingerprints of near duplicates may differ",
        ),
        "--min-documents": number(
            lines.MIN_DOCUMENTS, "documents that must share a line for it to go"
        ),
        "--keep-first": {
            "action": "store_true",
            "help": "spare each shared line's first occurrence",
        },
        "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
        "--window-words": number(
            decontamination.WINDOW_WORDS, "consecutive words that make a passage"
        ),
        "--min-hit-percent": number(
            decontamination.MIN_HIT_PERCENT,
            "share of words in passages that drops a text",
        ),
        "--slop": number(0, "other words that may be inserted into a passage"),
        "--weights": {
            "type": json.loads,
            "help": 'such as {"web": 3, "books": 1}; else the square root of each size',
        },
        "--epochs": number(1.0, "size of the mix, as a multiple of the input's"),
        "--seed": number(0, "picks the copies and their order"),
        "--tokenizer": {
            "type": Path,
            "required": True,
            "help": "JSON file of the tokenizers library",
        },
        "--end-id": {
            "type": int,
            "required": True,
            "help": "id that is appended to each document",
        },
        "--keep-order": {
            "action": "store_true",
            "help": "write in the input's stored order instead of by id",
        },
        "--time-column": {"help": "column with the UTC time of capture"},
    }

    def command(step: Step, *names: str) -> None:
        about = {
            "help": step.__doc__,
            "description": step.__doc__,
            "formatter_class": ArgumentDefaultsHelpFormatter,
        }
        subparser = commands.add_parser(step.__name__.replace("_", "-"), **about)
        subparser.set_defaults(step=step)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument(
            "output", help="folder to write, which must not exist yet"
        )
        for flag in names:
            subparser.add_argument(flag, **flags[flag])

    command(filter_by_rules, "--spreads")
    command(filter_by_model, "--training", "--threshold")
    command(dedup_documents, "--shingle-words", "--max-distance")
    command(dedup_lines, "--min-documents", "--keep-first")
    command(
        decontaminate, "--benchmark", "--window-words", "--min-hit-percent", "--slop"
    )
    command(mask, "--training", "--threshold")
    command(score, "--training")
    command(mix, "--weights", "--epochs", "--seed")
    command(tokenize, "--tokenizer", "--end-id", "--keep-order")
    command(archive, "--time-column")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session("corpus-step")
    # Most steps do their work before the writer would notice the folder.
    if Location(spark, args.output).exists():
        raise SystemExit(f"daybrief.llm: {args.output} exists already")
    if (rows := args.step(spark.read.parquet(args.input), args)) is not None:
        rows.write.parquet(args.output)


def _load_training_docs(docs: DataFrame, args: Namespace) -> DataFrame:
    return docs.sparkSession.read.parquet(args.training) if args.training else docs
