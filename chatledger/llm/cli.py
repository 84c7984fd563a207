"""Apply one corpus operator to a table: `python -m chatledger.llm <command> <source> <target>`.

Tables are Parquet. The target must not exist, so a mistyped path cannot overwrite data.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chatledger.llm import (
    byte_bpe,
    html_text,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    substrings,
    token_counts,
    warc,
)
from chatledger.runtime import exists
from chatledger.session import build_session, tune_shuffle_partitions
from chatledger.sources.dataset import ensure_parallelism


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"chatledger.llm {args.command}"
    )
    if exists(spark, args.target):
        raise SystemExit(f"{args.target} exists already")
    if (result := args.run(spark, args)) is not None:
        result.write.parquet(args.target)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC archives, storing duplicates as revisit records."""
    warc.write_archives(_table(spark, args.source), args.target)


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover valid records from a directory of WARC archives and log the corrupt ranges."""
    warc.salvage_archives(spark, args.source, args.target)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    pages = _table(spark, args.source)
    return html_text.extract_main_text(pages, html=args.column).drop(
        *{args.column} - {"text"}
    )


def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that are quality outliers for their language and source."""
    return quality.filter_quality(
        _table(spark, args.source), quality.Fences(args.reach)
    )


def _dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    config = near_duplicates.Resemblance(threshold=args.threshold)
    return near_duplicates.drop_near_duplicates(_table(spark, args.source), config)


def _cut_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove long spans of text that occur more than once."""
    return substrings.remove_repeated_spans(_table(spark, args.source), args.min_words)


def _mask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII with placeholders."""
    return pii.mask_pii(_table(spark, args.source))


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add byte-level BPE token IDs for each text, using a ranks file."""
    return byte_bpe.encode(_table(spark, args.source), byte_bpe.read_ranks(args.ranks))


def _decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode each row's token IDs into a binary column."""
    return byte_bpe.decode(_table(spark, args.source), byte_bpe.read_ranks(args.ranks))


def _count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(_table(spark, args.source), args.tokenizer)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into as few training sequences as possible."""
    docs = _table(spark, args.source)
    chunks = packing.tokenize_and_split(
        docs, args.tokenizer, args.capacity, args.separator
    )
    return packing.assemble_sequences(packing.pack(chunks, args.capacity))


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the nearest-neighbour embeddings for each row of a query table."""
    vectors = _table(spark, args.source)
    queries = _table(spark, args.queries)
    return neighbours.find_nearest_neighbours(vectors, queries, args.nearest)


# Options and defaults for each command. A default of None marks a required option.
_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], dict] = {
    _archive: {},
    _salvage: {},
    _extract: {"column": "html"},
    _filter: {"reach": quality.Fences.reach},
    _dedupe: {"threshold": near_duplicates.Resemblance.threshold},
    _cut_repeats: {"min-words": 35},
    _mask: {},
    _encode: {"ranks": None},
    _decode: {"ranks": None},
    _count: {"tokenizer": None},
    _pack: {"tokenizer": None, "capacity": packing.CAPACITY, "separator": 1},
    _search: {"queries": None, "nearest": 5},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m chatledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("source")
        command.add_argument("target")
        for option, default in options.items():
            if default is None:
                command.add_argument(f"--{option}", required=True, metavar="PATH")
            else:
                help_text = f"default: {default}"
                command.add_argument(
                    f"--{option}", type=type(default), default=default, help=help_text
                )
    return parser


def _table(spark: SparkSession, path: str) -> DataFrame:
    return ensure_parallelism(tune_shuffle_partitions(spark.read.parquet(path)))
