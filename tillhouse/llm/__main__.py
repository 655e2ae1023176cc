"""Apply one corpus operator to Parquet files and write its result as Parquet."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse import cli
from tillhouse.cli.commands import CommandGroup, argument
from tillhouse.llm import (
    decontamination,
    language,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    tokens,
    urls,
)
from tillhouse.llm.warc import WarcArchive

command = CommandGroup()

DOCUMENTS_ARG = argument("documents", "Parquet files with doc_id and text")
PAGES_ARG = argument("pages", "Parquet files with page_id, url and html")
ARCHIVE_ARG = argument("archive", "folder of WARC files and their index")
TARGET_ARG = argument("target", "new folder for the result")


def _parse_rule(text: str) -> urls.UrlRule:
    verdict, _, location = text.partition(":")
    host, slash, path = location.partition("/")
    if verdict not in ("allow", "block") or not host:
        raise ValueError(text)
    return urls.UrlRule(verdict, host, slash + path)


@command(
    DOCUMENTS_ARG,
    TARGET_ARG,
    argument(
        "--groups",
        "columns within which thresholds are learned",
        nargs="*",
        default=quality.OutlierConfig().groups,
    ),
)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that are quality outliers within their group."""
    docs = spark.read.parquet(args.documents)
    quality.filter_by_quality(docs, quality.OutlierConfig(args.groups)).write.parquet(
        args.target
    )


@command(
    DOCUMENTS_ARG,
    TARGET_ARG,
    argument(
        "--bits", "most bits in which near duplicates differ", type=int, default=4
    ),
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(args.documents), max_distance=args.bits
    ).write.parquet(args.target)


@command(
    DOCUMENTS_ARG,
    argument("benchmark", "Parquet files with item_id and text"),
    TARGET_ARG,
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    docs = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.decontaminate(docs, benchmark).write.parquet(args.target)


@command(
    DOCUMENTS_ARG,
    TARGET_ARG,
    argument("--seeds", "text files with one known identifier on each line"),
)
def mask(spark: SparkSession, args: Namespace) -> None:
    """Replace personal data by its kind."""
    seeds = spark.read.text(args.seeds) if args.seeds else None
    pii.mask_pii(spark.read.parquet(args.documents), seeds=seeds).write.parquet(
        args.target
    )


@command(
    DOCUMENTS_ARG,
    argument("labelled", "Parquet files with text and lang to learn from"),
    TARGET_ARG,
)
def identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Add each document's predicted language and score."""
    profiles = language.learn_profiles(spark.read.parquet(args.labelled))
    language.identify_languages(
        spark.read.parquet(args.documents), profiles
    ).write.parquet(args.target)


@command(
    DOCUMENTS_ARG,
    TARGET_ARG,
    argument(
        "--known", "Parquet files with license_id and text, beside the built-in ones"
    ),
    argument(
        "--texts", "a folder of further licences, each in a file <identifier>.txt"
    ),
)
def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Add the licences detected in each document."""
    licenses_df = licenses.known_licenses(spark)
    if args.known:
        licenses_df = licenses_df.union(
            spark.read.parquet(args.known).select(licenses_df.columns)
        )
    if args.texts:
        licenses_df = licenses_df.union(licenses.read_license_folder(spark, args.texts))
    licenses.scan_licenses(
        spark.read.parquet(args.documents), licenses_df
    ).write.parquet(args.target)


@command(
    DOCUMENTS_ARG,
    TARGET_ARG,
    argument("--shards", "number of shards", type=int, default=8),
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shards balanced by byte size."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(args.documents), args.shards),
        args.target,
    )


@command(
    DOCUMENTS_ARG,
    argument("tokenizer", "a JSON file of the tokenizers library"),
    argument("end_id", "the id that ends a document", type=int),
    TARGET_ARG,
    argument("--tokens", "most tokens in a sequence", type=int, default=4096),
    argument(
        "--by-word",
        "encode each word once; for tokenizers that drop white space",
        action="store_true",
    ),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as packed sequences of token ids."""
    docs = spark.read.parquet(args.documents)
    pieces = tokens.tokenize_into_pieces(
        docs, args.tokenizer, args.end_id, args.tokens, args.by_word
    )
    packing.assemble_sequences(
        packing.pack_best_fit(pieces, args.tokens)
    ).write.parquet(args.target)


@command(
    PAGES_ARG,
    argument("listed", "text files with one URL to block on each line"),
    TARGET_ARG,
    argument(
        "--rule",
        "a rule such as allow:example.org/docs/",
        type=_parse_rule,
        action="append",
    ),
)
def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Keep the pages whose URLs are allowed."""
    pages = spark.read.parquet(args.pages)
    blocklist = spark.read.text(args.listed).toDF("url")
    urls.classify_urls(pages, blocklist, args.rule or ()).filter(
        "verdict = 'allow'"
    ).write.parquet(args.target)


@command(PAGES_ARG, ARCHIVE_ARG)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Write the pages as indexed WARC files."""
    WarcArchive(spark, args.archive).write(spark.read.parquet(args.pages))


@command(ARCHIVE_ARG)
def index_archive(spark: SparkSession, args: Namespace) -> None:
    """Index WARC files written by a crawler so that pages can be extracted from them."""
    WarcArchive(spark, args.archive).index_files()


@command(
    ARCHIVE_ARG,
    TARGET_ARG,
    argument("--where", "a SQL condition on the index", default="true"),
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the pages that match a filter from an archive."""
    warc_archive = WarcArchive(spark, args.archive)
    warc_archive.read_pages(warc_archive.index().filter(args.where)).write.parquet(
        args.target
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    cli.run(cli.build_parser("tillhouse.llm", __doc__, command.members), argv)


if __name__ == "__main__":
    main()
