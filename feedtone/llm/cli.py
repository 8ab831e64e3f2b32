"""Commands for the corpus operators that the pipeline does not run. Tables are Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from feedtone.llm import quality, warc
from feedtone.llm.embedding_dedup import THRESHOLD, find_near_duplicate_vectors
from feedtone.llm.jaccard_join import find_similar_pairs
from feedtone.llm.learning import save_classifier
from feedtone.llm.secret_ledger import SecretLedger
from feedtone.llm.segments import Similarity
from feedtone.llm.url_lists import apply_url_lists
from feedtone.session import build_session
from feedtone.storage.folders import Folder, creating
from feedtone.storage.scratch import scratch_scope


def scan_secrets(spark: SparkSession, args: Namespace) -> None:
    """Find the secrets in each text, reading only those that the ledger has not seen."""
    found = SecretLedger(spark, args.ledger).scan(
        spark.read.parquet(args.source), args.identity
    )
    found.write.parquet(args.output)


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Judge each capture by the list entries that were in force when it was fetched."""
    captures, changes = map(spark.read.parquet, (args.source, args.changes))
    apply_url_lists(captures, changes).write.parquet(args.output)


def dedup_archives(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a folder of web archives so that each payload is stored once."""
    warc.deduplicate_archives(spark, args.source, args.output)


def dedup_embeddings(spark: SparkSession, args: Namespace) -> None:
    """Group the nearly parallel vectors of each label, and mark the first of each group."""
    vectors = spark.read.parquet(args.source)
    find_near_duplicate_vectors(vectors, args.threshold).write.parquet(args.output)


def join_texts(spark: SparkSession, args: Namespace) -> None:
    """Write the pairs of different texts with similar shingles, and each text's documents."""
    joined = find_similar_pairs(
        spark.read.parquet(args.source), Similarity(args.width, args.percent)
    )
    with creating(Folder(spark, args.output)) as draft:
        joined.members.write.parquet((draft / "members").path)
        joined.pairs.write.parquet((draft / "pairs").path)


def train_quality(spark: SparkSession, args: Namespace) -> None:
    """Learn a quality model from labelled documents, and save it."""
    docs, labels = map(spark.read.parquet, (args.source, args.labels))
    save_classifier(
        spark, quality.train_quality_model(docs, labels, args.metadata), args.output
    )


def score_quality(spark: SparkSession, args: Namespace) -> None:
    """Score every document with a saved quality model."""
    model = quality.load_quality_model(spark, args.model)
    quality.score_quality(spark.read.parquet(args.source), model).write.parquet(
        args.output
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m feedtone.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for path in ("source", *paths):
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        options.add_argument(
            "--output", required=True, metavar="PATH", help="a new folder"
        )
        options.set_defaults(run=run)
        return options

    command(scan_secrets, "ledger").add_argument(
        "--identity", nargs="+", default=["doc_id"], help="the columns that name a text"
    )
    command(filter_urls, "changes")
    command(dedup_archives)
    command(dedup_embeddings).add_argument(
        "--threshold", type=float, default=THRESHOLD, help="the least cosine that links"
    )
    joining = command(join_texts)
    joining.add_argument(
        "--width", type=int, default=Similarity.width, help="words in a shingle"
    )
    joining.add_argument(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="the least similarity that links",
    )
    command(train_quality, "labels").add_argument(
        "--metadata",
        nargs="+",
        default=[],
        help="columns to use as categories beside the text",
    )
    command(score_quality, "model")
    return parser


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Refuse an output that exists before any work is done, and leave no intermediate table."""
    Folder(spark, args.output).require_absent()
    with scratch_scope():
        args.run(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    run_command(build_session("feedtone corpus"), args)
