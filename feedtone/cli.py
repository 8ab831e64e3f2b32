"""Sentiment analytics for a social feed on Spark: one command for each job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.classifier.splitting import SEED
from feedtone.jobs import list_growth, saved_models, training
from feedtone.jobs.archive import ScoreArchive
from feedtone.jobs.backfill import ScoredTopic
from feedtone.jobs.keyword_reach import KeywordReach
from feedtone.jobs.post_store import PostStore, filter_by_words
from feedtone.jobs.stored_feed import publish_stored_feed
from feedtone.operators.filters import filter_date_range
from feedtone.operators.ordering import top
from feedtone.operators.word_lists import WordList, WordLists
from feedtone.plans import catalogue
from feedtone.reports.lexicon import list_audit
from feedtone.session import build_session
from feedtone.sources.scored_text import read_saved_files
from feedtone.sources.tables import read_table, read_texts, stream_table
from feedtone.sources.topics import KafkaTopic, stream_json_messages, stream_topic
from feedtone.sources.word_files import read_word_file
from feedtone.storage.scratch import scratch_scope
from feedtone.streaming import hashtag_activity, live_tables, scorers
from feedtone.streaming.ingest import BrokerIngest, Ingest
from feedtone.streaming.job import INTERVAL_MS, StreamJob
from feedtone.streaming.redeliveries import RedeliveryFilter
from feedtone.streaming.retractions import DeletionMatcher, union_posts_and_deletions
from feedtone.streaming.retraining import Retrainer

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]

COMMANDS: dict[str, tuple[Command, str, Sequence[Argument]]] = {}


def _positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise ArgumentTypeError(f"expected a whole number above 0, got {text}")
    return int(text)


def _required_argument(flag: str, help_text: str, **options: object) -> Argument:
    return flag, {"required": True, "help": help_text, **options}


def _argument(name: str, help_text: str, **options: object) -> Argument:
    return name, {"help": help_text, **options}


FEED_ARG = _required_argument("--source", "Parquet file or folder of feed posts")
RECORDS_ARG = _required_argument("--source", "Parquet file or folder of topic records")
TOPIC_ARG = _required_argument(
    "--source", "kafka://host:port/topic, or a folder of topic records"
)
NOTICES_ARG = _required_argument(
    "--notices", "Parquet file or folder of the feed's control messages"
)
TOPIC_FOLDER_ARG = _required_argument("--topic", "folder to publish to")
OUTPUT_ARG = _required_argument("--output", "folder for the results")
TABLE_ARG = _required_argument("--table", "folder of the stored table")
MODEL_ARG = _required_argument("--model", "path of a saved tree")
KEYWORDS_ARG = _required_argument(
    "--keywords", "words or quoted phrases to follow", nargs="+"
)
FORWARD_ARG = _argument(
    "--forward-to", "also send to kafka://host:port/topic", type=KafkaTopic.parse
)
SPLIT_SEED_ARG = _argument("--seed", "seed of the random split", type=int, default=SEED)
WORD_LIST_ARGS = [
    _required_argument(f"--{name}-words", f"text file with one {name} word per line")
    for name in ("stop", "positive", "negative")
]
DATE_RANGE_ARGS = [
    _argument(
        f"--{bound}-day",
        f"YYYY-MM-DD; by default the {bound} there is",
        type=date.fromisoformat,
    )
    for bound in ("first", "last")
]
TRIGGER_ARGS = [
    _argument(
        "--interval-ms", "time between batches", type=_positive_int, default=INTERVAL_MS
    ),
    _argument(
        "--max-files-per-batch", "read a backlog of files in parts", type=_positive_int
    ),
    _argument(
        "--once", "process what has arrived by now, then stop", action="store_true"
    ),
]


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, _docstring_summary(handler), arguments
        return handler

    return register


def _load_word_lists(spark: SparkSession, args: Namespace) -> WordLists:
    return WordLists.from_files(
        spark, args.stop_words, args.positive_words, args.negative_words
    )


def _load_keywords(spark: SparkSession, args: Namespace) -> WordList:
    return WordList.from_words(spark, args.keywords)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, "feed_posts", args.source, args.max_files_per_batch)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_topic(spark, args.source, args.max_files_per_batch)


def _read_stored_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_texts(spark, "feed_posts", args.source)


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    job.start(stream, None if args.once else args.interval_ms).awaitTermination()


@_command(
    "ingest",
    FEED_ARG,
    _required_argument("--topic", "folder or kafka://host:port/topic to publish to"),
    _argument("--state", "folder for the job's progress, if the topic is on a broker"),
    KEYWORDS_ARG,
    FORWARD_ARG,
    *TRIGGER_ARGS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Filter the feed stream by keyword and publish each matching text once per hashtag."""
    if not KafkaTopic.is_address(args.topic):
        job = Ingest(spark, args.topic, _load_keywords(spark, args), args.forward_to)
    elif args.state and not args.forward_to:
        job = BrokerIngest(
            spark, args.state, _load_keywords(spark, args), KafkaTopic.parse(args.topic)
        )
    else:
        raise ValueError("a topic on a broker needs --state, and takes no --forward-to")
    _run_streaming_job(job, _read_feed_stream(spark, args), args)


@_command("publish", FEED_ARG, TOPIC_FOLDER_ARG, FORWARD_ARG)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an entire stored feed to a new topic, with sequential keys in arrival order."""
    records = publish_stored_feed(
        read_table(spark, "feed_posts", args.source), args.topic
    )
    if args.forward_to:
        args.forward_to.send(records)


@_command("score", TOPIC_ARG, OUTPUT_ARG, *WORD_LIST_ARGS, FORWARD_ARG, *TRIGGER_ARGS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score and label every text on the topic, saving each batch to its own folder."""
    job = scorers.TopicScorer(
        spark, args.output, _load_word_lists(spark, args), args.forward_to
    )
    _run_streaming_job(job, _read_topic_stream(spark, args), args)


@_command("score-pairs", TOPIC_ARG, OUTPUT_ARG, *WORD_LIST_ARGS, *TRIGGER_ARGS)
def score_pairs(spark: SparkSession, args: Namespace) -> None:
    """Pair the topic's positive and negative scores by id and text within each interval."""
    interval = timedelta(milliseconds=args.interval_ms)
    job = scorers.PairScorer(
        spark, args.output, _load_word_lists(spark, args), interval
    )
    _run_streaming_job(job, _read_topic_stream(spark, args), args)


@_command(
    "score-json",
    _required_argument(
        "--source", "kafka://host:port/topic, or a folder of JSON records"
    ),
    OUTPUT_ARG,
    *WORD_LIST_ARGS,
    *TRIGGER_ARGS,
)
def score_json(spark: SparkSession, args: Namespace) -> None:
    """Score the valid English posts in a stream of JSON messages."""
    messages = stream_json_messages(spark, args.source, args.max_files_per_batch)
    _run_streaming_job(
        scorers.JsonScorer(spark, args.output, _load_word_lists(spark, args)),
        messages,
        args,
    )


@_command("training-csv", RECORDS_ARG, OUTPUT_ARG, *WORD_LIST_ARGS)
def training_csv(spark: SparkSession, args: Namespace) -> None:
    """Score stored topic records and write the classifier's training CSV files."""
    records = read_texts(spark, "topic_records", args.source)
    training.build_training_csv(records, _load_word_lists(spark, args), args.output)


@_command(
    "convert-scores",
    _required_argument("--source", "folder or pattern of saved scores"),
    OUTPUT_ARG,
)
def convert_scores(spark: SparkSession, args: Namespace) -> None:
    """Convert the score command's text output to training CSV without rescoring."""
    training.convert_saved_scores(spark, args.source, args.output)


@_command(
    "archive-scores",
    _required_argument("--source", "folder that holds the batch folders"),
    TABLE_ARG,
)
def archive_scores(spark: SparkSession, args: Namespace) -> None:
    """Compact saved batches into a table partitioned by day, and list undated and damaged files."""
    invalid_files = ScoreArchive(spark, args.table).add(
        read_saved_files(spark, args.source)
    )
    for file in invalid_files.toLocalIterator():
        print(f"{file.fault}: {file.folder}/{file.file_name}")


@_command(
    "train",
    _argument(
        "model_prefix", f"the model is saved as this prefix plus {training.MODEL_NAME}"
    ),
    _argument("csv_path", "training CSV file, or a folder of them"),
    _argument(
        "--numeric",
        "take the features as numbers, not as categories",
        action="store_true",
    ),
    SPLIT_SEED_ARG,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a decision tree on the training CSV, print its test error and save it."""
    training.train_from_csv(
        spark, args.model_prefix, args.csv_path, args.seed, args.numeric
    )


@_command("show-model", MODEL_ARG)
def show_model(spark: SparkSession, args: Namespace) -> None:
    """Print the rules and parameters of a saved decision tree."""
    saved_models.show_model(spark, args.model)


@_command(
    "apply-model",
    MODEL_ARG,
    _required_argument("--source", "Parquet file or folder of rows"),
    OUTPUT_ARG,
)
def apply_model(spark: SparkSession, args: Namespace) -> None:
    """Classify a stored table of training rows with a saved decision tree."""
    rows = read_table(spark, "training_rows", args.source)
    saved_models.apply_model(args.model, rows, args.output)


@_command(
    "feed-to-classifier",
    FEED_ARG,
    OUTPUT_ARG,
    KEYWORDS_ARG,
    *WORD_LIST_ARGS,
    SPLIT_SEED_ARG,
)
def feed_to_classifier(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, scoring and training in order."""
    feed = stream_table(spark, "feed_posts", args.source)
    keywords = _load_keywords(spark, args)
    word_lists = _load_word_lists(spark, args)
    training.feed_to_classifier(feed, keywords, word_lists, args.output, args.seed)


@_command("classify", TOPIC_ARG, OUTPUT_ARG, MODEL_ARG, *WORD_LIST_ARGS, *TRIGGER_ARGS)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify every text on the topic with a saved decision tree, keeping its lexicon label."""
    job = scorers.TopicClassifier(
        spark, args.output, _load_word_lists(spark, args), args.model
    )
    _run_streaming_job(job, _read_topic_stream(spark, args), args)


def _register_stream(
    name: str, job_class: type[StreamJob], source: Argument, *extra_args: Argument
) -> None:
    """Register a command for a streaming job that takes word lists and, optionally, keywords."""

    def handler(spark: SparkSession, args: Namespace) -> None:
        keywords = [_load_keywords(spark, args)] if KEYWORDS_ARG in extra_args else []
        stream = (
            _read_feed_stream(spark, args)
            if source is FEED_ARG
            else _read_topic_stream(spark, args)
        )
        _run_streaming_job(
            job_class(spark, args.output, _load_word_lists(spark, args), *keywords),
            stream,
            args,
        )

    COMMANDS[name] = (
        handler,
        _docstring_summary(job_class),
        (source, OUTPUT_ARG, *extra_args, *WORD_LIST_ARGS, *TRIGGER_ARGS),
    )


_register_stream("retrain", Retrainer, TOPIC_ARG)
_register_stream("drop-redeliveries", RedeliveryFilter, TOPIC_ARG)
_register_stream("label-windows", live_tables.LabelWindows, TOPIC_ARG)
_register_stream("current-posts", live_tables.CurrentPosts, FEED_ARG)
_register_stream("hashtag-windows", hashtag_activity.HashtagWindows, FEED_ARG)
_register_stream("hashtag-bursts", hashtag_activity.HashtagBursts, FEED_ARG)
_register_stream("keyword-totals", live_tables.KeywordTotals, FEED_ARG, KEYWORDS_ARG)
_register_stream("negative-alerts", live_tables.NegativeAlerts, FEED_ARG, KEYWORDS_ARG)


@_command(
    "match-deletions", FEED_ARG, NOTICES_ARG, OUTPUT_ARG, *WORD_LIST_ARGS, *TRIGGER_ARGS
)
def match_deletions(spark: SparkSession, args: Namespace) -> None:
    """Match streaming deletion notices to streaming posts within one day of each notice."""
    notices = stream_table(
        spark, "feed_notices", args.notices, args.max_files_per_batch
    )
    job = DeletionMatcher(spark, args.output, _load_word_lists(spark, args))
    _run_streaming_job(
        job, union_posts_and_deletions(_read_feed_stream(spark, args), notices), args
    )


@_command("backfill", RECORDS_ARG, TABLE_ARG, *WORD_LIST_ARGS, *DATE_RANGE_ARGS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score stored topic records and overwrite the matching daily partitions of the table."""
    records = read_table(spark, "topic_records", args.source)
    word_lists = _load_word_lists(spark, args)
    ScoredTopic(spark, args.table).backfill(
        records, word_lists, args.first_day, args.last_day
    )


@_command("store-posts", FEED_ARG, TABLE_ARG, *WORD_LIST_ARGS)
def store_posts(spark: SparkSession, args: Namespace) -> None:
    """Create the table of labelled posts from the latest delivery of each post."""
    PostStore(spark, args.table).create(
        _read_stored_feed(spark, args), _load_word_lists(spark, args)
    )


@_command("apply-deletions", TABLE_ARG, NOTICES_ARG)
def apply_deletions(spark: SparkSession, args: Namespace) -> None:
    """Remove the posts that their authors deleted from the table of labelled posts."""
    PostStore(spark, args.table).apply_deletions(
        read_table(spark, "feed_notices", args.notices)
    )


@_command(
    "rescore",
    FEED_ARG,
    TABLE_ARG,
    *WORD_LIST_ARGS,
    _argument(
        "--changed-words",
        "text file of the changed lexicon entries; skips all other posts",
    ),
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Update the table of labelled posts after the word lists have changed."""
    deliveries = _read_stored_feed(spark, args)
    word_lists = _load_word_lists(spark, args)
    if args.changed_words:
        changed_words = WordList.of(read_word_file(spark, args.changed_words))
        deliveries = filter_by_words(deliveries, changed_words, word_lists.stop)
    changed_posts = PostStore(spark, args.table).rescore(deliveries, word_lists)
    changed_posts.groupBy("old_label", "new_label").count().show()


@_command("keyword-reach", FEED_ARG, TABLE_ARG, KEYWORDS_ARG, *DATE_RANGE_ARGS)
def keyword_reach(spark: SparkSession, args: Namespace) -> None:
    """Update the daily author sketches and print each keyword's cumulative reach."""
    reach = KeywordReach(spark, args.table)
    posts = filter_date_range(
        _read_stored_feed(spark, args), "created_at", args.first_day, args.last_day
    )
    reach.add_days(posts, _load_keywords(spark, args))
    daily_reach = reach.to_date().filter(F.col("keyword").isin(args.keywords))
    latest = top(daily_reach, 1, ["keyword"], [F.desc("day")]).drop("place")
    latest.orderBy("keyword").show(len(args.keywords), truncate=False)


@_command("check-lists", *WORD_LIST_ARGS)
def check_lists(spark: SparkSession, args: Namespace) -> None:
    """Print how many entries of each word list are duplicates or can never affect a score."""
    list_audit(_load_word_lists(spark, args)).show()


@_command("grow-lists", FEED_ARG, OUTPUT_ARG, *WORD_LIST_ARGS)
def grow_lists(spark: SparkSession, args: Namespace) -> None:
    """Write both lexicons, expanded with words that co-occur with existing entries."""
    word_lists = _load_word_lists(spark, args)
    new_entries = list_growth.expand_lexicons(
        _read_stored_feed(spark, args), word_lists
    )
    list_growth.write_expanded_lexicons(word_lists, new_entries, args.output)


@_command(
    "plan",
    _argument(
        "name", "one of: %(choices)s", choices=sorted(catalogue()), metavar="name"
    ),
    _argument("data_dir", "folder that holds each table as <table>.parquet"),
    _argument(
        "--output", "write the result to this new Parquet folder instead of showing it"
    ),
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan, such as a report, over a folder of tables."""
    result = catalogue()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedtone", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, summary, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Missing or malformed arguments are rejected before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        with scratch_scope():
            args.run(
                spark or build_session(f"feedtone {args.command}", args.master), args
            )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"feedtone {args.command}: {error}\n")
