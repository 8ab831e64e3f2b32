"""End-to-end tests for the CLI commands, chained as a user would run them."""

from __future__ import annotations

import subprocess
import sys
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from feedtone import cli
from feedtone.plans import catalogue, feed_sql, posts_sql, streams_sql
from tests.awkward_data import NEGATIVE, POSITIVE, STOP, TABLES
from tests.support import assert_tables_equal, query, write_rows


@pytest.fixture
def run(spark):
    return lambda *arguments: cli.main(list(map(str, arguments)), spark)


@pytest.fixture
def list_flags(tmp_path):
    flags = []
    for name, words in {
        "stop": STOP,
        "positive": POSITIVE,
        "negative": NEGATIVE,
    }.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(words), encoding="utf-8")
        flags += [f"--{name}-words", tmp_path / f"{name}.txt"]
    return flags


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "ingest --source a --topic b",
        "ingest --source a --keywords b",
        "ingest --source a --topic b --keywords c --forward-to d",
        "score --source a --output b",
        "score --source a --output b --stop-words c --positive-words d --negative-words e "
        "--interval-ms 0",
        "train only-a-prefix",
        "plan no_such_plan a",
    ],
)
def test_rejects_missing_and_malformed_arguments(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
    assert "usage: feedtone" in capsys.readouterr().err


def test_package_runs_as_module():
    command = [sys.executable, "-m", "feedtone", "--help"]
    repo_root = Path(cli.__file__).parents[1]
    stdout = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    ).stdout
    assert "feed-to-classifier" in stdout


def test_readme_lists_every_plan_and_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*catalogue(), *cli.COMMANDS] if f"`{name}`" not in readme
    ] == []


def test_missing_word_list_error_includes_path(run, list_flags, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("check-lists", *list_flags[:-1], tmp_path / "absent.txt")
    assert f"word list not found: {tmp_path}/absent.txt" in capsys.readouterr().err


def test_feed_to_streaming_classification_end_to_end(
    spark, run, awkward_dir, list_flags, tmp_path, capsys
):
    topic, scored, csv, labelled = (
        tmp_path / name for name in ("topic", "scored", "csv", "out")
    )
    feed = f"{awkward_dir}/feed_posts.parquet"
    model = f"{tmp_path}/first-decision_tree"
    run(
        "ingest",
        "--source",
        feed,
        "--topic",
        topic,
        "--keywords",
        "rain",
        "good love",
        "--once",
    )
    stream_args = ["--source", topic, *list_flags, "--once"]
    run("score", *stream_args, "--output", scored)
    run("convert-scores", "--source", scored, "--output", csv)
    run("train", f"{tmp_path}/first-", csv)
    assert "test error: " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        run("train", f"{tmp_path}/first-", csv)
    assert "will not be overwritten" in capsys.readouterr().err

    run("show-model", "--model", model)
    stdout = capsys.readouterr().out
    assert "predict positive" in stdout and ".impurity = gini: " in stdout
    rows_path = f"{awkward_dir}/training_rows.parquet"
    run(
        "apply-model",
        "--model",
        model,
        "--source",
        rows_path,
        "--output",
        tmp_path / "applied",
    )
    assert spark.read.parquet(str(tmp_path / "applied")).count() == len(
        TABLES["training_rows"]
    )

    run("classify", *stream_args, "--output", labelled, "--model", model)
    labels = spark.read.parquet(f"{labelled}/batch-*").toPandas()
    assert len(labels) == spark.read.parquet(f"{topic}/batch-*").count()
    assert (labels.label == labels.predicted_label).mean() > 0.9


def test_archiving_current_and_legacy_batches_is_idempotent(
    spark, run, awkward_dir, list_flags, tmp_path, capsys
):
    scores_dir = tmp_path / "saved"
    table = tmp_path / "archive"
    source = f"{awkward_dir}/topic_records.parquet"
    run("score", "--source", source, "--output", scores_dir, *list_flags, "--once")
    # The second record is intentionally truncated.
    for batch_dir in (
        scores_dir / "_1500000000000",
        scores_dir / "kept",
        tmp_path / "more" / "_1500000005000",
    ):
        batch_dir.mkdir(parents=True)
        (batch_dir / "part-00000").write_text("(4,good,1.0,0.0,positive)\n(3,ba")
    for source in (scores_dir, tmp_path / "more", scores_dir):
        run("archive-scores", "--source", source, "--table", table)

    stdout = capsys.readouterr().out
    assert (
        "undated: kept/part-00000" in stdout
        and "damaged: _1500000000000/part" in stdout
    )
    batches = spark.read.parquet(str(table)).groupBy("batch_time").count()
    *legacy_batches, (latest_time, latest_count) = sorted(batches.collect())
    assert legacy_batches == [
        (datetime(2017, 7, 14, 2, 40, second), 1) for second in (0, 5)
    ]
    assert latest_count == query(awkward_dir, streams_sql.SCORE_TOPIC_STREAM).num_rows
    assert abs(
        datetime.now(timezone.utc).replace(tzinfo=None) - latest_time
    ) < timedelta(minutes=20)
    assert spark.read.parquet(str(table / "day=2017-07-14")).count() == 2


def test_reach_includes_keyword_without_posts_on_last_day(
    run, awkward_dir, tmp_path, capsys
):
    source = f"{awkward_dir}/feed_posts.parquet"
    table = tmp_path / "reach"
    run(
        "keyword-reach",
        "--source",
        source,
        "--table",
        table,
        "--keywords",
        "rain",
        "acme",
        "taxi",
    )
    stdout = capsys.readouterr().out
    assert [stdout.count(f"|{keyword} ") for keyword in ("rain", "acme", "taxi")] == [
        1,
        1,
        1,
    ]


def test_trains_numeric_tree_from_stored_feed(
    run, awkward_dir, list_flags, tmp_path, capsys
):
    topic, csv = tmp_path / "topic", tmp_path / "csv"
    run("publish", "--source", f"{awkward_dir}/feed_posts.parquet", "--topic", topic)
    run("training-csv", "--source", topic, "--output", csv, *list_flags)
    run("train", f"{tmp_path}/", csv, "--numeric")
    assert "if ratio_neg_words <= " in capsys.readouterr().out


def test_posts_table_deletion_and_rescoring(
    spark, run, awkward_dir, list_flags, tmp_path, capsys
):
    source_args = ["--source", f"{awkward_dir}/feed_posts.parquet"]
    table = tmp_path / "posts"
    run("store-posts", *source_args, "--table", table, *list_flags)
    run(
        "apply-deletions",
        "--table",
        table,
        "--notices",
        f"{awkward_dir}/feed_notices.parquet",
    )
    remaining = spark.read.parquet(str(table)).select(
        "post_id", "user_id", "created_at", "label"
    )
    expected = query(awkward_dir, posts_sql.APPLY_DELETION_NOTICES)
    assert_tables_equal(remaining, expected)

    (tmp_path / "negative.txt").write_text(
        "\n".join([*NEGATIVE, "sun"]), encoding="utf-8"
    )
    (tmp_path / "new.txt").write_text("sun")
    run(
        "rescore",
        *source_args,
        "--table",
        table,
        *list_flags,
        "--changed-words",
        tmp_path / "new.txt",
    )
    assert "positive| negative|" in capsys.readouterr().out
    assert spark.read.parquet(str(table)).count() == expected.num_rows


def test_streaming_output_table_is_plain_parquet(
    spark, run, awkward_dir, list_flags, tmp_path
):
    source = f"{awkward_dir}/topic_records.parquet"
    output = tmp_path / "windows"
    run("label-windows", "--source", source, "--output", output, *list_flags, "--once")
    windows_df = spark.read.parquet(f"{output}/table").drop("day")
    assert_tables_equal(
        windows_df, query(awkward_dir, streams_sql.STREAM_LABEL_WINDOWS)
    )


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("hashtag-windows", streams_sql.STREAM_HASHTAG_SLIDING),
        ("hashtag-bursts", streams_sql.STREAM_HASHTAG_BURSTS),
    ],
    ids=["windows", "bursts"],
)
def test_late_arriving_posts_update_stored_hashtag_tables(
    spark, run, awkward_dir, list_flags, tmp_path, command, sql
):
    feed = tmp_path / "feed"
    output = tmp_path / "output"
    for part in range(2):
        write_rows(
            feed / f"{part}.parquet", "feed_posts", TABLES["feed_posts"][part::2]
        )
        run(command, "--source", feed, "--output", output, *list_flags, "--once")
    assert_tables_equal(
        spark.read.parquet(f"{output}/table").drop("range_start"),
        query(awkward_dir, sql),
    )


def test_plan_command_writes_output(spark, run, awkward_dir, tmp_path):
    run("plan", "feed_health_hourly", awkward_dir, "--output", tmp_path / "health")
    saved_df = spark.read.parquet(str(tmp_path / "health"))
    assert_tables_equal(saved_df, query(awkward_dir, feed_sql.FEED_HEALTH_HOURLY))
