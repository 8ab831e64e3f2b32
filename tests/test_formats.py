"""Tests for word files, saved scores, the training CSV, JSON messages and Kafka topic URLs."""

from __future__ import annotations

from datetime import datetime

import pytest
from feedtone.sources import csv_text, training_csv
from feedtone.sources.tables import SCHEMAS, create_local_table
from feedtone.sources.topics import (
    KafkaTopic,
    records_to_json_messages,
    kafka_to_records,
)
from feedtone.sources.word_files import read_word_file
from tests.awkward_data import CSV_LINES
from tests.support import assert_tables_equal, to_sorted_rows, settings


def test_word_files_are_read_verbatim(spark, tmp_path):
    lines = ["; no comment", "Good ", "", "café", "Good "]
    (tmp_path / "words.txt").write_text("\r\n".join(lines) + "\n", encoding="utf-8")
    assert read_word_file(spark, str(tmp_path / "words.txt")).collect() == list(
        zip(lines)
    )
    with pytest.raises(FileNotFoundError, match="word list not found"):
        read_word_file(spark, str(tmp_path / "missing.txt"))


def test_training_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        " ",
        "  a  ",
        "\n",
        "a\r\nb\rc\n",
        "\t\x0b\x0c",
        'say "a, b"\\',
        "long " * 20_000,
    ]
    schema = SCHEMAS["training_rows"].removeprefix("row_id bigint, ")
    rows = [
        (i, text, 1 / 3, 1e-7, 3, len(text), "positive") for i, text in enumerate(texts)
    ]
    training_csv.write_training_csv(
        create_local_table(spark, rows, schema), str(tmp_path / "csv")
    )
    assert (
        to_sorted_rows(training_csv.read_training_csv(spark, str(tmp_path / "csv")))
        == rows
    )
    parsed = training_csv.parse_training_files(spark, str(tmp_path / "csv"))
    assert to_sorted_rows(parsed.filter("is_valid").select("id")) == list(
        zip(range(len(texts)))
    )


def test_csv_file_parsing_matches_line_parsing(spark, tmp_path):
    lines = [line.replace("\r", "") for line in CSV_LINES if line]
    (tmp_path / "rows.csv").write_text("\n".join(lines) + "\n")
    lines_df = create_local_table(spark, enumerate(lines), SCHEMAS["training_lines"])
    assert_tables_equal(
        training_csv.parse_training_files(spark, str(tmp_path / "rows.csv")).drop(
            "line_id"
        ),
        training_csv.parse_training_lines(lines_df).drop("line_id"),
    )


def test_line_with_too_many_fields_is_marked_invalid(spark):
    lines = [
        "1,a,0.1,0.2,3,4,positive" + "," * 25_000,
        '2,"' + '""' * 50_000 + '",0,0,1,1,x',
    ]
    lines_df = create_local_table(spark, enumerate(lines), SCHEMAS["training_lines"])
    parsed = training_csv.parse_training_lines(lines_df).selectExpr(
        "label", "len(text)", "is_valid"
    )
    assert to_sorted_rows(parsed) == [("positive", 1, False), ("x", 50_000, True)]


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_truncated_line_does_not_affect_other_rows_at_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_text, "STRETCH_LINES", 4)
    texts = ["plain", "a, b", "\nstarts", "a\n\n" + 'say ""b""\n' * 9, ",\r\n,"]
    content, expected = "", []
    for i in range(200):
        # Insert synthetic, intentionally truncated lines.
        content += f'{i},"cut off\r\n' * (i % 7 == 0)
        text = texts[i % 5]
        expected.append((content.count("\n"), i, text.replace('""', '"')))
        content += f'{i},"{text}",0.5,0.5,1,1,positive\r\n'.replace('"plain"', "plain")
    (tmp_path / "rows.csv").write_bytes(content.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        parsed = training_csv.parse_training_files(spark, str(tmp_path / "rows.csv"))
    assert (len(parsed.inputFiles()) > 10) == (split_bytes < len(content))
    valid_df = parsed.filter("is_valid AND label = 'positive'").select(
        "line_id", "id", "text"
    )
    assert sorted(valid_df.collect()) == expected and parsed.count() == 200 + 29


def test_parses_topic_url_into_connector_options():
    topic = KafkaTopic.parse("kafka://a:9092,b:9092/posts?kafka.group.id=scorer")
    common_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.group.id": "scorer",
    }
    assert topic.read_options == {
        **common_options,
        "subscribe": "posts",
        "startingOffsets": "latest",
    }
    assert topic.write_options == {
        **common_options,
        "topic": "posts",
        "kafka.acks": "all",
    }


@pytest.mark.parametrize(
    "address", ["kafka://host:9092", "kafka:///posts", "/a/folder"]
)
def test_rejects_incomplete_topic_url(address):
    with pytest.raises(ValueError, match="expected kafka://"):
        KafkaTopic.parse(address)


def test_converts_kafka_messages_to_records_with_utc_timestamps(spark):
    messages = spark.sql(
        """SELECT 7L AS offset, 2 AS partition, TIMESTAMP '2025-06-01 12:00:00Z' AS timestamp,
                  CAST(NULL AS BINARY) AS key, encode('café', 'UTF-8') AS value"""
    )
    records = kafka_to_records(messages)
    noon = datetime(2025, 6, 1, 12)
    assert_tables_equal(
        records,
        create_local_table(
            spark, [(7, 2, noon, None, "café")], SCHEMAS["topic_records"]
        ),
    )
    assert to_sorted_rows(records_to_json_messages(records)) == [
        (2 * 2**48 + 7, noon, "café")
    ]
