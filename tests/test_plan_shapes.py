"""Tests for the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from feedtone.operators.filters import filter_date_range
from feedtone.plans import catalogue
from feedtone.sources.tables import read_table, read_texts
from tests.awkward_data import START, TABLES
from tests.support import assert_tables_equal, settings, write_rows, write_tables


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write the tables, giving each text table one file per core to mimic a large table."""
    output_dir = tmp_path_factory.mktemp("split")
    n_cores = spark.sparkContext.defaultParallelism
    text_tables = ("feed_posts", "topic_records", "json_records", "training_lines")
    for table in text_tables:
        for i in range(n_cores):
            write_rows(
                output_dir / f"{table}.parquet" / f"{i}.parquet", table, TABLES[table]
            )
    return write_tables(
        output_dir, {name: TABLES[name] for name in TABLES.keys() - text_tables}
    )


@pytest.fixture
def explain(spark, split_dir, capsys):
    def get_physical_plan(name: str) -> str:
        catalogue()[name](spark, split_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def get_plan_operators(plan: str) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]))


@pytest.mark.parametrize(
    "name",
    [
        "track_filter",
        "hashtag_fanout",
        "parse_json_posts",
        "remove_stop_words",
        "score_posts",
        "load_training_csv",
        "train_test_split",
    ],
)
def test_row_level_plans_avoid_shuffles_joins_and_python_udfs(explain, name):
    assert set(get_plan_operators(explain(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("score_posts", {"post_id", "text"}),
        ("sentiment_by_hashtag", {"text", "hashtags"}),
        ("sentiment_by_language", {"text", "lang"}),
        ("approx_score_quantiles", {"text", "created_at"}),
    ],
)
def test_plan_prunes_columns_pushes_down_filter_and_cleans_text_once(
    explain, name, columns
):
    plan = explain(name)
    assert get_scanned_columns(plan) == columns
    assert "IsNotNull(text)" in re.search(r"PushedFilters: (.*)", plan)[1]
    assert plan.count("regexp_replace(") == 1


def test_track_filter_extracts_terms_once(explain):
    assert explain("track_filter").count("regexp_extract_all(") == 1


def test_score_pairs_avoids_joins(explain):
    assert not [
        operator
        for operator in get_plan_operators(explain("score_pairs"))
        if "Join" in operator
    ]


def test_top_n_limit_is_applied_before_shuffle(explain):
    operators = get_plan_operators(explain("batch_previews"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(20, False), (10**6, True)]
)
def test_read_texts_repartitions_only_if_row_groups_limit_parallelism(
    spark, sample_dir, tmp_path, capsys, rows_per_group, is_shuffled
):
    path = tmp_path / "posts.parquet"
    pq.write_table(
        pq.read_table(f"{sample_dir}/feed_posts.parquet"), path, rows_per_group
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1024"}):
        read_texts(spark, "feed_posts", str(path)).explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled


def test_partitioned_read_preserves_columns_and_prunes_date_partitions(
    spark, awkward_dir, tmp_path, capsys
):
    records_df = read_table(
        spark, "topic_records", f"{awkward_dir}/topic_records.parquet"
    )
    dated_df = records_df.withColumn(
        "published_on", records_df["published_at"].cast("date")
    )
    path, day = str(tmp_path / "topic"), START.date()
    dated_df.write.partitionBy("published_on", "topic_partition").parquet(path)

    day_df = filter_date_range(
        read_table(spark, "topic_records", path), "published_at", day, day
    )
    assert_tables_equal(
        day_df.select(records_df.columns),
        filter_date_range(records_df, "published_at", day, day),
    )
    day_df.explain("formatted")
    assert re.search(
        f"PartitionFilters: .*published_on.* <= {day}", capsys.readouterr().out
    )
