"""End-to-end tests for the corpus CLI commands."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedtone.llm import cli, warc
from feedtone.llm.tables import SCHEMAS
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name: str, rows: list[tuple], schema: str) -> str:
        create_local_table(spark, rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(command: str, **options: object) -> str:
        output = str(tmp_path / command)
        flags = [
            f"--{name}={value}" for name, value in {**options, "output": output}.items()
        ]
        cli.run_command(spark, cli.build_parser().parse_args([command, *flags]))
        return output

    return run_cli


def test_scan_secrets_reports_by_path_and_refuses_to_overwrite(
    spark, tmp_path, stored, run
):
    # The secret is a dummy value.
    source = stored(
        "files", [("a.py", "x = 0123456789abcdef")], "path string, text string"
    )
    options = {"source": source, "ledger": tmp_path / "ledger", "identity": "path"}
    (row,) = spark.read.parquet(run("scan-secrets", **options)).collect()
    assert (row.path, row.spans) == ("a.py", [("hex", 4, 20)])
    with pytest.raises(FileExistsError):
        run("scan-secrets", **options)


def test_filter_urls_blocks_captures_only_once_host_is_blocklisted(spark, stored, run):
    days = [datetime(2025, 1, day) for day in (1, 2, 3)]
    captures = [("a.example/x", day) for day in days]
    changes_schema = (
        "list_name string, entry string, action string, effective_at timestamp_ntz"
    )
    output = run(
        "filter-urls",
        source=stored("captures", captures, "url string, fetched_at timestamp_ntz"),
        changes=stored(
            "changes", [("spam", "a.example", "block", days[1])], changes_schema
        ),
    )
    actual = spark.read.parquet(output).orderBy("fetched_at").collect()
    assert [row.blocked for row in actual] == [False, True, True]


def test_dedup_archives_replaces_duplicate_payloads_with_revisits(spark, tmp_path, run):
    pages = create_local_table(
        spark, [(n, "u", "x" * 200) for n in (1, 2)], SCHEMAS["pages"]
    )
    warc.write_archives(
        warc.pages_to_captures(pages), str(tmp_path / "in"), min_revisit_bytes=1000
    )
    records = warc.read_archives(spark, run("dedup-archives", source=tmp_path / "in"))
    assert dict(records.select("page_id", "record_type").collect()) == {
        1: "response",
        2: "revisit",
    }


def test_dedup_embeddings_uses_given_threshold(spark, stored, run):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.3], 0), (3, [0.0, 1.0], 0)]
    source = stored("vectors", rows, SCHEMAS["embeddings"])
    actual = spark.read.parquet(run("dedup-embeddings", source=source, threshold=0.9))
    assert bag(actual.select("vec_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_join_texts_uses_given_similarity_threshold(spark, stored, run):
    rows = list(enumerate(["a b c", "a b c", "c b x", "x y z"]))
    source = stored("docs", rows, "doc_id long, text string")
    output = run("join-texts", source=source, width=1, percent=50)
    (pair,) = spark.read.parquet(f"{output}/pairs").collect()
    members = spark.read.parquet(f"{output}/members").collect()
    assert (pair.n_common, pair.n_union, pair.jaccard) == (2, 4, 0.5)
    assert {row.doc_id for row in members if row.digest in pair[:2]} == {0, 1, 2}


def test_saved_quality_model_scores_documents(spark, stored, run):
    source = stored(
        "docs", [(0, "$$$ !!!"), (1, "A plain sentence.")], "doc_id long, text string"
    )
    labels = stored("labels", [(0, 0), (1, 1)], "doc_id long, quality int")
    model = run("train-quality", source=source, labels=labels)
    scored = spark.read.parquet(run("score-quality", source=source, model=model))
    assert dict(scored.select("doc_id", "predicted").collect()) == {0: 0, 1: 1}
