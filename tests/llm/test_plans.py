"""Tests for the corpus plans against their reference SQL, plus end-to-end pipeline tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from feedtone.llm import plans, plans_sql
from feedtone.llm.tables import SCHEMAS
from feedtone.sources.tables import create_local_table
from tests.llm.support import (
    query_corpus,
    keeps_clashing_columns,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "name", [name for name in vars(plans_sql) if name[0].isupper()]
)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    expected = query_corpus(sample_dir, getattr(plans_sql, name))
    assert_tables_equal(getattr(plans, name.lower())(spark, sample_dir), expected)


def write_corpus(spark, output_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        df = with_clashing_columns(create_local_table(spark, rows, SCHEMAS[name]))
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, keyed):
    rng = random.Random(10)
    texts = {n: " ".join(random_words(rng, 60)) for n in range(122)}
    # The abusive text and the card number are synthetic test data.
    texts |= {n: f"{texts[n]} stupid idiot" for n in range(25)}
    benchmark_text = " ".join(random_words(rng, 12))
    card = "4111111111111111"
    texts |= {
        100: f"{texts[30]} again",
        101: texts[30],
        102: f"{texts[102]} {benchmark_text}",
    }
    texts |= {
        103: f"{texts[103]} {card}",
        104: None,
        105: "",
        None: "no id",
        200: "long " * 50_000,
    }
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[40:42],
        labels=[(n, 1, int(n < 25)) for n in range(5, 100)],
        benchmark=[(1, benchmark_text)],
    )
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()

    actual = {row.doc_id: row.text for row in mixed_rows}
    assert actual.keys() == texts.keys() - {*range(25), 100, 101, 102}
    assert [n for n, text in actual.items() if text != texts[n]] == [103]
    assert card not in actual[103] and len(actual[103]) == len(texts[103])
    assert sorted(row.position for row in mixed_rows) == list(range(96))
    assert keeps_clashing_columns(mixed_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path, keyed):
    corpus_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
