"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how nulls,
duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.llm.decontamination import drop_contaminated
from feedtone.llm.jaccard_join import drop_near_duplicates
from feedtone.llm.mixing import mix, temperature_weights
from feedtone.llm.pseudonyms import pseudonymise, get_session_key
from feedtone.llm.tables import read_corpus_table
from feedtone.llm.toxicity import drop_toxic, train_chain_from_keywords
from feedtone.session import build_session
from feedtone.storage.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_chain_from_keywords(labelled_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII. Text length is preserved, so ``n_chars`` remains valid."""
    return pseudonymise(docs, get_session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, weighting each source by the square root of its size."""
    return mix(docs, temperature_weights(docs)).filter(F.col("position").isNotNull())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_identifiers),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``. Read it in ``position`` order.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    with scratch_scope():
        mixed_df = run(build_session("corpus pipeline"), args.data_dir)
        mixed_df.orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
