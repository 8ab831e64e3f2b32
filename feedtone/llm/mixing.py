"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

The mix is a sequence of slots, each holding one block of documents from one source. Block k
(0-based) of a source with share w is released at slot floor(k / w) and due before slot
ceil((k + 1) / w). Each slot takes the released block with the earliest deadline, which keeps every
source less than one block from its share in every prefix of the mix. See Baruah, Cohen, Plaxton and
Varvel, "Proportionate progress: a notion of fairness in resource allocation" (1996).

Sizes, weights and blocks are all DataFrames, so each source is scheduled individually regardless
of the number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.llm.deadlines import schedule_earliest_deadline_first
from feedtone.llm.frames import pack_rows, materialize_with_cleanup, unpack_rows
from feedtone.operators.joins import fits_broadcast
from feedtone.sources.tables import create_local_table
from feedtone.storage.scratch import materialize

BLOCK_ROWS = 8
# Approximate number of a source's rows sorted per task.
RANGE_ROWS = 50_000
_MIN_RANGE_BITS = 8

# A DataFrame of ``source`` and ``weight``, or a mapping. In a mapping, the weight under the key
# None is split among the null source and all unlisted sources, in proportion to their sizes.
Weights = DataFrame | Mapping[str | None, int]


def temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return each ``source``, including null, with its ``size`` and ``weight`` (size ** exponent).

    An exponent of 1 preserves the original proportions, and 0 gives uniform weights.
    """
    by_source = docs.groupBy(F.col("source").cast("string").alias("source"))
    return by_source.agg(F.count("*").alias("size")).withColumn(
        "weight", F.pow("size", exponent)
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample the documents into ``n_slots`` blocks, by default enough for the input row count.

    Each source is shuffled once and read cyclically: a source smaller than its share repeats in a
    later ``epoch``, and a larger one is downsampled. Each sample is a row with the document's
    columns plus ``target_weight``, ``epoch``, ``block`` (within the source), ``release``,
    ``deadline``, ``slot`` and a contiguous ``position`` in the mix. These overwrite columns of the
    same names. An unsampled document has one row with a null ``position``.

    Null ids and null or empty texts are mixed normally; duplicate rows are separate documents.
    A source without a positive weight is never sampled, and the weight of an empty source is
    redistributed. A source whose share is less than one block gets at most one block. Weights are
    precise to nine decimal places. Deadline ties are broken by source name, nulls last. Empty
    input returns no rows.
    """
    n_docs = docs.count()
    n_slots = -(-n_docs // block_rows) if n_slots is None else n_slots
    rows, ranges = _shuffle_within_sources(docs, n_docs, seed)
    shares = materialize(
        _integer_shares(ranges.select("lane", "size").distinct(), weights)
    )
    total = F.lit(shares.agg(F.sum("share")).first()[0] or Decimal(1))

    def schedule() -> DataFrame:
        return schedule_earliest_deadline_first(
            _build_blocks(shares, total, n_slots), n_slots, "lane"
        )

    blocks = materialize_with_cleanup(docs.sparkSession, schedule)
    sample_counts = blocks.groupBy("lane").agg(
        (F.count("*") * block_rows).alias("n_draws")
    )
    sources = shares.join(sample_counts, "lane", "left")
    ranked = rows.join(materialize(ranges.join(sources, "lane")), ["lane", "range"])

    rank = F.col("before") + F.col("in_range")
    size = F.col("size")
    sample_index = F.col("draw")
    # An unsampled document still gets one index, which falls in an unscheduled block.
    sample_indices = F.sequence(rank, F.greatest(rank, F.col("n_draws") - 1), size)
    samples = (
        ranked.withColumn("draw", F.explode_outer(sample_indices))
        .withColumn("block", _integer_divide(sample_index, block_rows))
        .join(
            F.broadcast(blocks) if fits_broadcast(blocks) else blocks,
            ["lane", "block"],
            "left",
        )
    )
    output_cols = {
        "target_weight": F.col("share").cast("double") / total.cast("double"),
        "epoch": F.when(F.isnotnull("slot"), _integer_divide(sample_index, size)),
        "block": F.when(F.isnotnull("slot"), F.col("block")),
        **{name: F.col(name) for name in ("release", "deadline", "slot")},
        "position": F.col("slot") * block_rows + sample_index % block_rows,
    }
    return unpack_rows(samples.withColumns(output_cols), *output_cols)


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by name, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _integer_shares(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return an integer ``share`` proportional to weight for each source (``lane``) in ``sizes``."""
    other_weight = 0
    if isinstance(weights, Mapping):
        other_weight = weights.get(None, 0)
        weight_rows = [
            (source, weight) for source, weight in weights.items() if source is not None
        ]
        weights = create_local_table(
            sizes.sparkSession, weight_rows, "source string, weight long"
        )
    weight = F.col("weight")
    source_weights = materialize(weights.select(_source_key().alias("lane"), weight))
    if (
        other_weight < 0
        or not source_weights.filter((weight < 0) | (weight >= 10**18)).isEmpty()
    ):
        raise ValueError("weights must be numbers from 0 to below 10 ** 18")

    scaled = F.greatest(weight.cast("decimal(27,9)") * 10**9, (weight > 0).cast("int"))
    shares = source_weights.groupBy("lane").agg(
        F.sum(scaled.cast("decimal(38,0)")).alias("share")
    )
    sources = sizes.join(shares, "lane", "left")
    share = F.col("share")
    if other_weight and (
        other_size := sources.filter(share.isNull()).agg(F.sum("size")).first()[0]
    ):
        # Scale up the explicit shares so the unlisted sources' weight splits without rounding.
        share = F.coalesce(
            share * other_size, F.col("size") * F.lit(Decimal(other_weight * 10**9))
        )
    return sources.select("lane", F.coalesce(share, F.lit(0)).alias("share"))


def _build_blocks(shares: DataFrame, total: Column, n_slots: int) -> DataFrame:
    """Generate each source's blocks released before ``n_slots``, with their deadlines."""
    share, block, first, last = (
        F.col(name) for name in ("share", "block", "first", "last")
    )
    sources = shares.withColumn(
        "last", _integer_divide(share * n_slots + total - 1, total) - 1
    )
    chunk_starts = F.explode(F.sequence(F.lit(0), last, F.lit(RANGE_ROWS)))
    chunks = (
        sources.filter(last >= 0)
        .withColumn("first", chunk_starts)
        .repartition("lane", "first")
    )
    block_indices = F.explode(F.sequence(first, F.least(first + RANGE_ROWS - 1, last)))
    return chunks.withColumn("block", block_indices).select(
        "lane",
        "block",
        _integer_divide(block * total, share).alias("release"),
        _integer_divide((block + 1) * total + share - 1, share).alias("deadline"),
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _shuffle_within_sources(
    docs: DataFrame, n_docs: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with their source key ``lane``, random ``range`` and ``in_range``
    index, and the ranges with their row offset ``before`` and their source's ``size``.

    Rows are sorted by a hash whose leading bits partition even a huge source into small ranges.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    bits = max(_MIN_RANGE_BITS, (n_docs // RANGE_ROWS).bit_length())
    rows = pack_rows(docs, lane=_source_key(), lot=sort_key).withColumn(
        "range", F.shiftright("lot", 64 - bits)
    )

    source_window = Window.partitionBy("lane")
    ranges = materialize(
        rows.groupBy("lane", "range")
        .count()
        .select(
            "lane",
            "range",
            (
                F.sum("count").over(source_window.orderBy("range")) - F.col("count")
            ).alias("before"),
            F.sum("count").over(source_window).alias("size"),
        )
    )
    row_index = (
        F.row_number().over(Window.partitionBy("lane", "range").orderBy("lot")) - 1
    )
    return rows.withColumn("in_range", row_index), ranges
