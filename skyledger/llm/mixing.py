"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within each source, a cumulative sum of expected copy counts, starting at a random offset, assigns
each document an interval. The document is emitted once per integer in that interval. Because
documents are sorted by size, a source's sampled size differs from its target by at most the size
of its largest document. Independent sampling would give a much larger error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import with_row_index
from skyledger.sources.workspace import pin

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so the sample does not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the documents with all their columns, each repeated by its copy count from `plan_mix`."""
    plan = _sample_copy_counts(docs, weights, **options).filter(F.col("copies") > 0)
    return plan.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def plan_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` for each row.

    `weights` maps sources to weights, and omitted sources get weight 0. A sequence is instead
    assigned round-robin to the sources in code point order. Null counts as a source and sorts last.

    Options:
        budget: output size as a multiple of the corpus size (default 1).
        max_copies: caps each target at this multiple of its source size and redistributes the
            excess. If all sources reach the cap, the output stays below the budget (default 2).
        size: column holding each row's size, with null as 0 (default: word count of `text`).
        seed: seeds tie-breaking between equal sizes and each source's offset (default 0).

    Sources of size 0 are not sampled. Duplicate rows and null ids are sampled like any other row.
    """
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    columns = (
        "row.doc_id",
        "row.source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_size,
    )
    return _sample_copy_counts(docs, weights, **options).select(*columns)


def _sample_copy_counts(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    # Bucket by source, size and hash range so that no window partition holds an entire source.
    bin_bits = settings.get_shuffle_partitions(docs.sparkSession).bit_length()
    bucket_cols = ["stratum", "size", "bin"]
    binned_docs = docs.select(
        F.struct("*").alias("row"),
        _stratum(F.col("source")).alias("stratum"),
        (word_count() if size is None else F.zeroifnull(size).cast("bigint")).alias(
            "size"
        ),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    ).withColumn("bin", F.shiftright("lot", 64 - bin_bits))
    buckets = pin(binned_docs.groupBy(*bucket_cols).count())

    source_sizes = buckets.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = _with_targets(_with_weights(source_sizes, weights), budget, max_copies)
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    targets = pin(
        targets.select(
            "stratum", "source_size", "target", expected_copies.alias("expected")
        )
    )
    buckets = _with_start_offsets(
        lookup_join(buckets, targets, ["stratum"], "size"), seed
    )

    window = Window.partitionBy(*bucket_cols).orderBy(
        "lot", F.xxhash64(F.col("row").cast("string"))
    )
    end_offset = F.col("start") + F.sum("expected").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_copies = F.floor(end_offset) - F.floor(end_offset - F.col("expected"))
    return binned_docs.join(buckets, bucket_cols).withColumn(
        "copies", n_copies.cast("int")
    )


def _stratum(source: Column) -> Column:
    """Encode a source as a non-null string key that preserves sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero")
    weight_array = F.array([F.lit(float(value)) for value in values])
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.array([_stratum(F.lit(name)) for name in weights]), weight_array
        )
        return pin(
            source_sizes.withColumn(
                "weight", F.zeroifnull(F.try_element_at(weight_map, "stratum"))
            )
        )
    weight_index = (F.col("position") % len(values)).cast("int")
    return with_row_index(source_sizes, ["stratum"]).withColumn(
        "weight", F.get(weight_array, weight_index)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target sizes by weight, redistributing the excess from capped sources (water-filling)."""
    max_size = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = max_size <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(max_size, weight * scale))
        scale = next_scale


def _with_start_offsets(buckets: DataFrame, seed: int) -> DataFrame:
    """Add each bucket's cumulative `start` offset within its source, ordered by size and then bin."""

    def sum_preceding(
        value_col: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value_col).over(window)).cast("decimal(30, 12)")

    buckets = buckets.withColumn(
        "length", F.col("count").cast("decimal(15)") * F.col("expected")
    )
    by_size = buckets.groupBy("stratum", "size").agg(F.sum("length").alias("length"))
    base_offsets = by_size.select(
        "stratum", "size", sum_preceding("length", ["stratum"], "size").alias("base")
    )
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(10**9)) / 10**9
    ).cast(_COPIES_TYPE)
    start_offset = (
        random_offset
        + F.col("base")
        + sum_preceding("length", ["stratum", "size"], "bin")
    )
    with_offsets = buckets.join(base_offsets, ["stratum", "size"]).withColumn(
        "start", start_offset
    )
    return with_offsets.drop("count", "length", "base")
