"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its token share raised to an exponent: 1 keeps the natural proportions and 0 weights
all sources equally. Tokens are whitespace-separated words. A null source is treated as a source of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from titlemill.llm.rows import annotate, unique_column_name
from titlemill.llm.words import WHITE_SPACE, word_count
from titlemill.operators.joins import broadcast_if_small
from titlemill.sources.scratch import ScratchTable

# A single aggregation evaluates every midpoint that this many bisection steps could visit.
_BISECTIONS_PER_PASS = 5
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class Mixture:
    """The result of mixing: the selected ``exponent``, the source ``weights`` and the sampled ``rows``.

    ``weights`` has ``source``, ``tokens``, ``weight`` (summing to 1), ``quota`` in tokens and ``epochs``.
    ``rows`` has the input schema and one row per sample. ``schedule`` adds each sample's 0-based ``epoch`` and its
    ``position``. Ordering by position interleaves the sources in proportion to their weights.
    """

    exponent: float
    weights: DataFrame
    rows: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.999,
    max_epochs: float = 2.0,
    budget: float = 1.0,
    blocks_per_source: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample ``budget`` times the corpus's token count, flattening the source distribution.

    The exponent is lowered from 1 until the weights reach ``target_entropy``, as a fraction of the entropy of
    uniform weights, or until the smallest source would be repeated more than ``max_epochs`` times.

    Each source is hashed into ``blocks_per_source`` blocks. Every epoch samples them in a new random order, until
    the source's quota is met to the nearest block. Only block totals are shuffled, so a source of any size
    contributes at most ``blocks_per_source`` rows to a task.

    Null and empty texts have zero tokens and are sampled with their block. Sources without tokens get no weight
    and are excluded. Duplicate rows are all counted, and are sampled together. Ids may be null or duplicated.
    """
    if (
        not 0 <= target_entropy <= 1
        or not 0 < budget <= max_epochs
        or blocks_per_source < 1
    ):
        raise ValueError(
            "need 0 <= target_entropy <= 1, 0 < budget <= max_epochs and at least one block per source"
        )
    doc_hash = xxhash64(lit(seed), id_column, text_column)
    block = struct(
        col(source_column).alias("source"),
        pmod(doc_hash, lit(blocks_per_source)).alias("number"),
    )
    token_counts = docs.select(
        block.alias("block"), word_count(col(text_column), WHITE_SPACE).alias("tokens")
    )
    blocks = ScratchTable(
        token_counts.groupBy("block").agg(F.sum("tokens").alias("block_tokens")),
        "blocks",
    )
    totals = (
        blocks.rows.groupBy("block.source")
        .agg(F.sum("block_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    sources = ScratchTable(
        totals, "sources", total=F.sum("tokens"), smallest=F.min("tokens")
    )

    exponent = _bisect_exponent(sources, target_entropy, max_epochs / budget)
    weights = ScratchTable(
        _compute_source_weights(sources, exponent, budget), "weights"
    )
    sampled_blocks = ScratchTable(
        _sample_blocks(blocks.rows, broadcast_if_small(weights), seed), "draws"
    )

    sample_column = unique_column_name(docs, "draw")
    sample = col(sample_column)
    sampled = annotate(
        docs,
        block,
        sampled_blocks,
        lambda match: {sample_column: explode(match["draws"])},
    )
    jitter = xxhash64(doc_hash, sample["epoch"]) / 2.0**64 + 0.5
    schedule = sampled.withColumns(
        {
            "epoch": sample["epoch"],
            "position": sample["start"] + jitter * sample["width"],
        }
    )
    return Mixture(
        exponent,
        weights.rows,
        sampled.drop(sample_column),
        schedule.drop(sample_column),
    )


def _bisect_exponent(
    sources: ScratchTable, target_entropy: float, max_upsampling: float
) -> float:
    """Find the smallest exponent that exceeds neither ``target_entropy`` nor ``max_upsampling`` for any source."""
    if sources.count < 2:
        return 1.0
    total_tokens = sources.measures["total"]
    min_tokens = sources.measures["smallest"]
    exponent = col("exponent")
    share = col("tokens") / total_tokens
    normalizer = F.sum(F.pow(share, exponent))
    entropy = (
        log(normalizer)
        - exponent * F.sum(F.pow(share, exponent) * log(share)) / normalizer
    )
    upsampling = F.pow(lit(min_tokens / total_tokens), exponent - 1) / normalizer
    exceeds_limits = (entropy > target_entropy * math.log(sources.count) + 1e-12) | (
        upsampling > max_upsampling
    )

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        midpoints = lit([low + (high - low) * step / steps for step in range(1, steps)])
        evaluated = (
            sources.rows.withColumn("exponent", explode(midpoints))
            .groupBy("exponent")
            .agg(exceeds_limits)
        )
        exceeds_limits_at = dict(evaluated.collect())
        for _ in range(_BISECTIONS_PER_PASS):
            middle = (low + high) / 2
            low, high = (middle, high) if exceeds_limits_at[middle] else (low, middle)
    return high


def _compute_source_weights(
    sources: ScratchTable, exponent: float, budget: float
) -> DataFrame:
    raw_weight = F.pow("tokens", lit(exponent))
    weight = raw_weight / lit(sources.rows.agg(F.sum(raw_weight)).first()[0])
    quota = F.round(weight * budget * (sources.measures["total"] or 0)).cast("long")
    return sources.rows.withColumns(
        {"weight": weight, "quota": quota, "epochs": quota / col("tokens")}
    )


def _sample_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return each sampled ``block`` with its ``draws``: the epoch and the interval of the source's quota it fills."""
    size = col("block_tokens")
    quota = col("quota")
    candidates = blocks.join(
        weights.filter(quota > 0), col("block.source").eqNullSafe(col("source"))
    )
    candidates = candidates.withColumn(
        "epoch", explode(sequence(lit(0), ceil("epochs").cast("int") - 1))
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", "block"), "block"
    )
    start = col("epoch") * col("tokens") + F.sum(size).over(epoch_window) - size
    sampled = candidates.withColumn("start", start).filter(
        col("start") + size / 2 <= quota
    )
    sample = struct(
        "epoch", (col("start") / quota).alias("start"), (size / quota).alias("width")
    )
    return sampled.groupBy("block").agg(collect_list(sample).alias("draws"))
