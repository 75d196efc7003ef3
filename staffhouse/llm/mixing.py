"""Mixes sources to weights between their natural shares and equal ones.

A source's weight is its share of all tokens raised to an exponent, and normalised.
The exponent goes down from one, which lifts small sources, until the mixture is as
even as asked for or a source would be repeated too often.  The weights are then
realised in passes: each pass over a source reads its blocks in a new order, and the
last pass stops when the source's budget is spent.  The largest source is read once,
so no document is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.session import broadcast_if_small, materialize

BYTES_PER_TOKEN = 4
BLOCKS = 1024
# Exponents that one job looks at: it halves the interval four times.
_PROBES = 16


def source_tokens(documents: DataFrame) -> DataFrame:
    """Estimated tokens of each source, from the UTF-8 bytes of its texts."""
    tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    return documents.groupBy("source").agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("long").alias("tokens"))


def mixing_exponent(sources: DataFrame, evenness: float, most_passes: float) -> float:
    """The largest exponent from 0 to 1 at which one of the two limits is met, else 0.

    ``evenness`` is the entropy of the weights over its maximum.  ``sources`` may be
    of any length: each job brings back only sums.
    """
    share = F.col("tokens") / F.col("_all")
    shares = sources.where("tokens > 0").crossJoin(F.broadcast(sources.agg(F.sum("tokens").alias("_all"))))
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * k / _PROBES for k in range(_PROBES + 1)]
        sums = shares.agg(
            F.count(F.lit(1)).alias("n"),
            (F.max(F.log(share)) - F.min(F.log(share))).alias("spread"),
            *[F.sum(F.pow(share, F.lit(x))).alias(f"z{k}") for k, x in enumerate(tried)],
            *[F.sum(F.pow(share, F.lit(x)) * F.log(share)).alias(f"l{k}") for k, x in enumerate(tried)],
        ).first()
        if sums["n"] < 2:
            return 1.0

        def met(k: int, sums=sums, tried=tried) -> bool:
            entropy = math.log(sums[f"z{k}"]) - tried[k] * sums[f"l{k}"] / sums[f"z{k}"]
            passes = math.exp((1 - tried[k]) * sums["spread"])
            return entropy >= evenness * math.log(sums["n"]) or passes >= most_passes

        best = max((k for k in range(_PROBES + 1) if met(k)), default=0)
        if best == _PROBES or not met(best):
            return tried[best]
        low, high = tried[best], tried[best + 1]
    return low


def mixing_plan(documents: DataFrame, evenness: float, most_passes: float, seed: int) -> DataFrame:
    """The blocks of each pass: source, block, pass, place (0 to 1 in the source's reading), weight."""
    blocks = materialize(
        documents.groupBy("source", _block(seed).alias("block")).agg(
            F.coalesce(F.sum(F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)), F.lit(0)).alias("tokens")
        ),
        "blocks",
    )
    sources = materialize(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources, evenness, most_passes)
    positive = F.when(F.col("tokens") > 0, F.col("tokens"))
    totals = sources.agg(
        F.max("tokens").alias("_most"), F.sum(F.pow(positive, F.lit(exponent))).alias("_sum")
    )
    wanted = sources.crossJoin(F.broadcast(totals)).select(
        F.col("source").alias("_source"),
        F.col("tokens").alias("_tokens"),
        F.coalesce(F.pow(positive / F.col("_most"), F.lit(exponent - 1)), F.lit(1.0)).alias("passes"),
        F.coalesce(F.pow(positive, F.lit(exponent)) / F.col("_sum"), F.lit(0.0)).alias("weight"),
    )
    # A pass that rounding alone calls for is none.
    passes = F.explode(F.sequence(F.lit(1), F.ceil(F.col("passes") - 1e-6).cast("int")))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    budget = F.least(F.lit(1.0), F.col("passes") - F.col("pass") + 1) * F.col("_tokens")
    whole = F.col("pass") <= F.col("passes") + 1e-6
    return (
        blocks.join(wanted, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pass", passes)
        .withColumns(
            {
                "_read": F.sum("tokens").over(order),
                "_turn": F.row_number().over(order),
                "_blocks": F.count(F.lit(1)).over(Window.partitionBy("source", "pass")),
            }
        )
        .where(whole | (F.col("_read") <= budget))
        .select(
            F.col("source").alias("_source"),
            F.col("block").alias("_block"),
            "pass",
            ((F.col("pass") - 1 + (F.col("_turn") - 1) / F.col("_blocks")) / F.col("passes")).alias("_begin"),
            (1 / (F.col("_blocks") * F.col("passes"))).alias("_width"),
            "weight",
        )
    )


def _block(seed: int, doc_id: str = "doc_id"):
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS))


def mix_sources(
    documents: DataFrame, evenness: float = 0.95, most_passes: float = 4.0, seed: int = 11
) -> DataFrame:
    """Repeat documents so that sources have their target weights.

    ``documents`` needs doc_id, source and text.  Returns its columns with pass (from 1),
    position (0 to 1: sorted by it, the sources are mixed throughout) and weight, which
    replace columns so named.  Every row comes at least once.  A source's part of the
    result is off its weight by one block at most.  A null source is one more source;
    a source without any text is read once.
    """
    plan = materialize(mixing_plan(documents, evenness, most_passes, seed), "mixture")
    plan = broadcast_if_small(plan, max_rows=100_000).alias("_mixture")
    kept = [
        F.col(f"_documents.`{name}`") for name in documents.columns if name not in ("pass", "position", "weight")
    ]
    own = {name: F.col(f"_mixture.{name}") for name in plan.columns}
    # Within a block, documents come in another order in each pass.
    drawn = F.xxhash64("_documents.doc_id", own["pass"], F.lit(seed))
    inside = F.pmod(drawn, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return documents.alias("_documents").join(
        plan,
        F.col("_documents.source").eqNullSafe(own["_source"])
        & (_block(seed, "_documents.doc_id") == own["_block"]),
    ).select(
        *kept,
        own["pass"].alias("pass"),
        (own["_begin"] + inside * own["_width"]).alias("position"),
        own["weight"].alias("weight"),
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """The order in which training reads all documents, mixed to nearly even source weights."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(documents).select("doc_id", "source", "pass", "position", "weight")
