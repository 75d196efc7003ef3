"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.session import materialize


def _stars(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Every link of ``centre`` beside the smallest node of its neighbourhood.

    The minimum is aggregated before the shuffle, and the join's skewed side can
    be split, so a node with very many links is no task's burden.
    """
    least = links.groupBy(F.col(centre).alias("_centre")).agg(F.min(other).alias("_least"))
    return links.join(least, F.col(centre) == F.col("_centre")).withColumn(
        "_least", F.least("_least", centre)
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count(F.lit(1)), F.expr("coalesce(bit_xor(xxhash64(node, root)), 0)")).first()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) of every linked node, root being its component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest node around it, then gathers its smaller ones
    there.  Paths shorten by half or more each time.  A root itself has no row.
    """
    ordered = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    links = materialize(ordered.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("root", "node"))
        large = (
            _stars(both, "node", "root")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("_least").alias("root"))
            .distinct()
        )
        small = _stars(large, "node", "root")
        links = materialize(
            small.select("node", F.col("_least").alias("root"))
            .union(small.select("root", "_least"))
            .where("node != root")
            .distinct(),
            "links",
        )
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links
