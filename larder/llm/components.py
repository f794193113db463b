"""Connected components of a stored graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a long, b long) with the smallest
    vertex it is connected to: one row (node, root) per vertex, but for the
    roots themselves.

    Every round links each vertex's larger neighbours, then its smaller ones,
    to the smallest vertex it knows, until all edges point to a root.  Rounds
    grow with the logarithm of the longest chain.  A round only takes minimums
    per vertex and joins them back, so a vertex with very many neighbours is
    split like any other skewed join; each round is a written table."""
    pairs = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        small = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            low.select("a", F.col("m").alias("b"))
        )
        pairs = written(small.distinct(), "component-edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
