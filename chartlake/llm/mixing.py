"""Mixing sources to target weights by temperature, in DataFrame operations alone.

The weight of a source is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are), divided by the sum. The exponent is the one at which the weights
reach a wanted entropy, unless a small source would then be repeated too often: then it is the
smallest one that keeps to the limit on repetitions. Both are found by bisection.

The weights are realised in passes over the documents. A source that is due 2.3 passes gives
every document twice and, in a third pass, whole blocks of documents in the order of a
permutation until its budget is spent; documents of the last, cut block follow in hashed order.

Null sources form a source of their own. Null and empty texts count no tokens; they stay in
every whole pass. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from chartlake.session import checkpoint_dir

#: Documents of a block, about. The running sums inside a source go over blocks, not documents.
BLOCK_DOCUMENTS = 1000


def token_count(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def _bisect(low: float, high: float, check, rounds: int = 8) -> float:
    """The smallest exponent that passes `check`, which maps a list of exponents to booleans, false then true.

    Each round asks for 15 exponents at once and so settles four steps of the bisection.
    """
    for _ in range(rounds):
        asked = [low + (high - low) * k / 16 for k in range(1, 16)]
        passed = [*check(asked), True]
        first = passed.index(True)
        low, high = ([low, *asked])[first], ([*asked, high])[first]
    return high


def find_exponent(sources: DataFrame, entropy_share: float, most_passes: float) -> float:
    """The exponent for a table of sources and their tokens.

    entropy_share: the wanted entropy as a share of the greatest possible one, which equal weights
    have. most_passes: how often a source may be repeated for each pass over the least repeated one.
    A corpus whose own entropy is above the target stays as it is.
    """
    full = sources.where("tokens > 0")
    total = full.agg(F.sum("tokens").alias("t"), F.count("*").alias("n"), F.min("tokens").alias("a"), F.max("tokens").alias("b")).first()
    if not total["n"] or total["n"] == 1 or total["a"] == total["b"]:
        return 1.0
    share = F.col("tokens") / F.lit(float(total["t"]))
    target = entropy_share * math.log(total["n"])

    def flat_enough(exponents: list[float]) -> list[bool]:
        """Entropy of normalised weights p^a / z: log z - a * sum(p^a log p) / z."""
        sums = full.agg(
            *(F.sum(F.pow(share, F.lit(a))).alias(f"z{i}") for i, a in enumerate(exponents)),
            *(F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"s{i}") for i, a in enumerate(exponents)),
        ).first()
        return [math.log(sums[f"z{i}"]) - a * sums[f"s{i}"] / sums[f"z{i}"] < target for i, a in enumerate(exponents)]

    by_entropy = 1.0 if not flat_enough([1.0])[0] else _bisect(0.0, 1.0, flat_enough)
    # Passes are proportional to share^(a - 1), so the smallest source gets the most of them.
    spread = math.log(total["b"] / total["a"])
    by_passes = _bisect(0.0, 1.0, lambda exponents: [(1 - a) * spread <= math.log(most_passes) for a in exponents])
    return max(by_entropy, by_passes)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
    entropy_share: float = 0.95, most_passes: float = 4.0, budget_tokens: int | None = None,
) -> DataFrame:
    """The documents with `mix`, a struct of tokens, weight, passes due, copies and the last pass's block.

    copies says how often the document belongs into the mixture; documents with none stay in the
    result, so that the caller decides. Without a budget the mixture is as large as it must be for
    every source to appear whole at least once.
    """
    checkpoint_dir(docs.sparkSession)
    row = docs.withColumn("mix", F.struct(
        token_count(text).alias("tokens"), F.col(source).cast("string").alias("source"),
        F.xxhash64(F.col(doc_id), F.lit(101)).alias("draw"),
    ))
    narrow = row.select("mix")
    sources = (
        narrow.groupBy(F.col("mix.source").alias("source"))
        .agg(F.sum("mix.tokens").alias("tokens"), F.count("*").alias("documents"))
        .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).cast("long")).checkpoint()
    )
    exponent = find_exponent(sources, entropy_share, most_passes)
    total = sources.agg(F.sum("tokens").alias("t")).first()["t"] or 1
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(total)), F.lit(exponent))).otherwise(0.0)
    parts = sources.withColumn("raised", raised).agg(
        F.sum("raised").alias("z"), F.max(F.when(F.col("raised") > 0, F.col("tokens") / F.col("raised"))).alias("full")
    ).first()
    size = parts["z"] or 1.0
    budget = float(budget_tokens) if budget_tokens is not None else (parts["full"] or 0.0) * size
    sources = (
        sources.withColumn("weight", raised / F.lit(size))
        .withColumn("due", F.round(F.col("weight") * F.lit(budget)).cast("long"))
        .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("due") / F.col("tokens"))).otherwise(1).cast("int"))
        .withColumn("rest", F.when(F.col("tokens") > 0, F.col("due") % F.col("tokens")).otherwise(0).cast("long"))
    )

    # The last pass: blocks in a hashed order take their turn until the rest is spent. Its cut is
    # the block that spends it, and the share of that block's documents that still belong.
    def order(block: Column, source: Column) -> Column:
        return F.xxhash64(block, source, F.lit(7))

    def with_source(frame: DataFrame, table: DataFrame) -> DataFrame:
        """Joins the row of each document's source; more sources than a broadcast should hold are joined by a shuffle."""
        return frame.join(F.broadcast(table) if few else table, F.col("mix.source").eqNullSafe(F.col("_s.source")), "left")

    few = sources.count() <= 10_000
    block = F.pmod(F.col("mix.draw"), F.col("_s.blocks"))
    ordered = Window.partitionBy("source").orderBy(order(F.col("block"), F.col("source")), "block")
    cuts = (
        with_source(narrow, sources.where("rest > 0").select(F.struct("source", "blocks", "rest").alias("_s"))).where("_s is not null")
        .groupBy(F.col("mix.source").alias("source"), block.alias("block"), F.col("_s.rest").alias("rest")).agg(F.sum("mix.tokens").alias("tokens"))
        .withColumn("spent", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("spent") >= F.col("rest")) & (F.col("spent") - F.col("tokens") < F.col("rest")))
        .select(
            F.col("source").alias("_source"), order(F.col("block"), F.col("source")).alias("cut"),
            ((F.col("rest") - F.col("spent") + F.col("tokens")) / F.col("tokens")).alias("share"),
        )
    )
    final = (
        sources.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select(F.struct("source", "blocks", "weight", "whole", "cut", "share").alias("_s")).checkpoint()
    )
    turn = order(block, F.col("mix.source"))
    draw = F.pmod(F.xxhash64(F.col("mix.draw"), F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    in_last = (turn < F.col("_s.cut")) | (turn == F.col("_s.cut")) & (draw < F.col("_s.share"))
    return with_source(row, final).withColumn("mix", F.struct(
        F.col("mix.tokens").alias("tokens"), F.col("_s.weight").alias("weight"),
        (F.col("_s.whole") + F.coalesce(in_last, F.lit(False)).cast("int")).alias("copies"), block.alias("block"),
    )).drop("_s")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mixture holds of a document, without the `mix` column."""
    return mixed.where("mix.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix", "_copy")
