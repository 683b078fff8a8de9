"""Mix the sources of a corpus by temperature.

A source's weight is its share of all tokens to the power of an exponent. 1 keeps
the corpus as it is, 0 gives all sources the same weight, and more than 1 favours
large ones. The exponent is found by bisection, for a wanted entropy of the weights
or for the flattest mixture in which no source repeats more often than a limit. A
wish that no exponent meets is an error.

Each source then gets a budget of tokens and spends it in passes. Every pass is
a new permutation: of blocks of documents, and of the documents in each block. A
document is part of a pass if it begins inside the budget. Blocks keep any source
from being ordered in one task.

Defined cases: a document counts its words and one end token, so an empty or null
text counts one; null sources make one source together with the empty name; rows
that repeat an id are rows like others. Columns of ``docs`` named like the added
ones are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

BLOCK_ROWS = 10_000
STEPS = 20
MOST, TOLERANCE = 64.0, 1e-6


def source_budgets(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """``source``, ``tokens``, ``n_docs``, ``weight``, ``budget`` of every source.

    Give either ``entropy`` (of the weights, in nats) or ``max_repeats`` (passes
    over the most repeated source). Without a ``budget`` of tokens for the whole
    mixture, it is such that the least repeated source is used exactly once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    totals = saved(docs.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_docs")), "sources")
    tokens, least, most = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if tokens is None:
        return totals.withColumns({"weight": F.lit(0.0), "budget": F.lit(0.0)})
    share = F.col("tokens") / F.lit(tokens)

    def measured(exponent: float) -> tuple[float, float, float]:
        """The sum of all powers, the budget and what is to be met: the entropy, or the passes over the smallest source."""
        power = F.pow(share, F.lit(exponent))
        total, logs = totals.agg(F.sum(power), F.sum(power * F.log(share))).first()
        # Above 1 the smallest source is the one that is repeated least.
        whole = budget or tokens * ((most if exponent <= 1 else least) / tokens) ** (1 - exponent) * total
        repeats = whole / tokens * (least / tokens) ** (exponent - 1) / total
        return total, whole, repeats if entropy is None else math.log(total) - exponent * logs / total

    wanted, low, high = max_repeats if entropy is None else entropy, 0.0, 1.0
    while entropy is not None and measured(high)[2] > wanted and high < MOST:
        low, high = high, 2 * high
    if measured(high)[2] > wanted + TOLERANCE or (entropy is not None and measured(0.0)[2] < wanted - TOLERANCE):
        raise ValueError(f"no mixture of these sources has {'an entropy' if entropy is not None else 'repeats'} of {wanted}")
    for _ in range(STEPS):
        middle = (low + high) / 2
        if measured(middle)[2] > wanted:
            low = middle
        else:
            high = middle
    total, whole, _ = measured(high)
    return totals.withColumn("weight", F.pow(share, F.lit(high)) / total).withColumn("budget", F.col("weight") * whole)


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """The mixture of ``docs`` (``doc_id``, ``text``, ``source``): one row per use of a document.

    Adds ``pass`` (from 0) and ``token_offset``, where the document begins among
    the tokens of its source. See ``source_budgets`` for the parameters.
    """
    docs = docs.drop("pass", "token_offset")
    # Numbered names cannot clash with the ones used here.
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns)}
    doc_id, text = names["doc_id"], names["text"]
    rows = docs.toDF(*names.values()).withColumns({
        "key": F.coalesce(names["source"], F.lit("")),
        "tokens": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + 1})
    plan = saved(source_budgets(rows.select(F.col("key").alias("source"), "tokens"), entropy, max_repeats, budget), "mixture")
    plan = plan.select(F.col("source").alias("key"), F.col("tokens").alias("all_tokens"), F.col("budget").alias("token_budget"),
                       F.ceil(F.col("n_docs") / BLOCK_ROWS).alias("blocks"))
    # A budget that equals whole passes may exceed them by a rounding error.
    passes = F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.col("token_budget") / F.col("all_tokens") - 1e-9)).cast("int") - 1)
    used = (rows.join(plan, "key").withColumn("pass", F.explode(passes))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), doc_id, text), "blocks")))
    order = F.xxhash64(F.lit(seed), "pass", "block")
    blocks = (used.groupBy("key", "pass", "block").agg(F.sum("tokens").alias("n"))
              .withColumn("start", F.sum("n").over(Window.partitionBy("key", "pass").orderBy(order, "block")) - F.col("n")))
    inside = Window.partitionBy("key", "pass", "block").orderBy(F.xxhash64(F.lit(seed), "pass", doc_id, text)).rowsBetween(
        Window.unboundedPreceding, -1)
    offset = F.col("pass") * F.col("all_tokens") + F.col("start") + F.col("before")
    return (used.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .join(blocks.drop("n"), ["key", "pass", "block"]).withColumn("token_offset", offset)
            .filter(F.col("token_offset") < F.col("token_budget"))
            .select(*[F.col(name).alias(c) for c, name in names.items()], "pass", "token_offset"))
