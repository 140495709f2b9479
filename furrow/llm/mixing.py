"""Mixing sources to target weights over a tree of groups.

A token budget flows from the root of a tree, such as domain, language and
source, to its leaves by weight. A group that can't use its share leaves the
rest to its siblings first, and only what they can't take either goes to the
siblings of the group above. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import join_hot, materialize

#: Slices of a leaf's random order; only the one that holds the cut is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (the levels and ``capacity``).

    At every level a parent's budget fills its children in proportion to their
    weights, each up to its capacity. A child is full if its capacity per
    weight is below the common level of the others; the highest level that any
    number of full children leaves is the right one.
    """
    nodes = leaves.agg(F.least(F.sum("capacity"), F.lit(float(total))).alias("budget")).withColumn("_at", F.lit(0))
    for depth in range(1, len(levels) + 1):
        above, keys = ["_at", *levels[:depth - 1]], ["_at", *levels[:depth]]
        given = weights.get(levels[depth - 1], {})
        weight = F.lit(given.get("*", 1.0))
        for value, w in given.items():
            if value != "*":
                weight = F.when(F.col(levels[depth - 1]) == value, F.lit(float(w))).otherwise(weight)
        here = leaves.withColumn("_at", F.lit(0)).groupBy(*keys).agg(F.sum("capacity").alias("capacity"))
        here = here.withColumn("weight", weight.cast("double")).where("weight > 0 and capacity > 0").join(nodes, above)
        order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), *keys)
        fuller = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.max("level").over(Window.partitionBy(*above))
        nodes = here.withColumn("level", (F.col("budget") - fuller) / rest).withColumn("level", level).select(
            *keys, F.least("capacity", F.col("weight") * F.col("level")).alias("budget"))
    return leaves.join(nodes.drop("_at"), levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], tokens: Column | None = None,
        total_tokens: int | None = None, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` for the rows that the mixture takes, with
    ``n_tokens`` and ``copies``, and the leaf as struct ``leaf``; these replace
    columns of the same names.

    ``levels`` names the tree's levels from the top, each a column expression;
    null counts as "". ``weights`` gives each level's weights by value, "*" for
    all others (1 if not given). ``tokens`` counts a row's tokens, by default
    the words of ``text``. The budget is ``total_tokens``, by default what the
    table holds. A leaf that needs more than it has is read again, at most
    ``max_epochs`` times. Each epoch has its own order, seeded and set by
    doc_id alone; the last one ends before the row that would pass the budget.
    Rows with the same doc_id are taken or left together. Rows without tokens
    are never taken.
    """
    names = list(levels)
    tokens = word_count(F.col("text")) if tokens is None else tokens
    leaf = F.struct(*[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in levels.items()])
    kept = [c for c in docs.columns if c not in ("leaf", "n_tokens", "copies")]
    marked = docs.select(*kept, leaf.alias("leaf"), tokens.alias("n_tokens"))
    narrow = materialize(marked.select("doc_id", "leaf", "n_tokens").where("n_tokens > 0"), "mix-rows")
    held = materialize(narrow.groupBy("leaf").agg(F.sum("n_tokens").cast("double").alias("held")), "mix-leaves")
    if total_tokens is None:
        total_tokens = held.agg(F.sum("held")).first()[0] or 0
    leaves = held.select("leaf", "leaf.*", "held", (F.col("held") * max_epochs).alias("capacity"))
    plan = share_out(leaves, names, weights, total_tokens)
    # A budget within a millionth of whole epochs means whole epochs.
    epochs = F.floor(F.col("budget") / F.col("held") + 1e-6)
    plan = materialize(plan.select("leaf", "budget", epochs.alias("epochs"), (F.col("budget") - epochs * F.col("held")).alias("rest")), "mix-plan")

    rank = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    rows = join_hot(narrow, plan, "leaf", "inner").where("rest > 0").select("leaf", "rest", "n_tokens", rank.alias("rank"))
    rows = rows.withColumn("slice", F.floor(F.col("rank") / F.lit(2.0**64 / SLICES)))
    slices = rows.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    so_far = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    cut = slices.withColumn("before", so_far - F.col("tokens")).where("before <= rest and before + tokens > rest").select("leaf", "slice", "before")
    last = rows.join(cut, ["leaf", "slice"])
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf", "slice").orderBy("rank"))
    ends = last.withColumn("running", running).groupBy("leaf", "slice").agg(F.min(F.when(F.col("running") > F.col("rest"), F.col("rank"))).alias("end"))
    plan = materialize(plan.join(ends.select("leaf", "end"), "leaf", "left").select("leaf", "epochs", "rest", "end"), "mix-cuts")

    plan = plan.select("leaf", F.struct("epochs", "rest", "end").alias("_plan"))
    taken = join_hot(marked.where("n_tokens > 0"), plan, "leaf", "inner", F.xxhash64("doc_id"))
    rank = F.xxhash64(F.lit(seed), "_plan.epochs", "doc_id")
    partial = (F.col("_plan.rest") > 0) & F.coalesce(rank < F.col("_plan.end"), F.lit(False))
    return taken.withColumn("copies", (F.col("_plan.epochs") + partial.cast("long")).cast("int")).where("copies > 0").select(*kept, "leaf", "n_tokens", "copies")
