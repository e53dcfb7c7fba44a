"""Mix sources to target weights by budgets that run down a tree.

The corpus is a tree: domains hold languages, languages hold sources. A token
budget is split at each node by the weights of its children. A child that can't
use its share, even when its documents are repeated as often as allowed, leaves
the rest to its siblings; only what a whole subtree can't use goes to the
siblings of its ancestors. Each source then takes whole passes over its documents
and the start of one more pass, in an order seeded for that pass.

Only the tree and one cut-off per source leave the documents' tasks, so no source
is too large, and documents are never moved.

Nulls: null levels are nodes like any other; a null text has no tokens. Repeated
rows count each and are taken alike. A source without tokens takes no part. An
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaderwatch.llm.storage import stored

SEED = 17
#: Slices of a pass; only the slice where the budget ends is sorted.
SLICE_BITS = 14


def matched(rows: DataFrame, nodes: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their node; levels are equal if both are null."""
    for n in names:
        nodes = nodes.withColumnRenamed(n, f"node_{n}")
    test = reduce(and_, [F.col(n).eqNullSafe(F.col(f"node_{n}")) for n in names])
    return rows.join(nodes, test, how).drop(*[f"node_{n}" for n in names])


def shared_budget(siblings: Window, budget: Column, weight: Column, most: Column) -> Column:
    """A child's part of its parent's budget: by weight, but never over ``most``.

    Children are taken from the one that is full first. One is full if its part
    of what the earlier ones left reaches its limit; the others share the rest.
    """
    order = siblings.orderBy(most / weight, weight, most)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(budget - F.coalesce(F.sum(most).over(earlier), F.lit(0.0)), F.lit(0.0))
    level = left / F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return F.struct(level.alias("level"), (most <= level * weight).alias("full"))


def budgets(leaves: DataFrame, weights: dict[str, Column], budget: float, max_epochs: int) -> DataFrame:
    """The leaves (level columns, tokens) with their ``budget`` of tokens."""
    names: list[str] = []
    parents = None
    for name, weight in weights.items():
        nodes = leaves.groupBy(*names, name).agg(F.sum("tokens").cast("double").alias("tokens"))
        if parents is None:
            nodes = nodes.withColumn("given", F.lit(float(budget)))
        else:
            nodes = matched(nodes, parents, names)
        siblings, most = Window.partitionBy(*(names or [F.lit(0)])), F.col("tokens") * max_epochs
        nodes = nodes.withColumn("weight", weight).withColumn("part", shared_budget(
            siblings, F.col("given"), F.col("weight"), most))
        level = F.max(F.when(~F.col("part.full"), F.col("part.level"))).over(siblings)
        names.append(name)
        parents = nodes.select(*names, "tokens", F.when(F.col("part.full"), most)
                               .otherwise(level * F.col("weight")).alias("given"))
        if len(names) < len(weights):
            parents = parents.drop("tokens")
    return parents.withColumnRenamed("given", "budget")


def order_in_pass(doc_id: Column, epoch: Column) -> Column:
    """A document's place in a seeded pass, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), epoch, doc_id), 1)


def cutoffs(docs: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    """Leaves with ``epochs``, their whole passes, and ``cutoff``, the last place taken in one more.

    ``docs`` has doc_id, the level columns and tokens.
    """
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9)) \
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    leaves = stored(leaves, "leaf-budgets")
    placed = matched(docs, leaves.select(*names, "epochs", "rest"), names).select(
        *names, "tokens", "rest", order_in_pass(F.col("doc_id"), F.col("epochs")).alias("place")) \
        .withColumn("slice", F.shiftright("place", 63 - SLICE_BITS))
    slices = placed.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*names).orderBy("slice"))
    last = slices.withColumn("before", upto - F.col("held")).filter("before < rest and before + held >= rest") \
        .select(*names, "slice", "before")
    within = matched(placed, stored(last, "last-slices"), [*names, "slice"])
    earlier = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)) + F.col("tokens") / 2
    # The document in which the budget ends is taken if more than half of it fits.
    taken = within.withColumn("taken", F.when(middle <= F.col("rest"), F.col("place"))
                              .otherwise(F.shiftleft("slice", 63 - SLICE_BITS) - 1)) \
        .groupBy(*names).agg(F.max("taken").alias("cutoff"))
    return matched(leaves, taken, names, "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-1)))


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mixture(docs: DataFrame, weights: dict[str, Column], budget: float | None = None,
            max_epochs: int = 4) -> DataFrame:
    """The leaves of the tree with their budgets, whole passes and cut-offs.

    ``docs`` has doc_id, text and a column for each level. ``weights`` names the
    levels from the top and gives each node's weight among its siblings, as an
    expression over the level columns so far and the node's ``tokens``. ``budget``
    is in tokens; by default it is the size of the corpus.
    """
    names = list(weights)
    sized = stored(docs.select("doc_id", *names, words_in(F.col("text")).alias("tokens")), "document-tokens")
    leaves = stored(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = budgets(leaves, weights, total if budget is None else budget, max_epochs)
    return stored(cutoffs(sized, given, names), "mixture")


def with_copies(docs: DataFrame, mixed: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with ``copies``: how often each document is taken, 0 included."""
    extra = F.when(order_in_pass(F.col("doc_id"), F.col("epochs")) <= F.col("cutoff"), 1).otherwise(0)
    taken = F.coalesce(F.col("epochs") + extra, F.lit(0)).cast("long")
    return matched(docs, mixed.select(*names, "epochs", "cutoff"), names, "left") \
        .withColumn("copies", taken).drop("epochs", "cutoff")
