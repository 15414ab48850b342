"""Mixing sources to target weights through a tree of budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slidekit.llm.storage import stored
from slidekit.llm.text import SPACES

# Keeps 12 of the 63 bits of the order: 4,096 ranges.
RANGE_SHIFT = 51


def word_count(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    bare = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))
    return F.when(bare == "", 0).otherwise(
        F.length(bare) - F.length(F.translate(bare, " ", "")) + 1).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: int | None = None,
                 weights: DataFrame | None = None, max_epochs: int = 4,
                 power: float = 0.5) -> DataFrame:
    """Shares a token budget among the leaves of a tree.

    ``leaves`` has one row per leaf: the ``levels`` from root to leaf, and ``tokens``.  ``weights``
    has one weight per leaf (``levels`` and ``weight``); a leaf that is missing there, or has a null
    or negative weight, gets nothing.  Without ``weights`` a leaf weighs its tokens to the ``power``: 1
    keeps the natural shares, less favours small leaves.  A node's budget goes to its children by weight.  No leaf takes more than ``max_epochs`` times its
    tokens: what a child cannot take goes to its siblings first, and only what they all cannot take
    returns to the parent's siblings.  Adds ``budget``.  ``total`` is at most what all leaves can take;
    by default it is the number of tokens there are.
    """
    names = [f"_l{i}" for i in range(len(levels))]
    nodes = leaves.select(*[F.col(c).alias(n) for c, n in zip(levels, names, strict=True)],
                          (F.col("tokens") * max_epochs).cast("double").alias("_room"), "tokens")
    if weights is None:
        nodes = nodes.withColumn("_weight", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    else:
        given = weights.select(*[F.col(c).alias("_g" + n) for c, n in zip(levels, names, strict=True)],
                               F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double")
                               .alias("_weight"))
        same = [F.col(n).eqNullSafe(F.col("_g" + n)) for n in names]
        nodes = nodes.join(given, same, "left").drop(*["_g" + n for n in names]) \
            .fillna(0.0, ["_weight"])
    nodes = nodes.withColumn("_room", F.when(F.col("_weight") > 0, F.col("_room")).otherwise(0.0))
    everything = Window.partitionBy(F.lit(0))
    wanted = F.sum("tokens").over(everything) if total is None else F.lit(total)
    nodes = nodes.withColumn("_b0", F.least(wanted.cast("double"), F.sum("_room").over(everything)))
    for depth, name in enumerate(names, 1):
        nodes = _share(nodes, names[:depth - 1], name, f"_b{depth - 1}", f"_b{depth}")
    return nodes.select(*[F.col(n).alias(c) for c, n in zip(levels, names, strict=True)], "tokens",
                        F.floor(F.col(f"_b{len(names)}") + 1e-6).alias("budget"))


def _share(leaves: DataFrame, above: list[str], name: str, budget: str, out: str) -> DataFrame:
    """Splits each parent's budget among its children by weight, up to the room of each child.

    Children fill up in the order of room to weight.  For each, the level is what the earlier ones leave
    per weight of the later ones.  It rises as long as children are full and falls after that, so the
    highest level is the one that all open children share."""
    parent = [F.lit(0), *above]
    child = (leaves.groupBy(*above, name)
             .agg(F.sum("_room").alias("_r"), F.sum("_weight").alias("_w"),
                  F.first(budget).alias("_b")))
    order = Window.partitionBy(*parent).orderBy(
        F.when(F.col("_w") > 0, F.col("_r") / F.col("_w")), name)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_b") - F.coalesce(F.sum("_r").over(earlier), F.lit(0.0))
    level = F.when(F.sum("_w").over(later) > 0, left / F.sum("_w").over(later))
    child = child.withColumn("_level", level)
    common = F.max("_level").over(Window.partitionBy(*parent))
    child = child.withColumn(out, F.coalesce(
        F.least(F.col("_r"), common * F.col("_w")), F.col("_r")))
    keys = [*above, name]
    back = child.select(*[F.col(k).alias("_k" + k) for k in keys], out)
    return leaves.join(back, [F.col(k).eqNullSafe(F.col("_k" + k)) for k in keys]).drop(
        *["_k" + k for k in keys])


def mix_sources(docs: DataFrame, levels: Sequence[str | Column], key: str = "doc_id",
                text: str = "text", total: int | None = None, weights: DataFrame | None = None,
                max_epochs: int = 4, power: float = 0.5, seed: int = 0) -> DataFrame:
    """Chooses documents so that their tokens follow the budgets of :func:`leaf_budgets`.

    Documents of a leaf stand in a seeded order.  A budget of several times the leaf's tokens takes
    the whole leaf that many times; the rest of the budget takes the start of the order, up to the
    document with which it is filled.  Returns the input's columns and ``copies``, how often to read
    the document; those with no copy are left out.  Null levels form leaves of their own.  A document
    without words costs nothing and comes with every epoch of its leaf, and once where its leaf has no
    words at all.

    The order is a hash of the key.  Running sums are taken over ranges of it, and over rows only inside
    the one range where the budget ends, so a leaf that holds most rows is not sorted by one task.
    Rows that repeat a key are taken or left together.
    """
    names = [f"_l{i}" for i in range(len(levels))]
    leaf = [(F.col(c) if isinstance(c, str) else c).cast("string").alias(n)
            for c, n in zip(levels, names, strict=True)]
    order = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(2**63 - 1)).alias("_order")
    sizes = stored(docs.select(*leaf, order, word_count(F.col(text)).alias("tokens")), "mix-sizes")
    sizes = sizes.withColumn("_range", F.shiftright("_order", RANGE_SHIFT))
    ranges = sizes.groupBy(*names, "_range").agg(F.sum("tokens").alias("tokens"))
    if weights is not None:
        weights = weights.select(*[F.col(w).cast("string").alias(n)
                                   for w, n in zip(weights.columns, names, strict=False)], "weight")
    leaves = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, total, weights, max_epochs, power)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1)
    plan = stored(budgets.withColumn("epochs", epochs).select(
        *[F.col(n).alias("k" + n) for n in names], "epochs",
        (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")), "mix-plan")
    same = [F.col(n).eqNullSafe(F.col("k" + n)) for n in names]

    def before(rows: DataFrame, by: Sequence[str], column: str) -> DataFrame:
        """Adds the tokens of a leaf that come before each row."""
        window = Window.partitionBy(*by).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("_before", F.coalesce(F.sum("tokens").over(window), F.lit(0)))

    last = (before(ranges, names, "_range").join(plan, same)
            .filter((F.col("_before") < F.col("rest"))
                    & (F.col("_before") + F.col("tokens") >= F.col("rest")))
            .select(*["k" + n for n in names], F.col("_range").alias("_last"),
                    (F.col("rest") - F.col("_before")).alias("_left")))
    inside = sizes.join(last, [*same, F.col("_range") == F.col("_last")]) \
        .groupBy(*names, "_order", "_left").agg(F.sum("tokens").alias("tokens"))
    ends = (before(inside, names, "_order").filter(F.col("_before") < F.col("_left"))
            .groupBy(*[F.col(n).alias("e" + n) for n in names]).agg(F.max("_order").alias("_end")))
    plan = stored(plan.join(ends, [F.col("k" + n).eqNullSafe(F.col("e" + n)) for n in names], "left")
                  .select(*["k" + n for n in names], "epochs", "_end"), "mix-ends")
    extra = F.when(F.col("_order") <= F.col("_end"), 1).otherwise(0)
    columns = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != "copies"]
    return (docs.select(F.struct("*").alias("_row"), *leaf, order).join(plan, same)
            .withColumn("copies", (F.col("epochs") + extra).cast("long"))
            .filter("copies > 0").select(*columns, "copies"))
