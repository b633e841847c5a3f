"""Mix sources to target weights by entropy balancing.

Each source has a target number of words.  Of all document rates that reach it,
entropy balancing takes those that stray least from 1: rates tilted exponentially
by document size, ``min(cap, exp(tilt * size))``.  The tilt solves a convex dual
problem of one variable per source.  Newton steps over the whole table, one
aggregation each, find all tilts at once.  A document's size and source fix its
rate, so the steps run on counts per size, not on documents.

Rates become whole copies by systematic rounding along the sizes of a bounded
random block of documents, which keeps each block's words near their target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tables import WORD, plain_text

#: Documents whose copies are rounded together.
BLOCK = 1000
#: Newton steps, each safeguarded by a bracket, so the answer is exact to a hair long before the last.
STEPS, STEPS_PER_JOB = 24, 6


def source_targets(sizes: DataFrame, weights: list[float], cap: float) -> DataFrame:
    """``(source, source_size, target)`` from the words of each source.

    Sources in code-point order, null last, take turns at ``weights`` and share all
    words by weight.  No target exceeds ``cap`` times its source; the excess is
    shared again by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # Sources fill up in the order of cap * size / weight; a source is full while the level reaches it.
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
             ) / F.sum("weight").over(onward)
    levels = weighted.withColumn("level", level).withColumn(
        "full", F.col("level") * F.col("weight") >= cap * F.col("source_size"))
    # Only the first source that isn't full has the right level: those before it are full, and none after it is.
    levels = levels.withColumn("nr", F.row_number().over(filled))
    rest = F.min(F.when(~F.col("full"), F.struct("nr", "level"))).over(everyone)["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), cap * F.col("source_size").cast("double"))
                         .otherwise(rest * F.col("weight")).alias("target"))


def _rate(cap: float, size: Column | str = "size") -> Column:
    return F.least(F.lit(cap), F.exp(F.least(F.col("tilt") * F.col(size) / F.col("scale"), F.lit(50.0))))


def _tilts(cells: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with the tilt of each source, in units of its largest document."""
    state = stored(cells.groupBy("source").agg(F.max("size").cast("double").alias("scale"))
                   .join(targets, F.expr("source <=> source_"))
                   .select("source", "source_size", "target", "scale", F.lit(0.0).alias("tilt"),
                           F.lit(-1e6).alias("low"), F.lit(1e6).alias("high")), "tilts")
    held = cells.withColumnRenamed("source", "source_")
    for _ in range(STEPS // STEPS_PER_JOB):
        for _ in range(STEPS_PER_JOB):
            words = F.col("n") * F.col("size")
            rate = _rate(cap)
            keys = ["source", "source_size", "target", "scale", "tilt", "low", "high"]
            sums = (held.join(state, F.expr("source <=> source_")).groupBy(*keys)
                    .agg(F.sum(words * rate).alias("got"),
                         F.sum(F.when(rate < cap, words * rate * F.col("size") / F.col("scale"))).alias("slope")))
            short = F.col("got") < F.col("target")
            moved = sums.withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low"))).withColumn(
                "high", F.when(short, F.col("high")).otherwise(F.col("tilt")))
            step = F.col("tilt") + (F.col("target") - F.col("got")) / F.col("slope")
            # Outside the bracket, or where all documents are at the cap, the step halves the bracket or doubles the tilt.
            safe = F.when(F.col("high") >= 1e6, F.greatest(F.lit(1.0), 2 * F.col("tilt"))).when(
                F.col("low") <= -1e6, F.least(F.lit(-1.0), 2 * F.col("tilt"))).otherwise((F.col("low") + F.col("high")) / 2)
            inside = step.isNotNull() & (step > F.col("low")) & (step < F.col("high")) & (F.abs(step - F.col("tilt")) < 20)
            state = moved.withColumn("tilt", F.when(F.col("got") == F.col("target"), F.col("tilt"))
                                     .when(inside, step).otherwise(safe)).select(*keys)
        state = stored(state, "tilts")
    return state


def mix_sources(docs: DataFrame, weights: list[float], *, cap: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``(id, size, source_size, target, copies, taken)``.

    ``size`` counts a text's words, 0 for null; ``taken`` is copies times size.  No
    document is taken more than ``cap`` times.  Documents without words have one
    copy.  A null source is a source of its own.  Reruns give the same copies, which
    depend on ids, sizes and sources alone; rows that repeat an id are rounded one
    by one.  Other columns are not read.
    """
    text = plain_text(text_col)
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "sizes")
    cells = stored(rows.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(per_source.select("source", "source_size"), weights, cap)
    tilts = _tilts(cells, targets.withColumnRenamed("source", "source_"), cap)
    known = stored(per_source.withColumnRenamed("source", "source_").join(
        tilts.drop("source_size"), F.expr("source <=> source_"), "left")
        .select("source_", "source_size", "documents", F.coalesce("target", F.lit(0.0)).alias("target"), "tilt", "scale"),
        "source-tilts")
    block = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("documents") / BLOCK))
    rated = (rows.join(known, F.expr("source <=> source_")).withColumn("block", block)
             .withColumn("rate", F.when(F.col("target") >= cap * F.col("source_size"), F.lit(float(cap)))
                         .otherwise(_rate(cap))))
    # Large documents first: what rounding leaves over at the end is then a fraction of a small one.
    order = Window.partitionBy("source", "block").orderBy(F.desc("size"), F.xxhash64("id"), "id")
    upto = F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copies = F.floor(upto + 0.5) - F.floor(upto - F.col("rate") + 0.5)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.least(F.lit(cap), copies)).cast("long")
    return (rated.withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, weights: list[float], *, cap: int = 3, id_col: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each row once per copy.

    Rows that repeat an id all follow the one taken least; rows without an id stay once.
    """
    taken = mix_sources(docs, weights, cap=cap, id_col=id_col).select(id_col, "copies").where("copies <> 1")
    # Written first, so that Spark knows its size: texts stay where they are if it is small.
    taken = stored(taken.groupBy(id_col).agg(F.min("copies").alias("_copies")), "copies-taken")
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int"))).alias("_copy")
    return docs.join(taken, id_col, "left").select(*[F.col(f"`{c}`") for c in docs.columns], times).drop("_copy")
