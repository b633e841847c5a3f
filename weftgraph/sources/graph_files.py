"""Reader for binary offsets-and-targets graph files that arrive in blocks.

A file is a row of little-endian 32-bit numbers: a mark, the vertex count n, the link
count m, n offsets and m targets.  Vertex i owns the targets from offset[i] up to the
next offset.  Blocks ``(file_name, block_no, content)`` are parsed in parallel, whatever
their lengths; numbers cut by the end of a block are put together again from their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: First number of every graph file.
MARK = 0xDEADBEEF
#: Targets whose sources are found by one task at a time.
BLOCK = 1 << 20
#: Blocks of a file whose lengths are summed by one task at a time.
BLOCK_RUN = 1 << 16


@dataclass
class GraphFiles:
    vertices: DataFrame
    links: DataFrame
    refused: DataFrame


def _numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(file_name, pos, value, n_bytes)`` of whole numbers, and of the parts of cut ones."""
    for batch in batches:
        for name, start, content in zip(batch["file_name"], batch["start"], batch["content"]):
            data = np.frombuffer(content, np.uint8)
            head = min(-start % 4, len(data))
            whole = (len(data) - head) // 4
            values = data[head:head + 4 * whole].view("<u4").astype(np.int64)
            yield pd.DataFrame({"file_name": name, "pos": (start + head) // 4 + np.arange(whole),
                                "value": values, "n_bytes": 4})
            loose = np.r_[0:head, head + 4 * whole:len(data)]
            at = start + loose
            yield pd.DataFrame({"file_name": name, "pos": at // 4, "n_bytes": 1,
                                "value": data[loose].astype(np.int64) << (8 * (at % 4))})


def _with_starts(blocks: DataFrame) -> DataFrame:
    """Blocks with ``start``, the number of bytes before them in their file."""
    sized = blocks.select("file_name", "block_no", F.length("content").cast("long").alias("n"),
                          F.floor(F.col("block_no") / BLOCK_RUN).alias("run"))
    runs = sized.groupBy("file_name", "run").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("file_name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("file_name", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file_name", "run").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.withColumn("off", F.coalesce(F.sum("n").over(within), F.lit(0))).join(runs, ["file_name", "run"])
    return blocks.join(starts.select("file_name", "block_no", (F.col("base") + F.col("off")).alias("start")),
                       ["file_name", "block_no"])


def read_graph_files(blocks: DataFrame) -> GraphFiles:
    """``vertices (file_name, id)``, ``links (file_name, eid, src, dst)`` and ``refused (file_name, reason)``.

    Repeated blocks count once, and bytes after the last target are ignored.  A file with a wrong
    mark, a missing part, offsets that fall or leave the targets, or a target that is no vertex is
    refused whole, with the first of these reasons.
    """
    blocks = blocks.select("file_name", "block_no", "content").dropDuplicates(["file_name", "block_no"])
    parsed = _with_starts(blocks).select("file_name", "start", "content").mapInPandas(
        _numbers, "file_name string, pos long, value long, n_bytes int")
    cut = parsed.where("n_bytes < 4").groupBy("file_name", "pos").agg(
        F.sum("value").alias("value"), F.sum("n_bytes").alias("n_bytes")).where("n_bytes = 4")
    numbers = stored(parsed.where("n_bytes = 4").select("file_name", "pos", "value")
                     .unionByName(cut.select("file_name", "pos", "value")), "graph-numbers")

    def head(pos: int):
        return F.max(F.when(F.col("pos") == pos, F.col("value")))

    heads = stored(blocks.select("file_name").distinct().join(
        numbers.groupBy("file_name").agg(head(0).alias("mark"), head(1).alias("n"), head(2).alias("m"),
                                         F.count("pos").alias("found")), "file_name", "left"), "graph-heads")
    broken = (F.when(F.col("mark").isNull() | (F.col("mark") != MARK), "wrong mark")
              .when(F.col("m").isNull() | (F.col("found") < 3 + F.col("n") + F.col("m")), "missing part"))
    heads = heads.withColumn("reason", broken)
    body = (numbers.where("pos >= 3").join(heads.where("reason IS NULL").select("file_name", "n", "m"), "file_name")
            .withColumn("i", F.col("pos") - 3).where("i < n + m"))
    # an offset starts its vertex before the target at the same place; of equal offsets the last vertex owns it
    is_offset = F.col("i") < F.col("n")
    events = body.select("file_name", "n", "m", is_offset.alias("is_offset"), "value",
                         F.when(is_offset, F.col("value")).otherwise(F.col("i") - F.col("n")).alias("at"),
                         F.when(is_offset, F.col("i")).alias("vertex")).withColumn("run", F.floor(F.col("at") / BLOCK))
    tops = events.groupBy("file_name", "run").agg(F.max("vertex").alias("top"))
    earlier = Window.partitionBy("file_name").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("file_name", "run", F.max("top").over(earlier).alias("carried"))
    upto = (Window.partitionBy("file_name", "run").orderBy("at", F.col("is_offset").desc(), "vertex")
            .rowsBetween(Window.unboundedPreceding, 0))
    owned = stored(events.join(tops, ["file_name", "run"])
                   .withColumn("src", F.greatest(F.max("vertex").over(upto), "carried")), "graph-links")
    # a vertex below an earlier one at a smaller offset, or a target before any offset, shows wrong offsets
    wrong = (F.when(F.col("is_offset") & ((F.col("value") > F.col("m")) | (F.col("src") != F.col("vertex"))), "wrong offset")
             .when(~F.col("is_offset") & F.col("src").isNull(), "wrong offset")
             .when(~F.col("is_offset") & (F.col("value") >= F.col("n")), "wrong target"))
    faults = owned.groupBy("file_name").agg(F.min(wrong).alias("fault"))
    heads = stored(heads.join(faults, "file_name", "left").withColumn("reason", F.coalesce("reason", "fault")), "graph-heads")
    good = heads.where("reason IS NULL").select("file_name")
    return GraphFiles(
        vertices=numbers.join(heads.where("reason IS NULL").select("file_name", "n"), "file_name")
        .where("pos >= 3 AND pos < 3 + n").select("file_name", (F.col("pos") - 3).alias("id")),
        links=owned.where("NOT is_offset").join(good, "file_name", "left_semi")
        .select("file_name", F.col("at").alias("eid"), "src", F.col("value").alias("dst")),
        refused=heads.where("reason IS NOT NULL").select("file_name", "reason"))
