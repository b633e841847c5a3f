"""Exact duplicate texts by partitioned hash tables that compare complete contents.

1. Every task folds the equal texts of each batch it reads into one
   representative, so a text with millions of copies travels once per batch.
   The rows are written once; only representatives carry their text.
2. Representatives are dealt into buckets by a hash of the text.  A task reads
   its bucket through one open-addressing table keyed by the complete text.
   Once the table has reached its memory budget, texts that it doesn't hold yet
   overflow to a file and are dealt again with another hash, until nothing
   overflows.
3. Rows find their group through their representative, a key that no large group
   shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored
from .tables import plain_text

#: Bytes of text that one hash table holds.
TABLE_BYTES = 48 << 20
#: Stands for a missing id, below all others.
NO_ID = -(1 << 63)
GROUPS = "rep bigint, keep_rep bigint, keep_id bigint, group_size bigint, text string, top_id bigint, copies bigint"


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark one row of each distinct text in a batch, one with the largest id, and drop the others' texts."""
    serial = TaskContext.get().partitionId() << 33
    for batch in batches:
        found = batch.column("text").dictionary_encode()
        group, texts = found.indices.to_numpy(), found.dictionary
        order = np.lexsort((batch.column("id").to_numpy(), group))
        lead = np.zeros(len(group), bool)
        lead[order[np.flatnonzero(np.diff(group[order], append=-1))]] = True
        hashes = pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts], pa.string())
        added = {"text": pc.if_else(pa.array(lead), batch.column("text"), None), "sha": hashes.take(found.indices),
                 "rep": pa.array(serial + group.astype(np.int64)), "lead": pa.array(lead),
                 "copies": pa.array(np.bincount(group, minlength=len(texts))[group].astype(np.int64))}
        serial += len(texts)
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "text"} | added)


def _match_bucket(budget: int):
    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[str, int] = {}
        used, reps, slots, tops, counts = 0, [], [], [], []
        for batch in batches:
            over = []
            for row in batch[["rep", "text", "top_id", "copies"]].itertuples(index=False):
                if (slot := table.get(row.text)) is None:
                    if used > budget:
                        over.append(row)
                        continue
                    slot = table[row.text] = len(table)
                    used += len(row.text)
                reps.append(row.rep)
                slots.append(slot)
                tops.append(row.top_id)
                counts.append(row.copies)
            if over:
                yield pd.DataFrame(over).assign(keep_rep=None, keep_id=None, group_size=None)
        del table
        found = pd.DataFrame({"rep": reps, "slot": slots, "top_id": tops, "copies": counts}, dtype="int64")
        # The row that stays has the largest id; among rows with the same id any one.
        keep = found.sort_values(["slot", "top_id", "rep"]).drop_duplicates("slot", keep="last").set_index("slot")
        total = found.groupby("slot")["copies"].sum()
        found["keep_rep"] = found["slot"].map(keep["rep"])
        found["keep_id"] = found["slot"].map(keep["top_id"])
        found["group_size"] = found["slot"].map(total)
        yield found.drop(columns="slot").assign(text=None)

    return matched


def _groups(leads: DataFrame, table_bytes: int) -> DataFrame:
    """The group of every representative, level by level until no bucket overflows."""
    spark = leads.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found, level = None, 0
    while True:
        size = leads.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(least, 1 + 2 * size // table_bytes)
        dealt = leads.repartition(buckets, F.xxhash64(F.lit(level), "text"))
        matched = stored(dealt.mapInPandas(_match_bucket(table_bytes), GROUPS), "copy-groups")
        done = matched.where(F.col("text").isNull()).select("rep", "keep_rep", "keep_id", "group_size")
        found = done if found is None else found.unionAll(done)
        leads = matched.where(F.col("text").isNotNull()).select("rep", "text", "top_id", "copies")
        if leads.isEmpty():
            return found
        level += 1


def _folded(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, dict]:
    """The rows with equal texts of a batch marked, stored, and how to get the columns of ``docs`` back."""
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), plain_text(text_col).alias("text"),
                       *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)])
    schema = StructType([f for f in rows.schema if f.name != "text"])
    for name, kind in (("text", "string"), ("sha", "string"), ("rep", "long"), ("lead", "boolean"), ("copies", "long")):
        schema = schema.add(name, kind)
    back = {id_col: F.nullif("id", F.lit(NO_ID)), text_col: F.col("text")} | {c: F.col(f"_{i}") for i, c in enumerate(rest)}
    return stored(rows.mapInArrow(_fold_batches, schema), "copy-rows"), back


def _leads(rows: DataFrame) -> DataFrame:
    return rows.where("lead").select("rep", "text", F.col("id").alias("top_id"), "copies")


def group_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """All rows of ``docs`` with their group of equal texts.

    Adds the struct ``copies`` of keep_id (the largest id of the group),
    group_size, kept and text_sha256.  Texts are equal if identical; null counts
    as empty.  Rows that repeat an id and text are copies like any other, and one
    of them is kept.  A row without an id is kept only if all of its group have none.  Only kept rows are sure to carry their text; on others it
    may be null.  Further columns come back unchanged, so ``copies`` is the only
    name that ``docs`` may not hold already.
    """
    rows, back = _folded(docs, id_col, text_col)
    found = rows.drop("copies").join(_groups(_leads(rows), table_bytes), "rep")
    copies = F.struct(F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size",
                      (F.col("lead") & (F.col("rep") == F.col("keep_rep"))).alias("kept"),
                      F.col("sha").alias("text_sha256"))
    return found.select(*[back[c].alias(c) for c in docs.columns], copies.alias("copies"))


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest id.  A null text comes back empty."""
    rows, back = _folded(docs, id_col, text_col)
    # What goes is written first: Spark then knows its size, and texts stay where they are if it is small.
    lost = stored(_groups(_leads(rows), table_bytes).where("rep <> keep_rep").select("rep"), "lost-copies")
    return rows.where("lead").join(lost, "rep", "left_anti").select(*[back[c].alias(c) for c in docs.columns])
