"""Generic vertex-centric steps: send a value along edges and combine it.

``aggregate_messages`` is the one primitive behind PageRank, searches,
label propagation and peeling: join the state of active sources to their
edges, evaluate a caller-given column expression per edge, and combine the
values per receiving vertex with a caller-given aggregate.  The combine is a
``groupBy().agg``, so Spark aggregates partially before the shuffle and a
hub that receives a tenth of all messages costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import PreparedEdges, prepare_edges

AggFn = Callable[[Column], Column]


def _state_as_source(state: DataFrame) -> DataFrame:
    """Rename ``id`` to ``src`` and every other column ``c`` to ``src_c``."""
    return state.select(F.col("id").alias("src"),
                        *[F.col(c).alias(f"src_{c}") for c in state.columns if c != "id"])


def edge_messages(edges: PreparedEdges | DataFrame, state: DataFrame, messages: dict[str, Column],
                  active: DataFrame | None = None, to: str = "dst") -> DataFrame:
    """Uncombined messages ``(id, <name>...)``: one row per edge with an active source.

    ``state`` is ``(id, ...)``; inside the message expressions its columns
    are visible as ``src_<name>`` and the edge's own columns by their names.
    Hot sources (see ``prepare_edges``) meet a broadcast copy of their state
    rows, bounded in size, while ordinary sources use a shuffle join against
    edges already partitioned by source.
    """
    if active is not None:
        state = state.join(active.select("id"), "id", "left_semi")
    senders = _state_as_source(state)
    if not isinstance(edges, PreparedEdges):
        edges = PreparedEdges(cold=edges, hot=None, hot_ids=None)
    parts = [edges.cold.join(senders, "src", "inner")]
    if edges.hot is not None:
        hot_senders = senders.join(F.broadcast(edges.hot_ids), "src", "left_semi")
        parts.append(edges.hot.join(F.broadcast(hot_senders), "src", "inner"))
    out = None
    for part in parts:
        m = part.select(F.col(to).alias("id"), *[e.alias(n) for n, e in messages.items()])
        out = m if out is None else out.unionByName(m)
    return out


def aggregate_messages(edges: PreparedEdges | DataFrame, state: DataFrame, message: Column,
                       agg: AggFn | str = "sum", active: DataFrame | None = None,
                       to: str = "dst", value: str = "value") -> DataFrame:
    """Combine ``message`` per receiving vertex over edges whose source is active.

    ``active``, an ``(id)`` frontier, restricts the senders (a semi join).
    ``to`` names the edge column that receives (``dst`` or ``src``).
    Returns ``(id, value)`` with a row only for vertices that received at
    least one message.
    """
    agg_fn = getattr(F, agg) if isinstance(agg, str) else agg
    msgs = edge_messages(edges, state, {"__msg": message}, active=active, to=to)
    return msgs.groupBy("id").agg(agg_fn(F.col("__msg")).alias(value))


def aggregate_vertices(state: DataFrame, expr: Column, active: DataFrame | None = None,
                       value: str = "value") -> DataFrame:
    """One row: the sum of ``expr`` over all vertices of ``state`` or the active ones."""
    if active is not None:
        state = state.join(active.select("id"), "id", "left_semi")
    return state.agg(F.sum(expr).alias(value))


__all__ = ["aggregate_messages", "aggregate_vertices", "edge_messages", "prepare_edges", "PreparedEdges"]
