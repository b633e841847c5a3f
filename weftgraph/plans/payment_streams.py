"""Streaming jobs over the payment tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..streaming import flows

#: New files of each table taken in one micro-batch.
FILES_PER_BATCH = 1_000


def stream_account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How much did every account and card send and receive on each day?"""
    root = scratch_path(spark, "account-flows")
    # A stream takes a folder or a pattern but no single file; the braces make a pattern that fits either kind of table.
    tables = {name: flows.payment_stream(spark, f"{folder}/{{{name}}}.parquet", FILES_PER_BATCH)
              for name in ("transfers", "card_payments")}
    flows.run_flow_stream(tables, f"{root}/out", f"{root}/checkpoint")
    return flows.latest_flows(spark, f"{root}/out")


STREAM_ACCOUNT_FLOWS_SQL = """
WITH p AS (SELECT DISTINCT *, 't' AS kind FROM transfers UNION ALL SELECT DISTINCT *, 'c' FROM card_payments),
s AS (SELECT source_id AS id, "timestamp" AS t, amt, 1 AS o FROM p UNION ALL SELECT target_id, "timestamp", amt, 0 FROM p)
SELECT id, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS day,
       CAST(sum(o) AS BIGINT) AS sent, CAST(sum(1 - o) AS BIGINT) AS received,
       CAST(round(coalesce(sum(CAST(amt AS DECIMAL(38, 6))) FILTER (o = 1), 0), 2) AS DOUBLE) AS sent_amt,
       CAST(round(coalesce(sum(CAST(amt AS DECIMAL(38, 6))) FILTER (o = 0), 0), 2) AS DOUBLE) AS received_amt
FROM s WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
"""
