"""Daily payments per account and card, kept exact over streams of payments.

Payments arrive late, out of order, and more than once.  Spark's own state drops the
copies and holds the running sums, both under the query's checkpoint, so a stopped run
goes on where it was.  Copies may come at any time after the payment, so the state keeps
every distinct payment; for many payments set the session's state store to RocksDB,
which keeps it on disk.

Each micro-batch writes the sums that it changed to a folder named by its number and
overwrites that folder if Spark replays it.  ``latest_flows`` reads the newest sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYMENT_SCHEMA = ("source_id bigint, target_id bigint, timestamp bigint, amt double, strategy_name string, "
                  "trade_no bigint, buscode string, other string")
#: Sums of amounts are decimal, so that they don't depend on the order of arrival.
AMOUNT = "decimal(38,6)"


def payment_stream(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """Stream the payments of a Parquet table, at most ``max_files`` new files at a time, however old they are."""
    return (spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", "36500d").parquet(path))


def daily_flows(payments: DataFrame) -> DataFrame:
    """``(id, day, sent, received, sent_sum, received_sum)`` of distinct payments, for tables and streams alike.

    A payment belongs to the UTC day of its timestamp.  One to oneself counts on both
    sides.  Null amounts add nothing; a missing id or timestamp leaves out that side.
    """
    sides = F.explode(F.array(F.struct(F.col("source_id").alias("id"), F.lit(True).alias("out")),
                              F.struct(F.col("target_id").alias("id"), F.lit(False).alias("out")))).alias("side")
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int")).alias("day")
    rows = payments.select(sides, day, F.col("amt").cast(AMOUNT).alias("amt")).select("side.*", "day", "amt")
    zero = F.lit(0).cast(AMOUNT)
    return (rows.where("id IS NOT NULL AND day IS NOT NULL").groupBy("id", "day")
            .agg(F.count_if("out").alias("sent"), F.count_if(~F.col("out")).alias("received"),
                 F.sum(F.when(F.col("out"), F.coalesce("amt", zero)).otherwise(zero)).alias("sent_sum"),
                 F.sum(F.when(~F.col("out"), F.coalesce("amt", zero)).otherwise(zero)).alias("received_sum")))


def run_flow_stream(tables: dict[str, DataFrame], out_dir: str, checkpoint: str) -> None:
    """Take in all payments that have arrived and stop; the next run goes on from ``checkpoint``.

    ``tables`` names each stream of payments.  Rows equal in every column are one payment
    only within one table.
    """
    payments = None
    for name, stream in tables.items():
        named = stream.withColumn("table", F.lit(name))
        payments = named if payments is None else payments.unionByName(named)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch}")

    query = (daily_flows(payments.dropDuplicates()).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(id, day, sent, received, sent_amt, received_amt)`` as of the last micro-batch."""
    sums = F.struct("sent", "received", "sent_sum", "received_sum")
    newest = spark.read.parquet(out_dir).groupBy("id", "day").agg(F.max_by(sums, "batch").alias("s"))
    return newest.select("id", "day", "s.sent", "s.received", F.round("s.sent_sum", 2).cast("double").alias("sent_amt"),
                         F.round("s.received_sum", 2).cast("double").alias("received_amt"))
