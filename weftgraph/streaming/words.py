"""Structured Streaming word jobs over text files landing in a folder.

Landed files hold rows ``(file_name, arrived_at, line_no, line)``; a
*batch* is every file whose ``arrived_at`` falls in one minute
(``batch_start``).  Tokens are split on single spaces, so repeated spaces
and empty lines give empty words.

``run_word_stream`` drives one streaming query whose ``foreachBatch``
handler is idempotent per micro-batch id: every output it writes for
micro-batch ``N`` lives under a path or partition named by ``N`` or by the
minute, and is overwritten when Spark replays ``N`` after a stop.  With the
checkpoint this gives exactly-once snapshots.  Copies of lines are told by
the ranges of line numbers seen of each file, so what is kept grows with the
files and not with their lines.  Outputs under ``out_dir``:

* ``files/``      -- the line ranges that each micro-batch added;
* ``counts/``     -- per-minute word counts in order of minutes, partitioned by micro-batch id;
* ``snapshots/``  -- top-k per minute, one partition per ``batch_start``;
* ``running/``    -- full running counts after each micro-batch (the
  checkpointed state of the cumulative jobs), one folder per micro-batch;
* ``cumulative/`` -- top-k over everything up to each minute;
* ``sketch/``     -- a bounded mergeable frequency summary per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tokens import single_space_tokens
from ..session import list_subdirs, path_exists, persist

LANDED_SCHEMA = "file_name string, arrived_at timestamp, line_no int, line string"
# Timestamp text format of landed JSON files, with microseconds and zone offset.
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DEFAULT_K = 100
# Landed text taken per micro-batch unless a number of files is given, so small files don't each cost a batch.
BATCH_BYTES = 64 << 20
# Counters kept by the approximate summary: its count error is at most N / (SKETCH_SIZE + 1).
SKETCH_SIZE = 10_000


def deliveries(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream all lines of landed files, however late they land and however old they are.

    A micro-batch takes ``max_files`` files, or else files of ``BATCH_BYTES`` in all.
    """
    reader = (spark.readStream.schema(LANDED_SCHEMA).option("mode", "FAILFAST").option("maxFileAge", "36500d")
              .option("timestampFormat", LANDED_TIMESTAMP_FORMAT))
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).json(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream landed files with each ``(file_name, line_no)`` once; the keys of all lines stay in the query's state."""
    return deliveries(spark, landing_dir, max_files).dropDuplicates(["file_name", "line_no"])


def _key(ts):
    """Epoch seconds of a minute, used as the folder key of per-minute outputs."""
    return F.unix_seconds(ts)


def _start(key):
    return F.timestamp_seconds(key).alias("batch_start")


def minute_counts(lines: DataFrame) -> DataFrame:
    """``(batch_start, word, cnt)``: single-space tokens counted per arrival minute."""
    return (lines.select(F.date_trunc("minute", "arrived_at").alias("batch_start"),
                         F.explode(single_space_tokens("line")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt")))


def ranked(counts: DataFrame, k: int, by: list[str]) -> DataFrame:
    """Top ``k`` rows per ``by`` group by count, ties by word (binary order)."""
    w = Window.partitionBy(*by).orderBy(F.col("cnt").desc(), F.col("word").asc())
    return counts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).drop("__r")


def line_ranges(lines: DataFrame) -> DataFrame:
    """``(file_name, first, last)``: the distinct lines of each file as ranges without gaps."""
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    return (lines.withColumn("run", F.col("line_no") - place).groupBy("file_name", "run")
            .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).drop("run"))


def _count_spans(total: DataFrame, recent: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """``(word, at, until, cnt)``: each word's count so far, and the first and last minute for which it stands.

    Minutes go by their places 0 to n - 1.  A count changes only in minutes that hold the
    word, so there is a row for each of these, not for each minute.
    """
    start = total.select("word", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("cnt"))
    gained = (recent.join(F.broadcast(places), "minute_key").select("word", "at", "cnt").unionByName(start)
              .groupBy("word", "at").agg(F.sum("cnt").alias("cnt")).join(total.withColumnRenamed("cnt", "total"), "word"))
    latest_first = Window.partitionBy("word").orderBy(F.desc("at"))
    later = F.sum("cnt").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    return gained.select("word", "at", (F.coalesce(F.lag("at").over(latest_first), F.lit(n)) - 1).alias("until"),
                         (F.col("total") - F.coalesce(later, F.lit(0))).alias("cnt")).where("cnt > 0")


def _top_at_each(spans: DataFrame, total: DataFrame, k: int) -> DataFrame:
    """``(at, word, cnt)``: the top ``k`` of every minute.

    The k-th count among the words that lead in the end is a lower bound for the k-th
    count of all.  It never falls, so a span that starts below it stays below.
    """
    def each(spans: DataFrame) -> DataFrame:
        return spans.select(F.explode(F.sequence("at", "until")).alias("at"), "word", "cnt")

    leading = total.orderBy(F.desc("cnt"), "word").limit(10 * k).select("word")
    least = F.broadcast(ranked(each(spans.join(F.broadcast(leading), "word", "left_semi")), k, ["at"]).groupBy("at")
                        .agg(F.count("cnt").alias("found"), F.min("cnt").alias("least")).where(F.col("found") == k).drop("found"))

    def within(rows: DataFrame) -> DataFrame:
        return rows.join(least, "at", "left").where("least IS NULL OR cnt >= least").drop("least")

    return ranked(within(each(within(spans))), k, ["at"])


class WordStreamHandler:
    """The ``foreachBatch`` handler; every write is keyed by micro-batch id or minute.

    ``outputs`` names what to keep up to date: any of counts, snapshots, running, cumulative
    and sketch.  Snapshots include counts; cumulative includes counts and running.
    """

    def __init__(self, out_dir: str, k: int = DEFAULT_K, sketch_size: int = SKETCH_SIZE,
                 outputs: tuple[str, ...] = ("snapshots", "cumulative", "sketch")):
        self.out = out_dir.rstrip("/")
        self.k = k
        self.sketch_size = sketch_size
        self.outputs = outputs

    def _finished(self, spark: SparkSession, folder: str, batch_id: int) -> list[str]:
        """The finished ``batch_id=<n>`` folders under ``folder`` with n below ``batch_id``, in order."""
        ids = sorted(int(name.split("=", 1)[1]) for name in list_subdirs(spark, f"{self.out}/{folder}")
                     if name.startswith("batch_id="))
        paths = [f"{self.out}/{folder}/batch_id={n}" for n in ids if n < batch_id]
        return [p for p in paths if path_exists(spark, f"{p}/_SUCCESS")]

    def _previous(self, spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
        """The latest finished folder under ``folder`` before ``batch_id``."""
        paths = self._finished(spark, folder, batch_id)
        return spark.read.parquet(paths[-1]) if paths else None

    def _new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines that no earlier batch held, each once."""
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["file_name", "line_no"])
        earlier = self._finished(spark, "files", batch_id)
        if earlier:
            seen = spark.read.parquet(*earlier).withColumnRenamed("file_name", "seen_name")
            lines = lines.join(seen, (F.col("file_name") == F.col("seen_name")) & F.col("line_no").between(
                F.col("first"), F.col("last")), "left_anti")
        line_ranges(lines).write.mode("overwrite").parquet(f"{self.out}/files/batch_id={batch_id}")
        return lines

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        counts = minute_counts(self._new_lines(batch, batch_id)).select(_key(F.col("batch_start")).alias("minute_key"), "word", "cnt")
        if {"counts", "snapshots", "cumulative"} & set(self.outputs):
            path = f"{self.out}/counts/batch_id={batch_id}"
            # In order of minutes, so that later batches read only the part of each file that they need.
            (counts.repartitionByRange("minute_key", "word").sortWithinPartitions("minute_key")
             .write.mode("overwrite").parquet(path))
            counts = spark.read.schema("minute_key long, word string, cnt long").parquet(path)
            first = counts.agg(F.min("minute_key")).first()[0]
            if first is not None and "snapshots" in self.outputs:
                self._snapshots(spark, counts.select("minute_key").distinct(), batch_id)
            if first is not None and "cumulative" in self.outputs:
                self._cumulative(spark, counts, first, batch_id)
        if "running" in self.outputs and "cumulative" not in self.outputs:
            self._running(spark, counts, batch_id)
        if "sketch" in self.outputs:
            self._sketch(spark, counts, batch_id)

    def _snapshots(self, spark: SparkSession, minutes: DataFrame, batch_id: int) -> None:
        """Top-k of each minute touched, from that minute's counts in all micro-batches so far.

        Counts lie in order of minutes, so of earlier batches only the parts between
        the first and the last touched minute are read.
        """
        first, last = minutes.agg(F.min("minute_key"), F.max("minute_key")).first()
        every = (spark.read.parquet(f"{self.out}/counts")
                 .where((F.col("batch_id") <= batch_id) & F.col("minute_key").between(first, last))
                 .join(minutes, "minute_key", "left_semi")
                 .groupBy("minute_key", "word").agg(F.sum("cnt").alias("cnt")))
        (ranked(every, self.k, ["minute_key"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("minute_key").parquet(f"{self.out}/snapshots"))

    def _running(self, spark: SparkSession, counts: DataFrame, batch_id: int) -> str:
        """Write the running counts of all words, the state of the cumulative jobs; return their folder."""
        added, before = counts.groupBy("word").agg(F.sum("cnt").alias("cnt")), self._previous(spark, "running", batch_id)
        path = f"{self.out}/running/batch_id={batch_id}"
        (added if before is None else added.unionByName(before).groupBy("word").agg(F.sum("cnt").alias("cnt"))
         ).write.mode("overwrite").parquet(path)
        return path

    def _cumulative(self, spark: SparkSession, counts: DataFrame, first: int, batch_id: int) -> None:
        """Running counts as state, and the top-k over everything up to each minute from ``first`` on.

        A late minute changes its own snapshot and all later ones.  Only words of this
        batch gain there, so a new top-k lies within the old one and these words.  A word's
        count up to a minute is its running count less what later minutes hold.
        """
        path = self._running(spark, counts, batch_id)
        recent = (spark.read.parquet(f"{self.out}/counts").where((F.col("batch_id") <= batch_id) & (F.col("minute_key") >= first))
                  .groupBy("minute_key", "word").agg(F.sum("cnt").alias("cnt")))
        minutes = [r[0] for r in recent.select("minute_key").distinct().collect()]
        words = counts.select("word").distinct()
        if any(name.startswith("minute_key=") for name in list_subdirs(spark, f"{self.out}/cumulative")):
            old = spark.read.parquet(f"{self.out}/cumulative")
            last = old.where(F.col("minute_key") < first).agg(F.max("minute_key")).first()[0]
            words = words.union(old.where(F.col("minute_key") >= (first if last is None else last)).select("word")).distinct()
        total = spark.read.parquet(path).join(words, "word", "left_semi")
        places = spark.createDataFrame(list(enumerate(sorted(minutes))), "at long, minute_key long")
        spans = persist(_count_spans(total, recent, places, len(minutes)))
        top = _top_at_each(spans, total, self.k).join(F.broadcast(places), "at").select("minute_key", "word", "cnt")
        written = f"{self.out}/tops/batch_id={batch_id}"  # the snapshots to replace are read above
        top.write.mode("overwrite").parquet(written)
        spans.unpersist()
        (spark.read.parquet(written).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("minute_key").parquet(f"{self.out}/cumulative"))

    def _sketch(self, spark: SparkSession, counts: DataFrame, batch_id: int) -> None:
        """Merge this micro-batch's exact counts into a summary of at most ``sketch_size`` words.

        Merge rule of mergeable frequency summaries: add counts, subtract the
        (size+1)-th largest count from all, keep the positive ones, and add
        the subtracted amount to ``offset``.  Each word's ``cnt + offset`` then
        lies between its true count and true count + N / (size + 1).
        """
        prev = self._previous(spark, "sketch", batch_id)
        batch_words = counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
        if prev is None:
            merged, offset = batch_words, 0
        else:
            offset = prev.where("word IS NULL").first()["offset"]
            merged = (prev.where("word IS NOT NULL").select("word", "cnt").unionByName(batch_words)
                      .groupBy("word").agg(F.sum("cnt").alias("cnt")))
        cut_row = (merged.orderBy(F.col("cnt").desc(), F.col("word").asc())
                   .offset(self.sketch_size).limit(1).collect())
        cut = cut_row[0]["cnt"] if cut_row else 0
        # A row without a word keeps the offset, even where no word survives the cut.
        kept = (merged.select("word", (F.col("cnt") - F.lit(cut)).alias("cnt"))
                .filter(F.col("cnt") > 0)
                .unionByName(spark.createDataFrame([(None, 0)], "word string, cnt long"))
                .withColumn("offset", F.lit(offset + cut).cast("long")))
        kept.write.mode("overwrite").parquet(f"{self.out}/sketch/batch_id={batch_id}")


def run_word_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                    k: int = DEFAULT_K, max_files: int | None = None, timeout: float | None = None,
                    handler: WordStreamHandler | None = None):
    """Process every landed file not yet seen by ``checkpoint`` and stop.

    Uses ``trigger(availableNow=True)``; the same call after new files land
    (or after a stop) resumes from the checkpoint.  Returns the finished query.
    """
    handler = handler or WordStreamHandler(out_dir, k)
    query = (deliveries(spark, landing_dir, max_files).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    if query.exception():
        raise query.exception()
    return query


def batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, word, cnt)`` of each minute on its own, over all micro-batches."""
    return (spark.read.parquet(f"{out_dir}/counts")
            .groupBy("minute_key", "word").agg(F.sum("cnt").alias("cnt"))
            .select(_start(F.col("minute_key")), "word", "cnt"))


def snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, word, cnt)``: the top-k of every minute on its own."""
    return spark.read.parquet(f"{out_dir}/snapshots").select(_start(F.col("minute_key")), "word", "cnt")


def cumulative(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, word, cnt)``: the top-k over everything up to every minute."""
    return spark.read.parquet(f"{out_dir}/cumulative").select(_start(F.col("minute_key")), "word", "cnt")


def _latest_batch(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    ids = [int(n.split("=", 1)[1]) for n in list_subdirs(spark, f"{out_dir}/{folder}") if n.startswith("batch_id=")]
    return spark.read.parquet(f"{out_dir}/{folder}/batch_id={max(ids)}")


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running count of every word after the last micro-batch."""
    return _latest_batch(spark, out_dir, "running").select("word", "cnt")


def approx_top(spark: SparkSession, out_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """At most ``k`` words by upper-bound estimate ``cnt + offset`` from the last summary."""
    sk = _latest_batch(spark, out_dir, "sketch")
    return (sk.where("word IS NOT NULL").select("word", (F.col("cnt") + F.col("offset")).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k))


def run_landing_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                       max_files: int | None = None, timeout: float | None = None):
    """Append every newly landed line to a Parquet table exactly once.

    The file sink and the checkpoint together make the append exactly-once
    across stops and restarts; copies of a ``(file_name, line_no)`` are
    dropped however late they come.
    """
    query = (read_landed(spark, landing_dir, max_files)
             .select("file_name", "line_no", "arrived_at", "line")
             .writeStream.format("parquet").option("path", table_dir)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    if query.exception():
        raise query.exception()
    return query
