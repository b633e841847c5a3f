"""Session construction and durable intermediate storage.

Iterative jobs (PageRank, searches, peeling) cut their lineage by writing
state to the shared folder named by ``spark.checkpoint.dir``.  That folder
must be reachable from every executor (HDFS, S3, a shared mount), so a lost
executor never loses finished rounds.  Nothing here ever uses
``localCheckpoint``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "weftgraph",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings the library expects.

    AQE stays on so Spark coalesces small shuffle partitions, splits skewed
    join partitions and turns joins into broadcasts only after measuring the
    real size of a side.  ``checkpoint_dir`` is applied only when the cluster
    does not already name one.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        return conf_dir or current
    chosen = conf_dir or fallback
    if not chosen:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(chosen)
    return chosen


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder under which the library writes durable state."""
    root = ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def run_key(*parts) -> str:
    """A short stable key for a job run, from its inputs and parameters."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/weftgraph/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, without lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out.stored_at = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the folders that ``stored`` wrote for these tables, once nothing will read them again.

    Only frames that ``stored`` returned itself name a folder; others are left alone.
    """
    for table in tables:
        path = table.__dict__.pop("stored_at", None)
        if path:
            files = _FS(table.sparkSession, path)
            files.fs.delete(files._root, True)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate result, spilling to disk when memory is short."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and drop its lineage.

    ``df`` is cached while the checkpoint is written so it is computed once;
    ``previous`` (the state this one replaces) is released afterwards.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = persist(df)
    out = df.checkpoint(eager=True)
    df.unpersist()
    if previous is not None:
        previous.unpersist()
    return out


class _FS:
    """Minimal Hadoop file-system access, so paths work on HDFS, S3 and local disk."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(path)
        self.fs = self._root.getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory()]


def files_version(spark: SparkSession, path: str) -> str:
    """A key of a table's content: the name, size and change time of each of its files."""
    files, found = _FS(spark, path), []
    each = files.fs.listFiles(files._root, True)
    while each.hasNext():
        status = each.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return run_key(*sorted(found))


def report(spark: SparkSession, job: str, counts: DataFrame) -> None:
    """Keep the counts ``(name, value)`` that a job found, for ``last_report``."""
    (counts.select(F.col("name").cast("string"), F.col("value").cast("long"), F.current_timestamp().alias("at"))
     .write.mode("append").parquet(f"{checkpoint_root(spark)}/weftgraph/reports/{job}"))


def last_report(spark: SparkSession, job: str) -> dict[str, int]:
    """The counts of the job's latest run under this checkpoint folder."""
    rows = spark.read.parquet(f"{checkpoint_root(spark)}/weftgraph/reports/{job}")
    latest = rows.agg(F.max("at")).first()[0]
    return {r["name"]: r["value"] for r in rows.where(F.col("at") == F.lit(latest)).collect()}


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    return _FS(spark, path).list_dirs(path)


class RoundStore:
    """Per-round state written as Parquet so a stopped job resumes.

    Each finished round lands in ``<folder>/round=<n>``; a round counts as
    finished only when Spark's ``_SUCCESS`` marker exists.  Reading a round
    back gives a plan with no lineage to earlier rounds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _round_path(self, n: int) -> str:
        return f"{self.folder}/round={n:06d}"

    def latest(self) -> int | None:
        done = []
        for name in list_subdirs(self.spark, self.folder):
            if name.startswith("round="):
                n = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self._round_path(n)}/_SUCCESS"):
                    done.append(n)
        return max(done) if done else None

    def save(self, n: int, df: DataFrame) -> DataFrame:
        path = self._round_path(n)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def load(self, n: int) -> DataFrame:
        return self.spark.read.parquet(self._round_path(n))


def round_store(spark: SparkSession, job: str, *key_parts) -> RoundStore:
    """The resumable store for ``job`` run on the inputs named by ``key_parts``."""
    return RoundStore(spark, f"{checkpoint_root(spark)}/weftgraph/{job}-{run_key(*key_parts)}")
