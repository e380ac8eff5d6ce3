"""Reading raw tables and storing derived ones.

Raw tables are Parquet files named after the table inside one source folder.
Derived tables are written under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage; each write
goes to a fresh directory and is only read once Spark's ``_SUCCESS`` marker is
there, so a failed run never leaves a half-written table that later runs read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read a raw table ``name`` from folder ``root``; with a schema, columns are
    read by name as declared (a missing column reads as NULL)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder that derived tables and checkpoints go to.

    Taken from the session's ``spark.checkpoint.dir``. A session started
    without one (a local session, say) uses a folder under the SQL warehouse
    location instead.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_staylake"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``DataFrame.checkpoint()`` has a folder to write to."""
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/_checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    # Surrogate keys are hexadecimal digests, which this codec halves and the default one doesn't.
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def shuffle_files_removed(spark: SparkSession):
    """Lets Spark delete the shuffle files of each table written in this block once the table is
    there. Otherwise they stay until the driver collects garbage, and those of many steps pile up."""
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


class GenerationStore:
    """A table kept as numbered generations: every write goes to a new
    ``gen=NNNNNN`` directory and readers take the newest complete one.

    One writer at a time is assumed. A run that fails before Spark commits the
    ``_SUCCESS`` marker leaves the previous generation as the current one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("gen=")]
        return [n for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def complete_paths(self) -> list[str]:
        """Folders of all complete generations, the newest last."""
        return [f"{self.root}/{name}" for name in self._complete()]

    def latest_path(self) -> str | None:
        return next(reversed(self.complete_paths()), None)

    def read(self, schema=None) -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame) -> DataFrame:
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("gen=")]
        last = max((int(n.split("=", 1)[1]) for n in names), default=0)
        path = f"{self.root}/gen={last + 1:06d}"
        write_parquet(df, path, "errorifexists")
        return self.spark.read.parquet(path)


class BatchVersionedTable:
    """A table rewritten by each micro-batch of a stream: batch N writes the
    whole table as it stands after N to ``batch=N`` (with overwrite), starting
    from the table of the latest earlier batch. A replayed batch therefore
    rewrites its own directory from the same starting point, so replays never
    apply a change twice."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _done(self) -> list[int]:
        ids = []
        for n in list_dirs(self.spark, self.root):
            if n.startswith("batch=") and path_exists(self.spark, f"{self.root}/{n}/_SUCCESS"):
                ids.append(int(n.split("=", 1)[1]))
        return sorted(ids)

    def read_before(self, batch_id: int) -> DataFrame | None:
        earlier = [i for i in self._done() if i < batch_id]
        return self.spark.read.parquet(f"{self.root}/batch={earlier[-1]}") if earlier else None

    def read_latest(self) -> DataFrame | None:
        done = self._done()
        return self.spark.read.parquet(f"{self.root}/batch={done[-1]}") if done else None

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
