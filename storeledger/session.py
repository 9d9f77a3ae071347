"""Spark session settings and the shared storage location for stored layers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (coalescing
# small shuffles and splitting skewed join partitions at run time).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "storeledger",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


# Feeds and layer tables have narrow rows that compress to 5 to 10 bytes.  Read in
# Spark's usual splits, one task would group or sort over 20 million of them,
# more than fit its memory.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
MOST_SPLIT_BYTES = 8 << 20

# Shuffled, such rows compress to about 20 bytes and take about five times that in
# memory.  A partition is the least that a task can sort, so with a fixed number of them
# large feeds would spill.
SHUFFLED_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MOST_SHUFFLED_BYTES = 16 << 20
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FEED_BYTES_A_PARTITION = 4 << 20


def _bound_bytes(spark: SparkSession, setting: str, most: int) -> None:
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", spark.conf.get(setting).strip().lower()).groups()
    if int(number) << 10 * " kmgt".index(unit or " ") > most:
        spark.conf.set(setting, str(most))


def bound_splits(spark: SparkSession) -> None:
    """Scan files in splits of at most 8 MB, unless the session asks for smaller ones."""
    _bound_bytes(spark, SPLIT_SETTING, MOST_SPLIT_BYTES)


def bound_shuffles(spark: SparkSession, feed_path: str) -> None:
    """Shuffle the rows of a feed in partitions that can be sorted in memory, however large the feed is.

    The session's number of partitions is raised if it is too small, and never lowered.
    """
    _bound_bytes(spark, SHUFFLED_SETTING, MOST_SHUFFLED_BYTES)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(feed_path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = files.getContentSummary(folder).getLength() // FEED_BYTES_A_PARTITION
    # The number that Spark starts from if it may join small partitions; if not, it uses the plain one.
    joins = all(spark.conf.get(s) == "true" for s in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"))
    setting = PARTITIONS_SETTING if joins else "spark.sql.shuffle.partitions"
    if wanted > int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(setting, str(wanted))


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored layer tables, checkpoints and run state.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only when neither is set in a local
    session, as in tests, a fresh folder is created and registered as the
    checkpoint directory; a cluster session without the setting is an error,
    since a machine-local folder is not shared by executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="storeledger-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as a table in the shared storage folder and read it back.

    Cuts the lineage of an intermediate result that several later actions
    read, computing it exactly once (a plain checkpoint of an uncached plan
    computes it twice).  The folder is new for every call and lives where
    every executor can read it, so a lost executor only re-reads files.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"tmp-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a table that is read only inside the ``with`` block.

    Its folder is removed at the end, so whatever is made from it must be
    stored by then.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"tmp-{name}")
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_folder(spark, path)
