"""Session helpers: defaults for a local session, and where jobs write.

Jobs never invent storage locations on their own. Tables go under the folder
named by the setting ``spark.cinespark.output.dir``; when it is unset they go
under ``spark.sql.warehouse.dir``. On a cluster, either must be shared storage.
Checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``;
only when that is unset (local runs, tests) do we set one of our own.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cinespark.output.dir"
#: The same setting for code that sets it on a session; spark-submit passes on only names that start with "spark.".
SESSION_OUTPUT_DIR_KEY = "cinespark.output.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "cinespark", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get(SESSION_OUTPUT_DIR_KEY, None)
    if root:
        check_shared(root, spark.sparkContext.master)
        return root
    # Spark puts "file:" before a warehouse that is named by a plain path, as one on a shared mount is.
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "cinespark")


def check_shared(folder: str, master: str) -> None:
    """Refuses a folder that is named as local to each machine when the session runs on several."""
    if folder.startswith("file:") and not master.startswith("local"):
        raise ValueError(f"{folder} is local to each machine; set {OUTPUT_DIR_KEY} to a folder that all of them share")


def table_path(spark: SparkSession, name: str) -> str:
    return posixpath.join(output_root(spark), name)


def source_tag(base_dir: str) -> str:
    """A short stable tag of a source folder, so tables kept across runs (keyed
    tables, stream sinks) never mix rows of different sources."""
    import hashlib
    name = posixpath.basename(base_dir.rstrip("/")) or "root"
    return f"{name}-{hashlib.sha1(base_dir.encode()).hexdigest()[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        configured = posixpath.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stream_checkpoint(spark: SparkSession, name: str, sink: str | None = None) -> str:
    """Checkpoint location of one streaming query, stable across sessions.

    ``SparkContext.getCheckpointDir`` adds a fresh folder per context, which
    would make a new session restart a stream from its first offset while its
    sink still holds the earlier batches. Stream checkpoints therefore sit
    directly under the configured ``spark.checkpoint.dir`` (or under the output
    root when none is configured). When the sink path is given it is part of
    the location, so a checkpoint only ever pairs with the sink it wrote to.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    base = configured or posixpath.join(output_root(spark), "_checkpoints")
    if sink is not None:
        import hashlib
        name = f"{name}-{hashlib.sha1(sink.encode()).hexdigest()[:12]}"
    return posixpath.join(base, "cinespark-streams", name)


def run_id() -> str:
    return uuid.uuid4().hex[:12]
