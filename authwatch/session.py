"""Where jobs write, how finely hot keys are split, and small file-system
helpers that work on any Hadoop file system (local, HDFS, object stores).

Jobs write under an output root: the session setting `authwatch.output.dir`
when present, else an `authwatch` folder inside the cluster's shared
checkpoint folder (`spark.checkpoint.dir`). Each run writes to a fresh run
folder, so runs never clobber each other.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "authwatch.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Chunk lengths that split a hot key across tasks: seconds of event time for
# trailing counts, arrivals (sequence numbers) for arrival-order counts.
# Size them so a hot key's chunk holds a few million rows; "none" keeps one
# task per key.
TIME_SPLIT_CONF = "authwatch.split.seconds"
ARRIVAL_SPLIT_CONF = "authwatch.split.arrivals"


class _FromSession:
    """Default of a split parameter: read the session setting."""

    def __repr__(self) -> str:
        return "FROM_SESSION"


FROM_SESSION = _FromSession()


def split_setting(spark: SparkSession, name: str, value, default: int | None) -> int | None:
    """`value` unless it is FROM_SESSION; then the session setting `name`,
    else `default`. A chunk length must be a positive integer."""
    if value is FROM_SESSION:
        raw = spark.conf.get(name, None)
        if raw is None or not raw.strip():
            return default
        if raw.strip().lower() == "none":
            return None
        value = int(raw)
    if value is not None and int(value) < 1:
        raise ValueError(f"chunk length must be a positive integer, got {value}")
    return None if value is None else int(value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/authwatch"


def run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder path for one run of job `name` (not created yet)."""
    return f"{(root or output_root(spark)).rstrip('/')}/{name}/{run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Visible data files directly in `folder` with their sizes; {} if absent."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out[status.getPath().toString()] = int(status.getLen())
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def delete_own_files(spark: SparkSession, paths) -> None:
    """Delete files this run wrote itself (callers pass only such paths)."""
    for p in paths:
        fs, hpath = _fs(spark, p)
        fs.delete(hpath, False)
        crc = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), "." + hpath.getName() + ".crc")
        if fs.exists(crc):
            fs.delete(crc, False)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step."""
    fs, hpath = _fs(spark, path)
    fs.createNewFile(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files directly in `folder`, empty ones too."""
    return [path.rsplit("/", 1)[-1] for path in list_data_files(spark, folder)]
