"""The shared folder for checkpoints and intermediate files, named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from demand_signals.sources.files import Location

_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch folder. If none is configured, only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = root or _temporary_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return Location(spark, root)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new, unique path under the scratch folder."""
    return scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``checkpoint`` for large tables and iterative state.

    A checkpoint inherits its plan's size estimate, and self-joins square that estimate on every iteration
    until query planning stalls. A Parquet table's estimate comes from its file sizes instead.
    """
    folder = scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _temporary_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="demand-signals-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
