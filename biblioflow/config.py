"""Where jobs keep their outputs, and size-checked join hints.

Outputs that must outlive a task (reports, stored tables, stream
checkpoints) go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets
a fresh folder of its own; a cluster session without it is refused,
because a machine-local folder would not be seen by other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows a side may have to be broadcast by
#: :func:`broadcast_if_small`.  At a few dozen bytes per row this keeps the
#: broadcast well under Spark's default 8 GiB limit and executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="biblioflow-")
    spark.sparkContext.setCheckpointDir(folder)
    # Spark adds a folder of its own; later calls find the same one.
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of ``job`` over the tables in ``data_dir``.

    Running the job again replaces what it wrote there before.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/biblioflow/jobs/{digest}/{job}"


def stream_dir(spark: SparkSession, job: str, *tables: DataFrame) -> str:
    """Folder of a stream job over stored ``tables``, the same for every call while they grow.

    A stream resumes by the names of the files it has read, so tables whose
    first file was replaced get a new folder and are read from the start.
    """
    jvm, firsts = spark._jvm, []
    for table in tables:
        for first in sorted(table.inputFiles())[:1]:
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(first))
            status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
            firsts.append(f"{first} {status.getLen()} {status.getModificationTime()}")
    digest = hashlib.sha1("\n".join(firsts).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/biblioflow/streams/{digest}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (stream checkpoints, sinks)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/biblioflow/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as first stored at ``path``: later calls read what a complete earlier one wrote."""
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting runs a job, so use this on inputs that are already cheap to
    count (aggregates, stored tables).  Without the hint Spark picks a
    shuffle join, and adaptive execution may still broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
