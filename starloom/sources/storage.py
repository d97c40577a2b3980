"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write tables without an explicit destination use
a fresh folder under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  When the session names none, a session
on one machine gets a new local folder; on a cluster that is an error, since
its machines do not see each other's folders.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def is_single_machine(master: str) -> bool:
    """Whether a Spark master runs everything in one process."""
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not is_single_machine(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root (not created)."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared root and read it back:
    one pass (an eager ``checkpoint`` computes its input twice), and the
    result is a plain scan with no lineage behind it."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *jobs: Callable) -> list:
    """Run jobs that don't wait for each other at the same time, and return
    their results in order.  Small tables leave most of a cluster idle when
    they are written one after another.  The first job to fail raises."""
    shared_root(spark)  # set once, before several jobs ask for it
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def _version_names(spark: SparkSession, path: str, complete: str = "") -> list[str]:
    """Version folders under ``path``, oldest first; with ``complete``, only
    those that hold this file."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*")
    system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in system.globStatus(pattern))
    file = lambda name: spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/{complete}")
    return [n for n in names if not complete or system.exists(file(n))]


def latest_version(spark: SparkSession, path: str, complete: str = "_SUCCESS") -> str | None:
    """The folder of a stored table's newest complete version, if any.  A
    version counts once its file ``complete`` exists, which is written last,
    so a writer that stops half way leaves the version before in force."""
    names = _version_names(spark, path, complete)
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version, past all that exist, complete or not."""
    names = _version_names(spark, path)
    number = int(names[-1].removeprefix("version-")) + 1 if names else 1
    return f"{path.rstrip('/')}/version-{number:09d}"
