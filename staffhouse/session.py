"""Spark session settings and shared storage locations.

The warehouse jobs cut long lineages by writing intermediate results to the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder is
read from the session; the library never invents a machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit the warehouse jobs: adaptive execution re-plans joins and
# splits skewed partitions at run time, and all time handling is zone-less.
# Batch jobs run without the web UI.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and split settings sized to the data a job reads.

    Aims at partitions of about ``target_partition_bytes`` and at least two
    tasks per core; adaptive execution coalesces what turns out smaller.  For
    100 TB on 8000 cores this gives about 400k shuffle partitions, for a few
    gigabytes on a laptop the core-bound minimum.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * cores, by_size)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "staffhouse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: jobs that write intermediate tables
    need a folder every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the warehouse jobs need a shared "
            "folder for checkpoints and written intermediate tables"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/staffhouse/{purpose}-{uuid.uuid4().hex}"


# Folders written within each open ``temporary_tables`` block, outermost first.
_temporary: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a computation of many steps takes as soon as it can be freed.

    Tables that ``materialize`` writes within the block are removed at its end, except
    those marked ``lasting``.  Shuffle files go after the query that wrote them, not
    when the driver next collects garbage.
    """
    before, folders = spark.conf.get(_DROP_SHUFFLES, None), []
    spark.conf.set(_DROP_SHUFFLES, "true")
    token = _temporary.set((*_temporary.get(), folders))
    try:
        yield
    finally:
        _temporary.reset(token)
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str = "stage", lasting: bool = False) -> DataFrame:
    """Evaluate ``df`` once into a Parquet table in the shared folder.

    Cuts the lineage: later steps read the written table, so a lost executor
    costs a re-read rather than a re-run of the whole plan.  Used where two
    outputs must come from one consistent evaluation (accepted and rejected
    rows) or where a later step needs values fixed by one evaluation.
    A ``lasting`` table outlives the ``temporary_tables`` block it is written in.
    """
    path = new_run_folder(df.sparkSession, purpose)
    blocks = _temporary.get()[:-1] if lasting else _temporary.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Most rows a side may have to be broadcast on a counted bound.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is known to be small.

    ``rows`` is an upper bound on the frame's rows that the caller already
    knows; without one, the frame is counted in its own small job.  Above
    ``max_rows`` the frame is returned unchanged, so the join shuffles both
    sides and adaptive execution handles skew.  Sides whose size grows with
    the data are not passed here: adaptive execution measures them at run
    time and broadcasts them only when they turn out small.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
