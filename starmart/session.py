"""Session helpers: durable scratch space and the size checks behind broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes that the values of a dimension may take and still be broadcast to every task.
BROADCAST_BYTES = 32 * 1024 * 1024


# Session settings every plan of this package relies on.
#  - Constraint propagation derives every combination of inferred constraints
#    through column aliases; over the wide typed projections of the store
#    tables (20 to 40 cast columns) it takes minutes and gigabytes of driver
#    memory to plan, while the filters it would add are already explicit.
#  - Adaptive execution re-plans joins and partition counts from runtime sizes
#    and splits skewed shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to the session (idempotent) and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Bytes a range-partitioned (not adaptively coalesced) shuffle partition should hold.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Spark's stand-in for a source whose size it does not know is near 2**63.
UNKNOWN_BYTES = 1 << 60


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partition count for an explicit range shuffle of ``df``.

    Explicit counts are not adjusted by adaptive execution, so the count comes
    from the sizes of the sources that ``df`` reads, with the session's shuffle
    partitions as the floor.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except (AttributeError, ValueError, Py4JError):
        # No JVM plan to ask (for example a Spark Connect session).
        return floor
    return max(floor, -(-sum(s for s in sizes if s < UNKNOWN_BYTES) // target_bytes))


# Bytes of stored, compressed rows that one task compares or sorts.
TASK_BYTES = 8 * 1024 * 1024


def repartition_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``df`` hashed on ``columns``; more tasks than the session sets share a large one, so that none needs much memory."""
    tasks = range_partitions(df, TASK_BYTES)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *columns)
    return df.repartition(*columns)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder is read from ``spark.checkpoint.dir``.  Only a session on a
    local master may fall back to a fresh temporary folder, because there the
    local disk is the only storage every task shares.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="starmart-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's files."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/starmart-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its values take at most ``limit`` bytes.

    They are summed in one small job over the dimension; when the side is too
    large it is returned unmarked and the join falls back to a shuffle join.
    """
    row = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            row = row + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
