"""Session helpers: the shared work folder and lineage cuts.

Iterative jobs (k-means, connected components, community spreading) cut
their lineage after every round so that a lost executor only costs the
current round. Cuts are reliable checkpoints or written tables in the folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and default outputs.

    The folder is ``spark.checkpoint.dir`` of the session. A local session
    without that setting gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="satflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/satflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: write it as a Parquet table in the work
    folder and read it back.

    Unlike an RDD checkpoint, the table read back carries fresh size
    statistics, so plans that join a table with tables derived from itself
    round after round keep small, accurate estimates. The shuffle files that
    led to it are deleted at once; Spark would keep them until the driver
    happens to collect its garbage, and long jobs would fill the disks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "cut")
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Like ``materialize``, with the rows stored in ``parts`` buckets by
    ``key``. Aggregations by that key then leave them where they are, and so
    do joins with rows that are repartitioned alike.

    Only tables of the catalog can have buckets; this one leaves the catalog
    at once and its files stay.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "cut")
    name = f"satflow_cut_{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        df.repartition(parts, key).write.format("parquet").bucketBy(parts, key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the jobs run inside are deleted as soon as each ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
