"""Session-level helpers: shared work folders and lineage cuts.

Jobs that must materialise intermediate data (to cut lineage or to make a
result independent of recomputation) write it under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors, so
a lost executor never takes the only copy with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, failing loudly when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; kiln needs a shared folder for "
            "materialised intermediates"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at ``spark.checkpoint.dir`` if not yet done."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/kiln-work/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the shared checkpoint folder) and return it.

    Used where later steps must see exactly one evaluation of ``df``, e.g. when
    row positions derived from a range partitioning are joined back to rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
