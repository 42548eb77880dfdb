"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/quotemill-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately clean up the upstream shuffle files.

    Otherwise the files stay on disk until garbage collection and accumulate during long jobs.
    """
    projected_df = rows.select("*")
    checkpointed_df = materialize(projected_df)
    projected_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_to_storage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for intermediate state in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen
    iterations the estimate is so large that planning stalls. A Parquet scan uses the actual size.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)
