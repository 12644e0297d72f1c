"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job reads more than once is written there, so a lost executor costs only its
running tasks and never the work that came before.
"""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import SettingsError
from cohortrisk.sources import filesystem

_CHECKPOINT_FOLDER_LOCK = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which may be left unset only in local mode."""
    sc = spark.sparkContext
    with _CHECKPOINT_FOLDER_LOCK:
        current_folder = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="cohortrisk-")
        if not current_folder:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/cohortrisk/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, to be deleted on application exit."""
    folder = new_folder_path(spark, "scratch")
    fs, path = filesystem.locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint. Best suited to DataFrames that are read in full."""
    get_checkpoint_folder(df.sparkSession)
    # New expression IDs allow joining the result back to its source DataFrame. Spark otherwise
    # fails to resolve that self-join when adaptive query execution is disabled.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_with_total(
    df: DataFrame, amount: Column | int = 1
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the sum of ``amount`` (the row count by default)."""
    df = checkpoint(df)
    return df, df.agg(F.sum(F.lit(amount))).first()[0] or 0


def checkpoint_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame whose size does not grow with the input, such as the strata.

    The result is coalesced to one partition, so further aggregations need no shuffle.
    """
    return checkpoint(df).coalesce(1)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet files that are deleted on application exit.

    This costs more than a checkpoint, but downstream reads benefit from column pruning and from
    partition pruning on the ``partition_by`` columns.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(folder, mode="append", partitionBy=partition_by or None)
    return spark.read.schema(df.schema).parquet(folder)
