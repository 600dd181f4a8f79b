"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from retailcycle.sources.warehouse import shared_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new, not yet existing folder below the shared checkpoint folder."""
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Names of the folders that :func:`saved` made in this run.
_written: set[str] = set()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: cuts the lineage, survives lost executors
    and, unlike a checkpoint, gives the planner the true size for its choice of join."""
    path = new_folder(df.sparkSession, name)
    _written.add(path.rsplit("/", 1)[1])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` wrote in this run, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if folder.rsplit("/", 1)[1] in _written:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if tables:
        release_shuffles(tables[0].sparkSession)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now, so that the steps of a long job do not add up on disk.

    Otherwise it does so when the driver's memory is next cleaned.
    """
    # First the references that Python holds, then what only they kept alive.
    gc.collect()
    for _ in range(2):
        spark._jvm.System.gc()
