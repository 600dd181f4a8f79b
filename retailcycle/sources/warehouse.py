"""Where jobs write their tables, and how a re-run replaces them.

Every job run writes each table to a new folder ``<root>/<database>/<table>/<run>``
and then points the catalog table ``<database>.<table>`` at that folder.  A
re-run therefore replaces what readers see without appending and without
deleting anything: earlier runs stay on storage until an operator's retention
policy removes them.

The root is the session setting ``spark.retailcycle.warehouse.dir`` when it is
set, otherwise a folder inside the shared ``spark.checkpoint.dir`` of the
cluster.  Intermediate results that must be cut from their lineage go to the
checkpoint folder through ``DataFrame.checkpoint``.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailcycle.sources.tables import CSV_FORMAT, CSV_READING, read_csv

WAREHOUSE_CONF = "spark.retailcycle.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
DEFAULT_DATABASE = "retailcycle"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured if only the setting names it.

    A session without any ``spark.checkpoint.dir`` gets a fresh temporary folder
    only when it runs in local mode (tests, laptops); on a cluster the setting is
    required, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailcycle-checkpoints-"))
    else:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for job outputs (see the module docstring)."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    base = configured or shared_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/retailcycle-warehouse"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Unlike a checkpoint it forgets how its rows were dealt to tasks, so a join deals them
    anew and Spark can split the partition of a key with very many rows.
    """
    path = f"{shared_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns_of(schema: StructType) -> str:
    """Columns as ``CREATE TABLE`` takes them."""
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStore:
    """Writes the tables of one job run and publishes them in the catalog."""

    spark: SparkSession
    database: str = DEFAULT_DATABASE
    root: str | None = None
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = warehouse_root(self.spark)
        self.root = self.root.rstrip("/")
        location = f"{self.root}/{self.database}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}/{self.run_id}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the written table."""
        path = self.path(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._publish(name, path, df.schema, partition_by or [])
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The published table ``name``, as the last run wrote it."""
        return self.spark.table(self.qualified(name))

    def _publish(self, name: str, path: str, schema: StructType, partition_by: list[str]) -> None:
        """Point the catalog table at ``path``; if the columns stay the same, readers find one of the two versions at any time."""
        table = self.qualified(name)
        types = lambda of: [(field.name, field.dataType) for field in of.fields]
        if self._replaceable(name) and not partition_by and types(self.read(name).schema) == types(schema) and not self._is_partitioned(name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            partitioned = f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)})" if partition_by else ""
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} ({columns_of(schema)}) USING parquet {partitioned} LOCATION '{path}'")
            if partition_by:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {table}")

    def _replaceable(self, name: str) -> bool:
        """Whether the table exists; an error if dropping it would delete its data."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return False
        kind = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").filter("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].strip().upper() == "MANAGED":
            raise RuntimeError(f"{self.qualified(name)} is a managed table; refusing to replace its data")
        return True

    def _is_partitioned(self, name: str) -> bool:
        return any(column.isPartition for column in self.spark.catalog.listColumns(f"{self.database}.{name}"))

    def publish_partitions(self, source: str, column: str, values: list[str], name: str) -> DataFrame:
        """Publish some partitions of ``source``, a table of this run, as the table ``name`` without writing them again.

        One value gives a table without the partition column, several keep it.
        """
        written = self.read(source)
        columns = columns_of(StructType([field for field in written.schema.fields if field.name != column or len(values) > 1]))
        table, path = self.qualified(name), self.path(source)
        self._replaceable(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        create = f"CREATE TABLE {table} ({columns}) USING parquet"
        if len(values) == 1:
            self.spark.sql(f"{create} LOCATION '{path}/{column}={values[0]}'")
        else:
            self.spark.sql(f"{create} PARTITIONED BY (`{column}`) LOCATION '{path}'")
            parts = " ".join(f"PARTITION (`{column}` = '{value}')" for value in values)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        return self.read(name)

    def export_csv(self, df: DataFrame, name: str, rows_per_file: int = 1_000_000) -> DataFrame:
        """Write a table of any size as headed CSV files, in parallel, and return the rows read back from them.

        The files hold exactly what ``df`` does: null is nothing, empty text is ``""``, and
        spaces, quotes, line breaks and fractions of seconds stay.  Each run writes a new
        folder and points the catalog table ``name`` at it.  A file with line breaks in its
        text is read by one task, so ``rows_per_file`` bounds its size.
        """
        path = self.path(name)
        df.write.mode("errorifexists").options(**CSV_FORMAT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", maxRecordsPerFile=rows_per_file).csv(path)
        options = ", ".join(f"'{key}' '{value}'" for key, value in {**CSV_FORMAT, **CSV_READING}.items() if key != "lineSep")
        self._replaceable(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns_of(df.schema)}) USING csv OPTIONS ({options}, 'lineSep' '\\n') LOCATION '{path}'")
        return read_csv(self.spark, path, df.schema)

    def save_csv(self, df: DataFrame, name: str, order_by: list[str] | None = None) -> str:
        """Write a small report as one headed CSV file and return its folder.

        Reports are aggregates with a bounded number of rows (months, bands,
        leaderboards), so writing them from one task is cheap.
        """
        path = f"{self.root}/{self.database}/reports/{name}/{self.run_id}"
        out = df.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
        out.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
        return path
