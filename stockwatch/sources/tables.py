"""Reading the stock tables and feeds with their declared schemas, batch or streaming."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatch import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a data folder: one Parquet file or folder per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table with its declared column types; columns are selected in declared order.

    The schema is given to the reader, never inferred, so pruning and filter pushdown reach the
    scan and a type drift in a file fails at read time.
    """
    schema = schemas.struct_type(name)
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, name, table_path(data_dir, name))


def arrival():
    """Where a row stands in the order in which a folder's rows arrived; it doesn't depend on who reads them when."""
    return F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("arrival")


def stream_table(spark: SparkSession, name: str, path: str, max_files: int | None = None, with_arrival: bool = False) -> DataFrame:
    """A table's files as a stream source with the declared schema (new files are new rows).

    A file stream watches a folder; a table stored as a single file is watched through a glob
    that matches just that file.
    """
    reader = spark.readStream.schema(schemas.struct_type(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(_watchable(spark, path))
    return rows.select("*", arrival()) if with_arrival else rows


def _watchable(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


class Tables:
    """Lazy access to the tables of one data folder, each read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)


class CurrentTables(Tables):
    """The tables as they are stored now; those never written are read from the data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, store):
        super().__init__(spark, data_dir)
        self._store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DDL and name not in self._cache:
            stored = self._store.read(name, schemas.struct_type(name))
            if stored is not None:
                self._cache[name] = stored
        return super().__getattr__(name)
