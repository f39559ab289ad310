"""Versioned Parquet tables: every write is a new version, never over the files being read.

Parquet folders take no UPDATE, DELETE or MERGE. A changed table is therefore written into a
new folder, and a small commit file makes it visible. A table version is a list of folders:
replacing a table lists one new folder, appending to it lists the previous folders plus the
new one, so an append never rewrites what is already stored. Several tables written in one
commit become visible together or not at all, because readers only follow commit files and a
commit file is written after all of its folders are complete. A job that dies before its
commit leaves folders no reader sees; the rerun writes a new commit.

Layout under the root folder::

    {root}/{table}/c{commit}/part-*.parquet     folder written by one commit
    {root}/_commits/{commit}.json               {"tables": {"alerts": ["<base>", "alerts/c000000012"]}}

Folder entries are relative to the root, or absolute for a registered outside base table
(such as the raw input the store starts from). The root is taken from the session
(``spark.stockwatch.warehouse``, else a folder in ``spark.sql.warehouse.dir``), so on a cluster
it names shared storage. One writer per root is assumed.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.stockwatch.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """The folder for stored tables; on a cluster it must be one that all machines share.

    A plain path may well be shared, such as a mounted one; writes notice if it isn't.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stockwatch"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; a folder in the warehouse when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_key(*parts: str) -> str:
    """A short stable name for a set of inputs, so outputs of different inputs never mix."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


class _Fs:
    """The Hadoop file system of a path, through the session's JVM (works for any scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self._fs.exists(self._p(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(p))]

    def write_text(self, p: str, body: str) -> None:
        """Write a file that appears whole, and never over another one."""
        part = f"{p}.{uuid.uuid4().hex}.part"
        out = self._fs.create(self._p(part), False)
        out.write(bytearray(body.encode()))
        out.close()
        if self.exists(p) or not self._fs.rename(self._p(part), self._p(p)):
            raise RuntimeError(f"{p} was written by someone else meanwhile; run the job again")

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._p(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class TableStore:
    """Versioned tables under one root folder, made visible by commit files."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._fs = _Fs(spark, self.root)

    # -- commits -------------------------------------------------------------------------
    def _commits(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n[0].isdigit())

    def _manifest(self) -> dict[str, list[str]]:
        commits = self._commits()
        if not commits:
            return {}
        body = json.loads(self._fs.read_text(f"{self.root}/_commits/{commits[-1]:09d}.json"))
        return body["tables"]

    def _abs(self, entry: str) -> str:
        return entry if "://" in entry or entry.startswith("/") else f"{self.root}/{entry}"

    def commit(self, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None,
               partition_by: dict[str, list[str]] | None = None,
               parts: dict[str, tuple[DataFrame, str, list]] | None = None) -> dict[str, str]:
        """Write new table versions and make all of them visible in one commit.

        `parts` gives, for a table, rows, the column that names their part, and the parts that they replace, also those
        without rows. Parts belong to the table of the same name, or of the name before a slash. Replacing a whole
        table ends its parts. Returns the folder written for each table, for reading back just this commit's rows.
        """
        replace, append, partition_by, parts = replace or {}, append or {}, dict(partition_by or {}), parts or {}
        partition_by |= {name: [column] for name, (_, column, _) in parts.items()}
        commits = self._commits()
        number = (commits[-1] + 1) if commits else 1
        tables = dict(self._manifest())
        written = {}
        for name in replace:
            tables = {k: v for k, v in tables.items() if not k.startswith(f"{name}/")}
        for mode, frames in (("replace", replace), ("append", append),
                             ("parts", {name: df.hint("rebalance", column) for name, (df, column, _) in parts.items()})):
            for name, df in frames.items():
                rel = f"{name}/c{number:09d}"
                writer = df.write.mode("overwrite")
                if partition_by.get(name):
                    writer = writer.partitionBy(*partition_by[name])
                writer.parquet(self._abs(rel))
                written[name] = self._abs(rel)
                if not partition_by.get(name):
                    self._check_shared(written[name])
                if mode != "parts":
                    tables[name] = ([rel] if mode == "replace" else list(tables.get(name, [])) + [rel])
        for name, (_, column, values) in parts.items():
            present = set(self._fs.list_names(written[name]))
            for value in values:
                tables[f"{name}/{value}"] = [f"{name}/c{number:09d}/{column}={value}"] if f"{column}={value}" in present else []
        self._fs.write_text(f"{self.root}/_commits/{number:09d}.json",
                            json.dumps({"tables": tables}, sort_keys=True))
        return written

    def _check_shared(self, folder: str) -> None:
        """Spark writes a file even for no rows; without any, the executors wrote to disks of their own."""
        if not any(name.startswith("part-") for name in self._fs.list_names(folder)):
            raise ValueError(f"{folder} isn't shared with the executors; name a shared folder in {WAREHOUSE_CONF}")

    def register(self, name: str, path: str, anew: bool = False) -> None:
        """Start a table from an existing folder or file without copying it: if there is none yet, or `anew`."""
        tables = self._manifest()
        if name in tables and not anew or tables.get(name) == [path]:
            return
        commits = self._commits()
        number = (commits[-1] + 1) if commits else 1
        tables[name] = [path]
        self._fs.write_text(f"{self.root}/_commits/{number:09d}.json",
                            json.dumps({"tables": tables}, sort_keys=True))

    # -- reads ---------------------------------------------------------------------------
    def paths(self, name: str, parts: list | None = None) -> list[str] | None:
        """The folders of a table and its parts, or of some parts only; None if it was never written."""
        tables = self._manifest()
        found = [v for k, v in tables.items() if (k == name or k.startswith(f"{name}/") if parts is None else k in {f"{name}/{p}" for p in parts})]
        return [self._abs(e) for entries in found for e in entries] if found else None

    def read(self, name: str, schema=None) -> DataFrame | None:
        paths = self.paths(name)
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_own(self, name: str, schema) -> DataFrame:
        """The stored rows of a table without its parts."""
        paths = [self._abs(e) for e in self._manifest().get(name, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_parts(self, name: str, schema, parts: list) -> DataFrame:
        """The stored rows of some parts of a table; parts never written have none."""
        paths = self.paths(name, parts)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- other layouts -------------------------------------------------------------------
    def replace_days(self, name: str, df: DataFrame, column: str, days: list) -> DataFrame:
        """Write rows by day, and make them the stored rows of all given days, also those without any.

        Each day is a part of its own, so other days stay as they are.
        """
        written = self.commit(parts={name: (df, column, days)})[name]
        return self.spark.read.schema(df.schema).parquet(written)

    def read_days(self, name: str, schema, column: str) -> DataFrame:
        """The stored rows of all days, each from the run that wrote it last."""
        folders = [self._abs(p) for k, v in self._manifest().items() if k.startswith(f"{name}/") for p in v]
        days = [self.spark.read.schema(schema).option("basePath", f.rpartition("/")[0]).parquet(f) for f in folders]
        found = self.spark.createDataFrame([], schema)
        for day in days:
            found = found.unionByName(day.select(*schema.fieldNames()))
        return found

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"
