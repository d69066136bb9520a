"""Tables kept on a shared filesystem, written by Spark's own Parquet writer.

Every write goes to a fresh folder of its table.  Spark ends a complete write
with a ``_SUCCESS`` file, and that file is the commit: readers take the last
folder that has one.  So they never see a half-written table, a job stopped
part-way leaves the previous version in force, and a rerun adds an equal
version.  Nothing is ever deleted.  Each table has one writer at a time.

A :class:`ChangeLog` is a table kept as its changes, so that an update writes no
more than what it changes, however large the table is.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kinds of folders: a whole table, changes to what came before, and a table that is absent.
WHOLE, CHANGES, ABSENT = "whole", "changes", "absent"
#: After so many changes a table is written whole again.
MOST_CHANGES = 32


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's checkpoint dir.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    since there the machine is the whole cluster; a cluster session must
    name a shared folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="headway-store-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table of its own in the shared folder and read it back."""
    path = f"{storage_root(df.sparkSession)}/settled/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_job(cls, spark: SparkSession, name: str, scope: str | None = None) -> "TableStore":
        """A store for one job under the session's shared storage root.

        ``scope`` (for example the input folder) gives each input its own
        tables and checkpoints, so runs over different inputs never mix.
        """
        root = f"{storage_root(spark)}/{name}"
        if scope is not None:
            root = f"{root}/{hashlib.sha1(scope.encode('utf-8')).hexdigest()[:16]}"
        return cls(spark, root)

    def path(self, name: str) -> str:
        """A folder under the store."""
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[str]:
        """All folders of a table, complete or not, the last one first."""
        path = self._Path(self.path(name))
        return sorted((s.getPath().getName() for s in self._fs.listStatus(path)), reverse=True) if self._fs.exists(path) else []

    def _new_folder(self, name: str, kind: str) -> str:
        last = next(iter(self._folders(name)), "0")
        return f"{self.path(name)}/{int(last.split('-')[0]) + 1:08d}-{kind}-{uuid.uuid4().hex[:12]}"

    def versions(self, name: str) -> list[str]:
        """The complete folders that make up the table, the last one first: changes, and what they changed."""
        found = []
        for folder in self._folders(name):
            if self._fs.exists(self._Path(f"{self.path(name)}/{folder}/_SUCCESS")):
                kind = folder.split("-")[1]
                if kind != ABSENT:
                    found.append(f"{self.path(name)}/{folder}")
                if kind != CHANGES:
                    break
        return found

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def write(self, name: str, df: DataFrame, kind: str = WHOLE) -> DataFrame:
        """Write ``df`` in full as the table's new version and return it read back."""
        folder = self._new_folder(name, kind)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def write_bucketed_table(self, name: str, df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
        """Write ``df`` as a new version bucketed by ``keys`` and return it as a bucketed table.

        It is an external table of the session catalog, so joins and
        aggregations on ``keys`` between tables bucketed alike need no shuffle.
        """
        folder, table = self._new_folder(name, WHOLE), f"headway_{name}_{uuid.uuid4().hex}"
        # Repartitioning by the keys first makes each bucket one file, not one per task.
        df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", folder).saveAsTable(table)
        return self.spark.table(table)

    def mark_absent(self, name: str) -> None:
        """Record that the table is missing now, so that no stale one is read under its name."""
        self.write(name, self.spark.range(0), ABSENT)

    def read(self, name: str) -> DataFrame:
        """The last version of a table that is written whole."""
        folders = self.versions(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(folders[0])


class ChangeLog:
    """A stored table whose updates replace all rows of the groups they name.

    ``keys`` tell groups apart; null is a value like any other.  Repeating an
    update changes nothing, so a job that was stopped can simply apply it again.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str]):
        self.store, self.name, self.keys = store, name, list(keys)

    def apply(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Replace the groups of ``rows`` by these rows, and drop the groups with the keys in ``removed``."""
        entry = rows.withColumn("__removed", F.lit(False))
        if removed is not None:
            entry = entry.unionByName(removed.select(*self.keys, F.lit(True).alias("__removed")), allowMissingColumns=True)
        before = self.store.versions(self.name)
        self.store.write(self.name, entry.withColumn("__change", F.lit(len(before))), CHANGES if before else WHOLE)
        if len(before) >= MOST_CHANGES:
            self.store.write(self.name, self.read().withColumns({"__removed": F.lit(False), "__change": F.lit(0)}))

    def read(self) -> DataFrame:
        """The table as it is after all updates."""
        folders = self.store.versions(self.name)
        if not folders:
            raise FileNotFoundError(f"table {self.name!r} has no complete version under {self.store.root}")
        rows = self.store.spark.read.parquet(*folders)
        if len(folders) > 1:
            last = F.max("__change").over(Window.partitionBy(*self.keys))
            rows = rows.withColumn("__last", last).where("__change = __last").drop("__last")
        return rows.where("NOT __removed").drop("__removed", "__change")


def write_table(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Create or fully replace table ``name`` in ``store`` and return it read back."""
    return store.write(name, df)
