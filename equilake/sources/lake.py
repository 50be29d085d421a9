"""The layered store: raw, bronze, silver and gold objects under one root.

Tables are Parquet datasets registered in the session catalog, one database
per layer; bronze objects are views.  The root folder comes from the
session: ``equilake.lake.dir`` if set, else a folder under the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for durable
intermediate data); a session that names neither gets an error.

Every whole-table write goes to a new folder of its own, and the catalog is
pointed at it once it is complete.  A stop midway therefore leaves the table
as it was, and a DataFrame read from the earlier version stays readable.

A version of a partitioned table is a manifest, a list of partition folders.  A
change writes folders for the partitions it touches, and then a manifest that
names the untouched folders of the version before again.  The manifest, and with it
the catalog, learns the new folders from the write itself, so none are listed.

``expire`` removes versions that were replaced long enough ago, as far as the same
session wrote them.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAKE_DIR_CONF = "equilake.lake.dir"
#: Spark's folder name for a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Partitions registered by one statement.
TOGETHER = 500
#: Tables up to so many bytes are dealt evenly before a partitioned write.
SMALL_TABLE = 1 << 26
#: Folders of table versions that this process wrote.
_written: set[str] = set()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if it names one."""
    return _conf(spark, "spark.checkpoint.dir")


def default_lake_root(spark: SparkSession) -> str:
    explicit = _conf(spark, LAKE_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    ck = checkpoint_root(spark)
    if ck:
        return f"{ck.rstrip('/')}/equilake-lake"
    raise ValueError(f"set {LAKE_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order and type columns by a declared schema.

    A NULL in a field declared non-null raises at run time instead of being
    written.  Missing columns are an error.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}")).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Lake:
    """Catalog-backed layered storage under one root folder.

    The session's own lake has databases named after the layers; a lake under
    another root gets databases of its own, so neither repoints the other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_lake_root(spark)).rstrip("/")
        own = root and self.root != default_lake_root(spark)
        self.prefix = f"lake_{hashlib.sha1(self.root.encode()).hexdigest()[:10]}_" if own else ""

    def beside(self, name: str) -> Lake:
        """A separate lake in a folder under this one."""
        return Lake(self.spark, f"{self.root}/{name}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def _ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'")

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _at(self, path: str):
        """The file system of a path, and the path in its terms."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def _numbered(self, path: str) -> list[str]:
        """The versions in a folder, oldest first."""
        fs, at = self._at(path)
        names = [f.getPath().getName() for f in fs.listStatus(at)] if fs.exists(at) else []
        return [f"{path}/{n}" for n in sorted(names) if n.isdigit()]

    def current(self, layer: str, name: str) -> str | None:
        """The table's newest complete version: a folder, or the manifest of a partitioned table."""
        path = self.path(layer, name)
        found = self._numbered(path) + self._numbered(f"{path}/manifests")
        for version in sorted(found, key=lambda v: v.rsplit("/", 1)[1], reverse=True):
            fs, done = self._at(f"{version}/_SUCCESS")
            if "/manifests/" in version[len(path) :] or fs.exists(done):
                return version
        return None

    def manifest(self, layer: str, name: str, version: str | None = None) -> dict | None:
        """``columns``, ``by`` (the partition column) and ``folders`` (by its value, as text) of a partitioned table, else None."""
        version = version or self.current(layer, name)
        if not version or version.rsplit("/", 2)[1] != "manifests":
            return None
        fs, at = self._at(version)
        file = fs.open(at)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def partition_column(self, layer: str, name: str) -> str | None:
        """The column whose values name the stored table's folders, if it is partitioned."""
        return (self.manifest(layer, name) or {"by": None})["by"]

    def save_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        bucket_by: tuple[int, str] | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a new version of a table, register it in the layer and read it back.

        ``partition_by`` names one column at most.  ``bucket_by=(n, column)`` stores the table hash-bucketed on that column
        (sorted by ``sort_by`` within buckets), so later joins, groupings and
        windows on the column read it already partitioned, without a shuffle.
        """
        if partition_by:
            return self._save_partitions(df, layer, name, *partition_by, {}, df.dtypes)
        self._ensure_layer(layer)
        path = f"{self.path(layer, name)}/{time.time_ns():020d}"
        _written.add(path)
        if bucket_by is not None:
            # the bucketed write registers the table itself: store it under a name of its own first
            n, col = bucket_by
            fresh = f"{self.database(layer)}.{name}__new"
            self.spark.sql(f"DROP TABLE IF EXISTS {fresh}")
            writer = df.write.format("parquet").option("path", path).bucketBy(n, col)
            (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(fresh)
            self._drop(layer, name)
            self.spark.sql(f"ALTER TABLE {fresh} RENAME TO {self.database(layer)}.{name}")
            return self.spark.table(self.qualified(layer, name))
        df.write.parquet(path)
        return self.register(layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, values: Iterable) -> DataFrame:
        """A new version of a table partitioned by one column, where ``df`` takes the place of the partitions ``values``.

        All other folders are shared with the version before.  ``df`` has no rows of
        other partitions; one of ``values`` without rows is gone.
        """
        stored = self.manifest(layer, name)
        gone = {NULL_FOLDER if v is None else str(v) for v in values}
        kept = {v: folder for v, folder in stored["folders"].items() if v not in gone}
        columns = stored["columns"] + [c for c in map(list, df.dtypes) if c[0] not in dict(stored["columns"])]
        return self._save_partitions(df, layer, name, stored["by"], kept, columns)

    def _save_partitions(self, df: DataFrame, layer: str, name: str, by: str, kept: dict[str, str], columns: list) -> DataFrame:
        path, version = self.path(layer, name), f"{time.time_ns():020d}"
        folder, seen = f"{path}/partitions/{version}", Observation()
        _written.add(folder)
        watched = df.observe(seen, F.collect_set(F.coalesce(F.col(by).cast("string"), F.lit(NULL_FOLDER))).alias("values"))
        # only the manifest makes a version count, so tasks may put their files in place themselves
        writer = watched.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.partitionBy(by).parquet(folder)
        made = {value: f"{folder}/{by}={_escaped(value)}" for value in seen.get["values"]}
        if not made.keys().isdisjoint(kept):
            raise ValueError(f"{name}: rows outside the partitions to replace")
        manifest = {"columns": columns, "by": by, "folders": kept | made}
        fs, new = self._at(f"{path}/manifests/{version}.new")
        file = fs.create(new)
        self.spark._jvm.org.apache.commons.io.IOUtils.write(json.dumps(manifest), file, "UTF-8")
        file.close()
        fs.rename(new, self._at(f"{path}/manifests/{version}")[1])
        return self.register(layer, name)

    def _registered(self, layer: str, name: str, version: str) -> DataFrame:
        """A version of a partitioned table as a catalog table of its own, which later versions don't change."""
        self._ensure_layer("versions")
        table, stored = self.qualified("versions", f"{layer}_{name}_{version.rsplit('/', 1)[1]}"), self.manifest(layer, name, version)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{c}` {t}" for c, t in stored["columns"])
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({stored['by']}) LOCATION '{self.path(layer, name)}'")
            folders = sorted(stored["folders"].items())
            for i in range(0, len(folders), TOGETHER):
                each = (f"PARTITION ({stored['by']} = {_literal(value)}) LOCATION {_literal(folder)}" for value, folder in folders[i : i + TOGETHER])
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(each)}")
        return self.spark.table(table).select(*[c for c, _ in stored["columns"]])

    def append(self, df: DataFrame, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        """Add rows to the stored table; in a partitioned one, the partitions they fall in are written anew."""
        by = self.partition_column(layer, name)
        if not by:
            df.write.mode("append").parquet(self.current(layer, name))
            return self.register(layer, name, merge_schema)
        values = partition_values(df, by)
        touched = self.read(layer, name).where(F.col(by).isin(values))
        return self.replace_partitions(cluster_for_partitioned_write(touched.unionByName(df, True), [by]), layer, name, values)

    def register(self, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        """Point the catalog at the table's newest version and read it.

        A partitioned table appears as a view of that version.
        """
        version = self.current(layer, name)
        if self.manifest(layer, name, version) is None:
            return self.register_external(layer, name, version, merge_schema)
        rows = self._registered(layer, name, version)
        table = f"{layer}_{name}_{version.rsplit('/', 1)[1]}"
        if self.spark.catalog.tableExists(self.qualified(layer, name)) and self.spark.catalog.getTable(self.qualified(layer, name)).tableType != "VIEW":
            self._drop(layer, name)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        return self.publish_view(f"SELECT {columns} FROM {self.qualified('versions', table)}", layer, name)

    def read(self, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        """The table's newest version; later changes leave the DataFrame as it is."""
        version = self.current(layer, name)
        if self.manifest(layer, name, version) is None:
            return self.spark.read.option("mergeSchema", merge_schema).parquet(version)
        return self._registered(layer, name, version)

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def _drop(self, layer: str, name: str) -> None:
        """Take a table or view out of the catalog; its files stay."""
        found = self.qualified(layer, name)
        if self.spark.catalog.tableExists(found):
            kind = "VIEW" if self.spark.catalog.getTable(found).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {found}")

    def expire(self, layer: str, name: str, seconds: float) -> list[str]:
        """Remove what only versions replaced over ``seconds`` ago hold, as far as this session wrote it; returns the folders.

        Choose more seconds than any reader of the table takes.
        """
        path, now = self.path(layer, name), time.time_ns()
        made = lambda version: int(version.rsplit("/", 1)[1])
        versions = sorted(self._numbered(path) + self._numbered(f"{path}/manifests"), key=made)
        # a version is old once its successor has stood for so long
        old = [v for v, following in zip(versions, versions[1:]) if now - made(following) > seconds * 1e9]
        in_use = {f.split("/partitions/")[1].split("/")[0] for v in versions if v not in old for f in (self.manifest(layer, name, v) or {"folders": {}})["folders"].values()}
        folders = [v for v in old if "/manifests/" not in v[len(path) :]]
        if old:
            folders += [p for p in self._numbered(f"{path}/partitions") if p.rsplit("/", 1)[1] not in in_use and made(p) <= made(old[-1])]
        return self._remove(folders)

    def discard(self, layer: str, name: str) -> None:
        """Take an unpartitioned table out of the catalog and remove its versions, as far as this session wrote them."""
        if self.spark.catalog.databaseExists(self.database(layer)):
            self._drop(layer, name)
        self._remove(self._numbered(self.path(layer, name)))

    def _remove(self, folders: Iterable[str]) -> list[str]:
        """Remove those of the folders that this session wrote; returns them."""
        mine = [f for f in folders if f in _written]
        for folder in mine:
            fs, at = self._at(folder)
            fs.delete(at, True)
            _written.discard(folder)
        return mine

    def publish_view(self, select_sql: str, layer: str, name: str) -> DataFrame:
        """Create or replace a catalog view in the layer from a SELECT statement."""
        self._ensure_layer(layer)
        qn = self.qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qn} AS {select_sql}")
        return self.spark.table(qn)

    def register_external(self, layer: str, name: str, path: str, merge_schema: bool = False) -> DataFrame:
        """Register an existing Parquet dataset (file or folder) as a catalog table."""
        self._ensure_layer(layer)
        qn = self.qualified(layer, name)
        opts = ", mergeSchema 'true'" if merge_schema else ""
        self._drop(layer, name)
        self.spark.sql(f"CREATE TABLE {qn} USING parquet OPTIONS (path '{path}'{opts})")
        return self.spark.table(qn)


def _escaped(value: str) -> str:
    """A partition value as Spark writes it in a folder's name."""
    return re.sub(r"""["#%'*/:=?\\\x7f{\[\]^\x00-\x1f]""", lambda m: f"%{ord(m[0]):02X}", value)


def _literal(value: str) -> str:
    return "NULL" if value == NULL_FOLDER else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column, as many as the table has folders at most."""
    return [r[0] for r in df.select(column).distinct().collect()]


def cluster_for_partitioned_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition value together before a partitioned write.

    Small values share a task and get one file each; adaptive execution splits a
    value with very many rows over several tasks.  It would also put a small table
    into one task, which then writes folder after folder, so that is dealt evenly.
    """
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_TABLE:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
    return df.hint("rebalance", *by)


def refuse_empty(df: DataFrame, what: str) -> None:
    """Raise instead of replacing a table with an empty load."""
    if df.isEmpty():
        raise ValueError(f"refusing to overwrite {what} with an empty load")
