"""Stored catalog tables and a versioned catalog store.

Plain parquet cannot update or delete rows in place, so a job writes new folders and the store
publishes them as a new version. A version is complete only once its manifest is written, after all its
folders; readers only ever see complete versions. What a version doesn't change it doesn't copy: the
manifest points at the folders of the versions that last wrote them.

- Tables whose rows change are parted into folders by a hash of their key. A :class:`Change` rewrites the
  folders that hold its keys and leaves the others.
- Tables that only grow get a folder with each version. When some of one size have gathered they are
  written together as one, so that their number grows with the logarithm of the number of versions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import CATALOG_TABLES, SPECS, TableSpec
from shelfwise.session import folder_names

# A table may be stored as several folders.
PATH_SEP = ","
#: A table is parted so that each part has about this many rows when it is first written.
PART_ROWS = 1_000_000
#: So many appended folders of one size are written together as one.
MERGE_FOLDERS = 8
# Tables of one version are written as concurrent Spark jobs, so small tables fill the slots
# that a large one leaves idle.
WRITE_THREADS = 4


@dataclass(frozen=True)
class Change:
    """What a job changes in a table.

    ``apply`` takes stored rows and returns their next state. It may be given any part of the table that
    holds all rows whose part key (:attr:`TableSpec.part_key`) is in ``keys``, and changes or adds no others.
    """

    keys: DataFrame
    apply: Callable[[DataFrame], DataFrame]


@dataclass
class Catalog:
    """The catalog tables of one version, as lazily read DataFrames keyed by table name."""

    spark: SparkSession
    paths: dict[str, str]
    version: int = 0
    meta: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        """The catalog stored as ``<folder>/<table>.parquet``, one path per table."""
        folder = folder.rstrip("/")
        return cls(spark, {spec.name: f"{folder}/{spec.name}.parquet" for spec in CATALOG_TABLES})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = SPECS[name]
            path = self.paths.get(name)
            if path is None:
                df = self.spark.createDataFrame([], spec.schema)
            else:
                df = self.spark.read.schema(spec.schema).parquet(*path.split(PATH_SEP))
            self._cache[name] = df.select(*spec.columns)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def with_tables(self, tables: Mapping[str, DataFrame | Change]) -> "Catalog":
        """A view of this catalog in which ``tables`` replace or change the stored ones (not written)."""
        states = {n: t.apply(self.table(n)) if isinstance(t, Change) else t for n, t in tables.items()}
        cache = {**self._cache, **{n: df.select(*SPECS[n].columns) for n, df in states.items()}}
        return Catalog(self.spark, dict(self.paths), self.version, dict(self.meta), cache)

    @property
    def category(self) -> DataFrame:
        return self.table("catalog_category")

    @property
    def tag(self) -> DataFrame:
        return self.table("catalog_tag")

    @property
    def product(self) -> DataFrame:
        return self.table("catalog_product")

    @property
    def product_category(self) -> DataFrame:
        return self.table("catalog_product_category")

    @property
    def product_image(self) -> DataFrame:
        return self.table("catalog_product_image")

    @property
    def offer(self) -> DataFrame:
        return self.table("catalog_offer")

    @property
    def offer_tag(self) -> DataFrame:
        return self.table("catalog_offer_tag")

    @property
    def pending(self) -> DataFrame:
        return self.table("pending_tag_links")


def scan_catalog(catalog: Catalog, spec: TableSpec | str, site: str | None = None) -> DataFrame:
    """Read one stored table, optionally only the rows whose first key starts with ``<site>_``.

    The prefix test is a ``startswith`` on the key, which reaches the parquet reader as a
    pushed-down string-prefix filter.
    """
    name = spec if isinstance(spec, str) else spec.name
    df = catalog.table(name)
    if site is None:
        return df
    key = SPECS[name].keys[0] if SPECS[name].keys else df.columns[0]
    return df.filter(F.col(key).startswith(f"{site}_"))


class VersionTaken(Exception):
    """Another writer has published this version meanwhile."""


class CatalogStore:
    """Versioned catalog under one root folder: ``<root>/v<N>/<table>`` plus a manifest.

    ``base`` is the catalog that version 0 stands for (for example a folder of stored tables).
    Writing a version never touches the folders of earlier versions. Manifests are one-row JSON
    tables written through Spark, so the store works on any file system Spark can write to.
    """

    MANIFEST_DDL = "version long, tables map<string,string>, meta map<string,string>"

    def __init__(self, spark: SparkSession, root: str, base: Catalog | None = None, part_rows: int = PART_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.part_rows = part_rows

    def _manifests(self, version: str = "*") -> DataFrame:
        try:
            return self.spark.read.schema(self.MANIFEST_DDL).json(f"{self.root}/_manifests/{version}")
        except AnalysisException:
            return self.spark.createDataFrame([], self.MANIFEST_DDL)

    def versions(self) -> list[int]:
        return sorted(row["version"] for row in self._manifests().select("version").collect())

    def _newest(self, manifests: DataFrame) -> Catalog | None:
        """The newest of these versions; only its manifest is brought to the driver."""
        row = manifests.orderBy(F.desc("version")).first()
        return row and Catalog(self.spark, dict(row["tables"] or {}), row["version"],
                               dict(row["meta"] or {}))

    def latest(self) -> Catalog:
        """The newest complete version. Only its manifest is read, however many there are."""
        for name in reversed(folder_names(self.spark, f"{self.root}/_manifests")):
            if newest := self._newest(self._manifests(name)):  # one that is being written is still empty
                return newest
        if self.base is None:
            return Catalog(self.spark, {}, 0)
        return Catalog(self.spark, dict(self.base.paths), 0, dict(self.base.meta))

    def find(self, key: str, value: str) -> Catalog | None:
        """The latest complete version whose manifest meta has ``key == value``."""
        return self._newest(self._manifests().where(F.col("meta")[key] == value))

    def commit(self, changed: Mapping[str, DataFrame | Change], meta: Mapping[str, str] | None = None,
               extra: Mapping[str, DataFrame] | None = None,
               appended: Mapping[str, DataFrame] | None = None) -> Catalog:
        """Write the changed tables as the next version and return it."""
        return self.publish(self.stage(self.latest(), changed, extra, appended), meta)

    def stage(self, current: Catalog, changed: Mapping[str, DataFrame | Change],
              extra: Mapping[str, DataFrame] | None = None,
              appended: Mapping[str, DataFrame] | None = None) -> Catalog:
        """Write what differs from ``current`` and return the catalog as it then is, not yet published.

        ``changed`` tables are written whole, or the touched parts of them for a :class:`Change`.
        ``appended`` rows are added to a table without reading its large folders. ``extra`` tables belong to
        this version and are listed in the manifest, but are not catalog tables; those that hold
        quarantined rows (``quarantine...``) add up over the versions. Each attempt writes to a folder of
        its own.
        """
        folder = f"{self.root}/v{current.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        appended = {**(appended or {}), **{n: df for n, df in (extra or {}).items() if n.startswith("quarantine")}}
        writes: list[tuple[str, Callable[[], str]]] = []
        for name, table in {**changed, **(extra or {})}.items():
            if isinstance(table, Change):
                writes.append((name, lambda n=name, t=table: self._write_parts(current, n, t, f"{folder}/{n}")))
            elif name not in appended or name in changed:
                writes.append((name, lambda n=name, t=table: _write(t, n, f"{folder}/{n}")))
        for name, rows in appended.items():
            writes.append((name, lambda n=name, r=rows: self._append(current, n, r, folder)))
        tables = dict(current.paths)
        if writes:
            with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, len(writes))) as pool:
                for (name, _), paths in zip(writes, pool.map(lambda write: write[1](), writes), strict=True):
                    tables[name] = paths
        return Catalog(self.spark, tables, current.version, dict(current.meta))

    def publish(self, staged: Catalog, meta: Mapping[str, str] | None = None) -> Catalog:
        """Make a staged catalog the next version.

        The manifest is written last: a version that failed half way has none and is never read. If another
        writer has published this version meanwhile, :class:`VersionTaken` is raised. What streams note in
        ``meta`` (keys that start with ``stream.``) is carried on to every later version.
        """
        version = staged.version + 1
        meta = ({k: v for k, v in staged.meta.items() if k.startswith("stream.")}
                | {k: str(v) for k, v in (meta or {}).items()})
        manifest = self.spark.createDataFrame([(version, staged.paths, meta)], self.MANIFEST_DDL)
        try:
            manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_manifests/v{version:08d}")
        except AnalysisException as error:
            raise VersionTaken(f"version {version} of {self.root}") from error
        return Catalog(self.spark, staged.paths, version, meta)

    def _write_parts(self, current: Catalog, name: str, change: Change, path: str) -> str:
        """Apply a change to the parts that hold its keys; the paths of all parts."""
        key = SPECS[name].part_key
        stored = [path for path in (current.paths.get(name) or "").split(PATH_SEP) if path]
        if any(_LEVEL.search(path) for path in stored):
            return self._write_folders(name, stored, change, path)
        parts = {int(m[2]): m[0] for m in map(_PART.fullmatch, stored) if m}
        if parts:
            count = int(_PART.fullmatch(next(iter(parts.values())))[1])
            touched = range(count) if count == 1 else [row[0] for row in change.keys.select(
                _part(change.keys.columns[0], count)).distinct().collect()]  # no more than there are parts
            if not touched:
                return current.paths[name]
            stored = [parts.pop(part) for part in touched if part in parts]
            rows = Catalog(self.spark, {name: PATH_SEP.join(stored)} if stored else {}).table(name)
        else:  # not parted yet
            rows = current.table(name)
            count = rows.count() // self.part_rows + 1
        state = change.apply(rows).select(*SPECS[name].columns, _part(key, count).alias("part"))
        path = f"{path}/{count}"
        (state if count == 1 else state.repartition("part")).write.partitionBy("part").parquet(path)
        written = [f"{path}/{folder}" for folder in folder_names(self.spark, path) if folder.startswith("part=")]
        return PATH_SEP.join([*parts.values(), *written]) or _write(state, name, f"{path}-empty")

    def _write_folders(self, name: str, stored: list[str], change: Change, path: str) -> str:
        """Apply a change to those appended folders that hold its keys, found by reading the key column."""
        key, schema = SPECS[name].part_key, SPECS[name].schema
        keys = change.keys.toDF(key)
        held = reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(folder).select(key, F.lit(i).alias("folder"))
                                              for i, folder in enumerate(stored)])
        touched = [stored[row["folder"]] for row in held.join(keys, key, "left_semi").select("folder").distinct().collect()]
        rows = Catalog(self.spark, {name: PATH_SEP.join(touched)} if touched else {}).table(name)
        levels = [int(level[1]) if (level := _LEVEL.search(folder)) else LARGE for folder in touched] or [0]
        return PATH_SEP.join([*(folder for folder in stored if folder not in touched),
                              _write(change.apply(rows), name, f"{path}+{max(levels)}")])

    def _append(self, current: Catalog, name: str, rows: DataFrame, folder: str) -> str:
        """Add rows as one more folder, together with smaller ones once enough have gathered."""
        stored = [path for path in (current.paths.get(name) or "").split(PATH_SEP) if path]
        level, merged = 0, []
        while len(peers := [path for path in stored if path.endswith(f"/{name}+{level}")]) >= MERGE_FOLDERS - 1:
            merged += peers
            stored = [path for path in stored if path not in peers]
            level += 1
        if merged:
            rows = self.spark.read.schema(rows.schema).parquet(*merged).unionByName(rows)
        return PATH_SEP.join([*stored, _write(rows, name, f"{folder}-{uuid.uuid4().hex[:4]}/{name}+{level}")])


#: The path of a part: the number of parts, and which one it is.
_PART = re.compile(r".*/(\d+)/part=(\d+)")
#: How often an appended folder has been merged; rewritten tables count as ``LARGE``.
_LEVEL = re.compile(r"\+(\d+)$")
LARGE = 99


def _part(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _write(rows: DataFrame, name: str, path: str) -> str:
    columns = SPECS[name].columns if name in SPECS else rows.columns
    rows.select(*columns).write.parquet(path)
    return path
