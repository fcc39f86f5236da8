"""Layer tables on plain Parquet: change rows per version and snapshots at intervals.

Layout of one table::

    <root>/<layer>/<dataset>/changes/_commit_version=<n>/   change rows of version n
    <root>/<layer>/<dataset>/commits/<n>.json               notice of committed version n
    <root>/<layer>/<dataset>/snapshot/v=<n>/                all rows after version n

A run writes its change rows, then its notice, which appears whole or not at
all and is the commit point: readers and streams only see versions that have
one, and a run that stopped half way simply rewrites its own change rows when
started again.  So a commit costs what its changes cost.  A snapshot of the
whole table follows every ``snapshot_every`` commits; the current rows are the
newest snapshot and the change rows after it.

A notice also lists the delivered batches that the table contains, the version
that applied each, and those withdrawn since.

``publish`` writes a snapshot of the current version and registers it in the
session catalog as ``<layer>.<dataset>``, an external Parquet table with a
property recording that change rows are kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.changes import (
    CHANGE_COLUMNS, COMMIT_TIMESTAMP, COMMIT_VERSION, REPLACED_AT, apply_changes, near_keys,
)

_VERSION_DIR = re.compile(r"^v=(\d+)$")
_NOTICE = re.compile(r"^(\d+)\.json$")
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


# ---------------------------------------------------------------------------
# Hadoop file system helpers (work for any Hadoop-compatible store)
# ---------------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (run metadata), replacing an older one."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def table_identifier(layer: str, dataset: str) -> str:
    """Catalog name ``layer.dataset``: outer slashes stripped, inner ``/`` -> ``_``."""
    name = dataset.strip("/").replace("/", "_")
    for part in (layer, name):
        if not _IDENT.match(part):
            raise ValueError(f"invalid table identifier part: {part!r}")
    return f"`{layer}`.`{name}`"


# ---------------------------------------------------------------------------
# Layer table
# ---------------------------------------------------------------------------

class LayerTable:
    """One keyed table of a layer, with its change rows and version history.

    ``delivery`` names the columns that tell rows without a key apart.
    """

    def __init__(self, spark: SparkSession, root: str, layer: str, dataset: str,
                 key: str | None = "id", change_feed: bool = True, snapshot_every: int = 10,
                 delivery: Sequence[str] = ()):
        self.spark = spark
        self.layer = layer
        self.dataset = dataset.strip("/")
        self.key = key
        self.change_feed = change_feed
        self.snapshot_every = snapshot_every
        self.delivery = tuple(delivery)
        self.base = f"{root.rstrip('/')}/{layer}/{self.dataset}"
        self.snapshot_root = f"{self.base}/snapshot"
        self.changes_root = f"{self.base}/changes"
        self.commits_root = f"{self.base}/commits"
        self.identifier = table_identifier(layer, self.dataset)
        self._registered = False
        self._written: set[str] = set()

    # -- versions ---------------------------------------------------------
    def versions(self) -> list[int]:
        """Committed versions, ascending; a run of several batches commits its last one."""
        names = (_NOTICE.match(name) for name in list_children(self.spark, self.commits_root))
        return sorted(int(name.group(1)) for name in names if name)

    def version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def snapshots(self) -> list[int]:
        """Committed versions that have a complete snapshot, ascending."""
        found = (_VERSION_DIR.match(name) for name in list_children(self.spark, self.snapshot_root))
        stored = {int(name.group(1)) for name in found if name}
        return [v for v in self.versions()
                if v in stored and path_exists(self.spark, f"{self.snapshot_path(v)}/_SUCCESS")]

    def snapshot_path(self, version: int) -> str:
        return f"{self.snapshot_root}/v={version:010d}"

    def notice(self) -> dict:
        """What the newest commit says of the table: applied batches, withdrawn ones, and its own notes."""
        current = self.version()
        text = None if current is None else read_marker(self.spark, f"{self.commits_root}/{current:010d}.json")
        return {"applied": {}, "withdrawn": [], "notes": {}} | (json.loads(text) if text else {})

    def applied_batches(self) -> dict[int, int]:
        """Each delivered batch that was merged, and the version that did it; withdrawn ones included."""
        return {int(batch): version for batch, version in self.notice()["applied"].items()}

    # -- reads --------------------------------------------------------------
    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The table after ``version`` (default: the newest committed one), or None.

        With ``keys``, a frame with the key column, other rows are left out as
        far as that saves work: see :func:`near_keys`.
        """
        version = self.version() if version is None else version
        return None if version is None else self.read_as_of(version, keys)

    def read_changes(self, after: int | None = None, upto: int | None = None,
                     since: datetime | None = None) -> DataFrame | None:
        """Committed change rows with ``after < _commit_version <= upto``, and
        with a commit time of ``since`` or later.

        ``upto`` defaults to the newest committed version, so rows of a run
        that has not committed are never seen.  The version bounds are
        partition filters: only the change folders in range are listed and read.
        ``since`` sets such a bound too, from the newest time of each version.
        """
        current = self.version()
        if current is None:
            return None
        upto = current if upto is None else min(upto, current)
        cleaned = self.oldest_change() or 0
        if (after or 0) < cleaned:
            raise ValueError(f"changes up to version {cleaned} have been cleaned up")
        if since is None:
            changes = self.read_changes_uncommitted(after, upto)
            return None if changes is None else changes.drop(REPLACED_AT)
        micros = int(since.timestamp()) * 1_000_000 + since.microsecond
        recent = [v for v, newest in self._commit_times().items() if newest >= micros]
        before = min(recent, default=upto + 1) - 1
        changes = self.read_changes_uncommitted(before if after is None else max(after, before), upto)
        return None if changes is None else changes.drop(REPLACED_AT).where(
            F.col(COMMIT_TIMESTAMP) >= F.timestamp_micros(F.lit(micros)))

    def _commit_times(self) -> dict[int, int]:
        """Newest commit time of each version, in microseconds since 1970."""
        lines = (read_marker(self.spark, f"{self.base}/_times.txt") or "").splitlines()
        return {int(version): int(micros) for version, micros in (line.split(":") for line in lines)}

    def _remember_times(self, written: DataFrame) -> None:
        """Note the commit times of a run's versions (one row per version reaches the driver)."""
        times = self._commit_times() | {
            version: micros for version, micros in written.groupBy(COMMIT_VERSION).agg(
                F.unix_micros(F.max(COMMIT_TIMESTAMP))).collect() if micros is not None}
        write_marker(self.spark, f"{self.base}/_times.txt",
                     "\n".join(f"{version}:{micros}" for version, micros in sorted(times.items())))

    def read_as_of(self, version: int, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as it stood after ``version``, rebuilt from stored history:
        the newest snapshot at or before it, plus the change rows after that."""
        base_version = max((v for v in self.snapshots() if v <= version), default=None)
        base = None if base_version is None else self.spark.read.parquet(self.snapshot_path(base_version))
        if base is not None and keys is not None:
            base = near_keys(base, keys, self.key)
        if base_version is not None and base_version >= min(version, self.version()):
            return base
        if (base_version or 0) < (self.oldest_change() or 0):
            raise ValueError(f"changes up to version {self.oldest_change()} have been cleaned up")
        first = self._first_run() if base is None and not self.notice()["withdrawn"] else None
        if first is not None and first < version and self._of_one_run(first, version):
            # each run marked what it replaced, so only the first one's rows need to meet the keys of the second
            base_version, base = first, self.read_as_of(first, keys)
        changes = self.read_changes_uncommitted(base_version, min(version, self.version()))
        if changes is None:
            return self._without_rows() if base is None else base
        if keys is not None:
            changes = near_keys(changes, keys, self.key)
        if REPLACED_AT in changes.columns:
            replaced = F.coalesce(F.col(REPLACED_AT) <= min(version, self.version()), F.lit(False))
            changes = changes.where(~replaced).drop(REPLACED_AT)
        return apply_changes(base, changes, self.key, self.delivery if self.notice()["withdrawn"] else (),
                             once=self._of_one_run(base_version or 0, version))

    def _first_run(self) -> int | None:
        """The version of the first run if that run marked the rows it replaced itself."""
        first = self.versions()[0]
        return first if self._of_one_run(0, first) else None

    def _of_one_run(self, after: int, upto: int) -> bool:
        """Whether a single run wrote all changes in ``(after, upto]`` and marked the rows it replaced itself."""
        versions = self.versions()
        runs = [v for v, before in zip(versions, [0, *versions]) if v > after and before < upto]
        text = read_marker(self.spark, f"{self.commits_root}/{runs[0]:010d}.json") if len(runs) == 1 else None
        return bool(text) and json.loads(text).get("replaced_marked", False)

    def _without_rows(self) -> DataFrame:
        """The table as it is when no run has changed anything yet."""
        fields = [f for f in self.changes_schema().fields if f.name not in (*CHANGE_COLUMNS, REPLACED_AT)]
        return self.spark.createDataFrame([], T.StructType(fields))

    # -- writes -------------------------------------------------------------
    def commit(self, changes: DataFrame, version: int, snapshot: DataFrame | None = None,
               applied: dict[int, int] | None = None, withdrawn: Sequence[int] = (),
               notes: dict | None = None) -> int:
        """Record one run: write ``changes`` (partitioned by ``_commit_version``), then its notice.

        ``snapshot`` holds the whole table, for tables whose change rows don't
        suffice to rebuild it.  ``applied`` are the delivered batches that the
        run merges, each with its version, ``withdrawn`` those it takes back,
        and ``notes`` what the next run needs to know.
        """
        before = self.notice()
        previous = self.version()
        if previous is not None and version <= previous:
            raise ValueError(f"version {version} is not after committed version {previous}")
        if self.change_feed:
            self._remember_schema(changes.schema)
            (changes.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "zstd")
                .partitionBy(COMMIT_VERSION)
                .parquet(self.changes_root))
            stored = self.read_changes_uncommitted(previous, version)
            # a first run without changes leaves nothing to read back
            if stored is not None and COMMIT_TIMESTAMP in stored.columns:
                self._remember_times(stored)
        if snapshot is not None:
            snapshot.write.mode("overwrite").option("compression", "zstd").parquet(self.snapshot_path(version))
        self._announce({"version": version, "applied": before["applied"] | (applied or {}),
                        "withdrawn": sorted({*before["withdrawn"], *withdrawn}),
                        "notes": before["notes"] | (notes or {}), "replaced_marked": REPLACED_AT in changes.columns})
        # version numbers may lie far apart, so only folders that exist are noted
        self._written |= {f"{self.changes_root}/{COMMIT_VERSION}={v}" for v in self.stored_versions() if v > (previous or 0)}
        if snapshot is not None:
            self.register(version)
        elif len([v for v in self.versions() if v > max(self.snapshots(), default=-1)]) >= self.snapshot_every:
            self.publish()
        return version

    def _announce(self, notice: dict) -> None:
        """Write the notice of a version: the commit point."""
        name = f"{notice['version']:010d}.json"
        write_marker(self.spark, f"{self.commits_root}/_{name}", json.dumps(notice))
        fs, draft = _fs_path(self.spark, f"{self.commits_root}/_{name}")
        if not fs.rename(draft, _fs_path(self.spark, f"{self.commits_root}/{name}")[1]):
            raise RuntimeError(f"version {notice['version']} of {self.base} was committed by another run")

    def publish(self) -> None:
        """Write a snapshot of the current version, if it has none, and register it in the catalog."""
        current = self.version()
        if current is None:
            return
        if current not in self.snapshots():
            self.read(current).write.mode("overwrite").option("compression", "zstd").parquet(self.snapshot_path(current))
            self._written.add(self.snapshot_path(current))
        self.register(current)

    # -- named readers ------------------------------------------------------
    def position(self, reader: str) -> int:
        """The last version that a named reader has taken, 0 at first."""
        return int(read_marker(self.spark, f"{self.base}/readers/{reader}.txt") or 0)

    def unread(self, reader: str) -> DataFrame | None:
        """Change rows that the reader has not confirmed yet; a stopped read gets them again."""
        return self.read_changes(after=self.position(reader))

    def confirm(self, reader: str, version: int) -> None:
        """Move a reader's position once it has dealt with all changes up to ``version``."""
        write_marker(self.spark, f"{self.base}/readers/{reader}.txt", str(version))

    def oldest_change(self) -> int | None:
        """The version up to which change rows have been cleaned up, or None."""
        text = read_marker(self.spark, f"{self.base}/_cleaned.txt")
        return None if text is None else int(text)

    def clean_up(self, readers: Sequence[str]) -> None:
        """Delete change rows that all ``readers`` have taken, and snapshots older than the newest.

        The current rows stay complete: they get a snapshot of their own
        first.  Only folders that this object wrote are deleted.
        """
        taken = min(self.position(reader) for reader in readers)
        if taken <= (self.oldest_change() or 0):
            return
        self.publish()
        write_marker(self.spark, f"{self.base}/_cleaned.txt", str(taken))
        keep = self.snapshot_path(self.snapshots()[-1])
        for path in sorted(self._written):
            old = int(path.rsplit("=", 1)[1])
            if path.startswith(self.changes_root) and old <= taken or path.startswith(self.snapshot_root) and path != keep:
                fs, folder = _fs_path(self.spark, path)
                fs.delete(folder, True)
                self._written.discard(path)

    def stored_versions(self) -> list[int]:
        """Versions whose change rows are still stored, ascending."""
        prefix = f"{COMMIT_VERSION}="
        found = [int(name[len(prefix):]) for name in list_children(self.spark, self.changes_root) if name.startswith(prefix)]
        return sorted(v for v in found if v <= (self.version() or 0))

    def _remember_schema(self, schema: T.StructType) -> None:
        """Record the change-row schema (a superset of every older one, since
        schemas only gain columns), so readers need no schema inference."""
        previous = self.changes_schema()
        if previous is not None:
            known = {f.name for f in schema.fields}
            schema = T.StructType(list(schema.fields)
                                  + [f for f in previous.fields if f.name not in known])
        write_marker(self.spark, f"{self.base}/_changes_schema.json", schema.json())

    def changes_schema(self) -> T.StructType | None:
        text = read_marker(self.spark, f"{self.base}/_changes_schema.json")
        if text is None:
            return None
        schema = T.StructType.fromJson(json.loads(text))
        fields = [f for f in schema.fields if f.name != COMMIT_VERSION]
        return T.StructType(fields + [T.StructField(COMMIT_VERSION, T.LongType())])

    def read_changes_uncommitted(self, after: int | None, upto: int) -> DataFrame | None:
        """Change rows in ``(after, upto]`` including a run not yet committed."""
        schema, prefix = self.changes_schema(), f"{COMMIT_VERSION}="
        folders = [name for name in list_children(self.spark, self.changes_root) if name.startswith(prefix)]
        if schema is None or not folders:
            return None
        # only the files of versions in range are listed, so a run does not slow down as versions add up
        wanted = [name for name in folders if (after or 0) < int(name[len(prefix):]) <= upto] or folders[:1]
        df = (self.spark.read.schema(schema).option("basePath", self.changes_root)
              .parquet(*[f"{self.changes_root}/{name}" for name in sorted(wanted)]))
        v = F.col(COMMIT_VERSION)
        cond = v <= F.lit(upto)
        if after is not None:
            cond = cond & (v > F.lit(after))
        df = df.where(cond)
        cols = [c for c in df.columns if c != COMMIT_VERSION]
        return df.select(*cols, v.cast("bigint").alias(COMMIT_VERSION))

    def register(self, version: int) -> None:
        """Create ``<layer>.<dataset>`` over the snapshot and flag its change feed.

        If that name belongs to a table in another folder, this one gets the
        name with a short digest of its own folder behind it.
        """
        spark = self.spark
        location = self.snapshot_path(version).replace("'", "\\'")
        if not self._registered:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.layer}`")
            if self._owner() not in (None, self.changes_root):
                digest = hashlib.sha256(self.base.encode()).hexdigest()[:12]
                self.identifier = table_identifier(self.layer, f"{self.dataset}_{digest}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.identifier} USING parquet "
                      f"LOCATION '{location}'")
            self._registered = True
        spark.sql(f"ALTER TABLE {self.identifier} SET LOCATION '{location}'")
        listed = {name.lower() for name in spark.table(self.identifier).columns}
        added = [f"`{field.name}` {field.dataType.simpleString()}"
                 for field in spark.read.parquet(self.snapshot_path(version)).schema
                 if field.name.lower() not in listed]
        if added:
            spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({', '.join(added)})")
        flag = "true" if self.change_feed else "false"
        spark.sql(f"ALTER TABLE {self.identifier} SET TBLPROPERTIES "
                  f"('stratum.changeFeed' = '{flag}', 'stratum.version' = '{version}', "
                  f"'stratum.changes' = '{self.changes_root}')")

    def _owner(self) -> str | None:
        """The change folder of the table that has this one's catalog name, or None."""
        if not self.spark.catalog.tableExists(self.identifier):
            return None
        properties = {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()}
        return properties.get("stratum.changes", "")
