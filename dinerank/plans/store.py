"""The store that weekly runs read and advance.

Parquet has no MERGE and a table cannot be overwritten while it is read, so
every write goes to a new folder of its own and nothing is ever overwritten
or deleted:

    <root>/restaurant_current/after=<crawl>-<token>/   full table after that crawl
    <root>/place_photos/after=<crawl>-<token>/
    <root>/change_state/after=<crawl>-<token>/
    <root>/change_log/crawl_id=<crawl>/attempt-<token>/ that crawl's events only
    <root>/ingest/<token>/{snapshots,errors,run_times}/crawl_id=<crawl>/
    <root>/commits/record-<n>/                           one commit record

A commit record lists the applied crawls, the change-log folder of each and
the folder of each current table, mart and quality report. A crawl becomes visible only when a record
listing it is written, after all its tables; a run stopped before that leaves
folders no record points to, and its retry writes new ones. So no event is lost
or logged twice, and a retried crawl "replaces" its output by pointing the next
record at the new folders. Readers start from the base folder (the store the
earlier weekly runs left) and add what the newest record lists. Without a base
folder, all tables start empty. A record is named by its number alone, so of two
runs that write the same one, the second fails.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dinerank import schemas
from dinerank.sources.tables import empty_table, read_table

VERSIONED = ("restaurant_current", "place_photos", "change_state")

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("gen", T.IntegerType()),
        T.StructField("crawls", T.ArrayType(T.IntegerType())),
        T.StructField("logs", T.MapType(T.IntegerType(), T.StringType())),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("inputs", T.MapType(T.IntegerType(), T.StringType())),
    ]
)


@dataclass
class Head:
    """A commit: its generation, the crawls it lists (ascending), the change-log
    folder of each crawl, the folder of each current table and the ingest pass
    each crawl was applied from."""

    gen: int = -1
    crawls: list[int] = field(default_factory=list)
    logs: dict[int, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    inputs: dict[int, str] = field(default_factory=dict)

    @property
    def last(self) -> int | None:
        return self.crawls[-1] if self.crawls else None


def token() -> str:
    return uuid.uuid4().hex[:12]


class Store:
    """Versioned tables over a read-only base folder, or over nothing."""

    def __init__(self, spark: SparkSession, base: str | None, root: str):
        self.spark = spark
        self.base = base
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # ------------------------------------------------------------ commits

    def commits(self) -> list[Head]:
        """Every commit record, oldest first (one small row per applied crawl)."""
        try:
            records = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
            rows = records.parquet(self.path("commits")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        heads = [
            Head(
                int(r["gen"]),
                sorted(int(c) for c in r["crawls"]),
                dict(r["logs"] or {}),
                dict(r["tables"] or {}),
                dict(r["inputs"] or {}),
            )
            for r in rows
        ]
        return sorted(heads, key=lambda h: h.gen)

    def head(self) -> Head:
        """The newest commit; an empty head before any crawl was applied."""
        found = self.commits()
        return found[-1] if found else Head()

    def _record(self, head: Head) -> Head:
        if self.head().gen >= head.gen:
            raise RuntimeError(f"another run has advanced the store past generation {head.gen - 1}; run again on top of it")
        row = self.spark.createDataFrame([(head.gen, head.crawls, head.logs, head.tables, head.inputs)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(self.path("commits", f"record-{head.gen}"))
        return head

    def commit(self, head: Head, crawl_id: int, log_dir: str, tables: dict[str, str], inputs: str) -> Head:
        """Make ``crawl_id`` applied on top of ``head`` with one small new record."""
        return self._record(
            Head(
                head.gen + 1,
                [*head.crawls, crawl_id],
                {**head.logs, crawl_id: log_dir},
                {**head.tables, **tables},
                {**head.inputs, crawl_id: inputs},
            )
        )

    def commit_step(self, head: Head, tables: dict[str, str], logs: dict[int, str] | None = None) -> Head:
        """Make written tables and change-log folders current without marking a crawl as applied."""
        return self._record(Head(head.gen + 1, head.crawls, {**head.logs, **(logs or {})}, {**head.tables, **tables}, head.inputs))

    def replace(self, head: Head, crawls: list[int], logs: dict[int, str], tables: dict[str, str], inputs: dict[int, str]) -> Head:
        """A new record with the given crawls, log folders and ingest passes in place of those of ``head``."""
        return self._record(Head(head.gen + 1, crawls, logs, {**head.tables, **tables}, inputs))

    def rollback(self, head: Head, keep_below: int) -> Head:
        """A new record equal to the last one that listed only crawls below ``keep_below``."""
        kept = [c for c in head.crawls if c < keep_below]
        if kept == head.crawls:
            return head
        earlier = [h for h in self.commits() if h.crawls == kept]
        target = earlier[-1] if earlier else Head()
        return self._record(Head(head.gen + 1, target.crawls, target.logs, target.tables, target.inputs))

    # ------------------------------------------------------------ reads

    def base_table(self, name: str) -> DataFrame:
        """A table as earlier runs left it in the base folder, or an empty one."""
        return empty_table(self.spark, name) if self.base is None else read_table(self.spark, self.base, name)

    def table(self, name: str, head: Head | None = None) -> DataFrame:
        """A versioned table as the commit ``head`` (default: newest) left it."""
        head = head or self.head()
        if name not in head.tables:
            return self.base_table(name)
        return self.read(head.tables[name], schemas.TABLES[name])

    def change_log(self, head: Head | None = None) -> DataFrame:
        """The base log plus the events of every crawl the commit lists."""
        head = head or self.head()
        log = self.base_table("change_log")
        dirs = list(head.logs.values())
        if dirs:
            log = log.unionByName(self.read_many(dirs, schemas.CHANGE_LOG))
        return log

    def read(self, path: str, schema: T.StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def read_or_empty(self, path: str, schema: T.StructType | str) -> DataFrame:
        """A written partition, or an empty typed frame when it was never written
        (for example the snapshot of a crawl whose every attempt failed)."""
        try:
            return self.read(path, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.read(os.path.dirname(path), schema)  # the output itself must be there
            return self.spark.createDataFrame([], schema)

    def read_many(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    # ------------------------------------------------------------ writes

    def write_new(self, folder: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` into a new folder named ``folder`` plus a unique token; returns its path."""
        target = self.path(f"{folder}-{token()}")
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(target)
        return target

    def read_back(self, folder: str, df: DataFrame) -> DataFrame:
        """Write ``df`` into a new folder and read it from there."""
        return self.read(self.write_new(folder, df), df.schema)

    def write_version(self, name: str, crawl_id: int, df: DataFrame) -> str:
        """Write the table as it stands after ``crawl_id``; returns the new folder."""
        return self.write_new(os.path.join(name, f"after={crawl_id}"), df)

    def write_events(self, crawl_id: int, df: DataFrame) -> str:
        """Write one crawl's change events into a new folder of its log partition."""
        return self.write_new(os.path.join("change_log", f"crawl_id={crawl_id}", "attempt"), df)

    def output(self, name: str, head: Head | None = None) -> DataFrame:
        """A published output (mart, report, violations or boards), as last written."""
        return self.spark.read.parquet((head or self.head()).tables[name])


@dataclass
class Ingested:
    """Where one ingest pass wrote its per-crawl snapshots, error rows and run times."""

    folder: str

    def part_root(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def part(self, name: str, crawl_id: int) -> str:
        return os.path.join(self.folder, name, f"crawl_id={crawl_id}")


def ingest_folder(store: Store) -> Ingested:
    return Ingested(store.path("ingest", token()))

