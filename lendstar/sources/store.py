"""Parquet tables registered in the Spark catalog, written stage-then-publish.

Plain Parquet has no transactions.  Every write therefore lands in a fresh
folder under the namespace's location and is checked there; only then is the
catalog table pointed at it.  Readers never see a half-written table, a job
that fails before publishing leaves the previous tables untouched, and a
rebuild never deletes files (earlier versions stay until retention removes
them).  Tables are external, so dropping the namespace drops only catalog
entries.

A partitioned table is a set of loads: each write is a folder of its own, and
its partitions carry the load's name besides their own values.  Appending to
such a table adds the load's partitions to the catalog and copies nothing.
``save_version`` records which folders several tables consist of, and
``restore`` points all of them back at these, so a load of many tables can be
undone as one.  Appends to a table without partitions go into its folder with
``insertInto`` and can't be undone; callers make all appends idempotent by
adding only keys that the table lacks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lendstar.sources import files
from lendstar.sources.workspace import run_id

LOAD = "load"  # partition column that names the write a row came with
VERSIONS, CATALOG = "_versions", "_db"


@dataclass(frozen=True)
class Staged:
    name: str
    path: str
    ddl: str
    partition_by: tuple[str, ...]
    loads: tuple[str, ...] = ()  # of a partitioned table
    partitions: tuple[str, ...] = ()  # folders below the table's own; if none are named, all of the loads


def ddl_of(schema) -> str:
    """Column list of a schema in DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _ddl(df: DataFrame) -> str:
    return ddl_of(df.schema)


def _loads(partitions: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(sorted({p.split("/")[0].removeprefix(f"{LOAD}=") for p in partitions}))


class Store:
    """One namespace (catalog database) whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure(self) -> Store:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/{CATALOG}'")
        return self

    def recreate(self) -> Store:
        """Drops the namespace (catalog entries only; files stay) and creates it empty."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        return self.ensure()

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        df = self.spark.table(self.qualified(name))
        return df.drop(LOAD) if self._is_partitioned(name) else df

    def _is_partitioned(self, name: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{name}"))

    def stage(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), max_rows: int = 0) -> Staged:
        """Writes ``df`` to a new folder and returns a handle; the catalog is not touched.

        No file gets more than ``max_rows`` rows, if given.
        """
        load = run_id("v")
        path = f"{self.location}/{name}/{LOAD}={load}" if partition_by else f"{self.location}/{name}/{load}"
        writer = df.write.mode("errorifexists").format("parquet").option("maxRecordsPerFile", max_rows)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return Staged(name, path, _ddl(df), tuple(partition_by), (load,) if partition_by else ())

    def stage_split(self, name: str, df: DataFrame, flag: str, schema) -> tuple[Staged | None, Staged | None]:
        """Writes ``df`` once, split on the boolean column ``flag``.

        Returns a handle on the rows where ``flag`` is true and one on the rest
        (None for a side with no rows), both read with ``schema``.  Which sides
        hold rows is read from the written file listing, without another job.
        """
        whole = self.stage(f"_split_{name}", df, (flag,))
        files = self.spark.read.schema(whole.ddl).format("parquet").load(whole.path).inputFiles()
        ddl = ddl_of(schema)
        sides = []
        for value in ("true", "false"):
            folder = f"{whole.path}/{flag}={value}"
            sides.append(Staged(name, folder, ddl, ()) if any(f"/{flag}={value}/" in f for f in files) else None)
        return sides[0], sides[1]

    def read_staged(self, staged: Staged) -> DataFrame:
        # The declared schema also reads a staged table that came out empty (no data files).
        return self.spark.read.schema(staged.ddl).format("parquet").load(staged.path)

    def current(self, name: str) -> Staged | None:
        """A handle on the data that a catalog table points at now; None without such a table."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        path = next(r.data_type for r in rows if r.col_name == "Location")
        partition_by = tuple(c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}")
                             if c.isPartition and c.name != LOAD)
        partitions = tuple(self._partitions(name)) if partition_by else ()
        return Staged(name, path, _ddl(self.table(name)), partition_by, _loads(partitions), partitions)

    def _partitions(self, name: str) -> list[str]:
        """Folders of the table's partitions, below the table's own."""
        return [r.partition for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()]

    def publish(self, *staged: Staged) -> None:
        """Points each catalog table at its staged folder, in the order given.

        If one fails, all of them point at their previous folders again.
        """
        self._publish_or_restore(staged, [s.name for s in staged])

    def publish_only(self, *staged: Staged) -> None:
        """Drops the namespace and creates it with these tables; a failure brings all previous tables back."""
        names = [t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary] if (
            self.spark.catalog.databaseExists(self.database)) else []
        self._publish_or_restore(staged, [*names, *(s.name for s in staged)], recreate=True)

    def _publish_or_restore(self, staged: tuple[Staged, ...], names: list[str], recreate: bool = False) -> None:
        before = {name: self.current(name) for name in names}
        try:
            if recreate:
                self.recreate()
            self._point(*staged)
        except Exception:
            self._bring_back(before)
            raise

    def _bring_back(self, tables: dict[str, Staged | None]) -> None:
        self.ensure()
        for name, old in tables.items():
            if old is None:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            else:
                self._point(old)

    def _point(self, *staged: Staged) -> None:
        for s in staged:
            table = self.qualified(s.name)
            if s.partition_by:
                # A partitioned table keeps its list of partitions, so it is re-registered.
                parts = ", ".join([LOAD, *s.partition_by])
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(f"CREATE TABLE {table} ({s.ddl}, `{LOAD}` string) USING parquet PARTITIONED BY ({parts}) "
                               f"LOCATION '{self.location}/{s.name}'")
                self._add_loads(s)
            elif self.exists(s.name):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{s.path}'")
            else:
                self.spark.sql(f"CREATE TABLE {table} ({s.ddl}) USING parquet LOCATION '{s.path}'")
            self.spark.catalog.refreshTable(f"{self.database}.{s.name}")

    def _add_loads(self, staged: Staged) -> None:
        """Adds the staged partitions to the table, in one statement."""
        def literal(value: str | None) -> str:
            return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

        specs = [files.partition_values(folder) for folder in self._staged_partitions(staged)]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.qualified(staged.name)} ADD IF NOT EXISTS " + " ".join(
                "PARTITION (" + ", ".join(f"`{name}`={literal(value)}" for name, value in spec.items()) + ")" for spec in specs))

    def _staged_partitions(self, staged: Staged) -> tuple[str, ...]:
        return staged.partitions or tuple(f"{LOAD}={load}/{folder}" for load in staged.loads for folder in files.partitions(
            self.spark, f"{self.location}/{staged.name}/{LOAD}={load}", len(staged.partition_by)))

    def swap(self, staged: Staged, replaced: set[str]) -> None:
        """Puts a staged load in the place of some partitions of its table; the others stay where they are."""
        now = self.current(staged.name)
        partitions = (*(p for p in now.partitions if p not in replaced), *self._staged_partitions(staged))
        self.publish(replace(now, loads=_loads(partitions), partitions=partitions))

    def save_version(self, *names: str) -> str:
        """Records which folders these tables consist of now; returns the name of the record."""
        version = run_id("version")
        tables = {name: self.current(name) for name in names}
        files.write_text(self.spark, f"{self.location}/{VERSIONS}/{version}",
                         json.dumps({name: t and asdict(t) for name, t in tables.items()}))
        return version

    def versions(self) -> list[str]:
        """All recorded versions, the oldest first."""
        return [name for name in files.children(self.spark, f"{self.location}/{VERSIONS}") if name.startswith("version-")
                and not name.endswith(".part")]

    def recorded(self, version: str) -> dict[str, Staged | None]:
        """What each table of a version consisted of; None for a table that did not exist."""
        stored = json.loads(files.read_text(self.spark, f"{self.location}/{VERSIONS}/{version}"))
        return {name: t and Staged(t["name"], t["path"], t["ddl"], tuple(t["partition_by"]), tuple(t["loads"]),
                                  tuple(t.get("partitions", ())))
                for name, t in stored.items()}

    def restore(self, version: str) -> None:
        """Brings all tables of a version back to what they held then, or none of them.

        Only the catalog changes, so restoring twice is the same as once, and a
        restore that was cut off is finished by the next one.
        """
        wanted = self.recorded(version)
        before = {name: self.current(name) for name in wanted}
        try:
            self._bring_back(wanted)
        except Exception:
            self._bring_back(before)
            raise

    @contextmanager
    def all_or_none(self, *names: str) -> Iterator[str]:
        """Runs a load of several tables; if it fails, all of them go back to what they held before.

        The version from before stays on record.  ``restore`` undoes the load
        with it later, also one whose driver was lost between two tables.
        """
        version = self.save_version(*names)
        try:
            yield version
        except BaseException:
            self.restore(version)
            raise

    def unused_folders(self) -> list[tuple[str, str]]:
        """(table, folder) for all data folders here that no table or partition of the namespace points at.

        Where some data in a folder is in use, the unused folders within it are listed instead.
        """
        used = set()
        for t in self.spark.catalog.listTables(self.database):
            if not t.isTemporary:
                now = self.current(t.name)
                home = files.absolute(self.spark, now.path)
                used |= {f"{home}/{p}" for p in self._partitions(t.name)} if now.partition_by else {home}
        # Every folder on the way to data in use.
        above = {folder[:i] for folder in used for i in range(len(folder)) if folder[i] == "/"}

        def unused(folder: str) -> Iterator[str]:
            if folder in above:
                for name in files.children(self.spark, folder):
                    yield from unused(f"{folder}/{name}")
            elif folder not in used and files.is_folder(self.spark, folder):
                yield folder

        home = files.absolute(self.spark, self.location)
        return [(table, folder) for table in files.children(self.spark, home) if table not in (VERSIONS, CATALOG)
                for load in files.children(self.spark, f"{home}/{table}") for folder in unused(f"{home}/{table}/{load}")]

    def declare(self, name: str, schema) -> None:
        """Creates an empty table with a declared schema unless the table exists."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def declare_all(self, tables: dict) -> None:
        """Creates every table of ``tables`` (name -> schema) that does not exist yet."""
        for name, schema in tables.items():
            self.declare(name, schema)

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        self.publish(self.stage(name, df, partition_by))

    def add(self, staged: Staged) -> None:
        """Appends a staged load to its partitioned table; the data stays where it was staged."""
        self._add_loads(staged)
        self.spark.catalog.refreshTable(f"{self.database}.{staged.name}")

    def append(self, name: str, df: DataFrame) -> None:
        """Appends rows to the current table (columns matched by name)."""
        columns, now = self.table(name).columns, self.current(name)
        if now.partition_by:
            return self.add(self.stage(name, df.select(*columns), now.partition_by))
        df.select(*columns).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
