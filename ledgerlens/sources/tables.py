"""Publishing and reading layer tables (silver_*, gold_*, audit reports).

No write touches files that readers use.  Every write puts its rows into a
folder of its own, and one entry in the store's log then makes them part of
their tables.  The entry is a single small file, so it is there or not: a write
that stops part way changes nothing, several tables change at once, and of two
writers of the same table the later one leaves it complete.  Earlier versions
stay readable and can be made current again.

A table is a list of folders.  One holds all rows; further ones hold what was
added (``append``) or the new rows of changed keys (``upsert``), so a small change
is a small write.  Readers merge them, and once there are many they are written
as one again.  Tables are also views ``{database}.{name}`` in the session catalog.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

LOG_SCHEMA = "version long, entry string, table string, folders array<string>, keys array<string>, batches array<string>"
# Folders of changes that a table may have before they are merged into one.
MAX_CHANGES = 12
# Spark replaces a view by dropping and creating it, so writers take turns.
_replacing_views = threading.Lock()


class _State(NamedTuple):
    """What a table consists of, and the labels of the batches worked into it since it was last replaced."""

    folders: list[str]
    keys: list[str] = []
    batches: list[str] = []


@dataclass
class TableStore:
    """Where a run's tables live: a catalog database and a folder for its files."""

    spark: SparkSession
    database: str = "ledgerlens"
    location: str | None = None

    @property
    def root(self) -> str:
        if self.location:
            return self.location.rstrip("/")
        warehouse = self.spark.conf.get("spark.sql.warehouse.dir")
        return f"{warehouse.rstrip('/')}/{self.database}.db"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    # The log: one small file for each change of the store.

    def log(self) -> list[Row]:
        """All entries, the oldest first; as many as there were writes."""
        reader = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
        try:
            return sorted(reader.parquet(self.path("table_log")).collect(), key=lambda row: (row.version, row.entry))
        except AnalysisException:
            return []

    def _state(self, name: str, version: int | None = None, log: list[Row] | None = None) -> _State | None:
        rows = [row for row in (self.log() if log is None else log) if row.table == name and (version is None or row.version <= version)]
        return _State(rows[-1].folders, rows[-1]["keys"], rows[-1].batches) if rows else None

    def _commit(self, tables: dict[str, _State]) -> int:
        """Make these the current states of their tables, all at once; returns the version."""
        log, entry = self.log(), uuid.uuid4().hex
        version = log[-1].version + 1 if log else 1
        rows = [(version, entry, name, *state) for name, state in tables.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(self.path(f"table_log/{entry}"))
        self.ensure_database()
        with _replacing_views:
            log = self.log()  # another writer may have changed the tables since
            for name in tables:
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {self._select(self._state(name, log=log))}")
        return version

    def _write(self, df: DataFrame, name: str) -> str:
        folder = self.path(f"{name}/{uuid.uuid4().hex}")
        df.write.parquet(folder)
        return folder

    # Reading.

    def _select(self, state: _State) -> str:
        """SQL for the rows of a table: of each key the last change, or the first folder's row if there is none."""
        whole, *changes = [f"parquet.`{folder}`" for folder in state.folders]
        if not changes:
            return f"SELECT * FROM {whole}"
        columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(state.folders[0]).columns)
        if not state.keys:
            return " UNION ALL ".join(f"SELECT {columns} FROM {part}" for part in (whole, *changes))
        changed = " UNION ALL ".join(f"SELECT {columns}, {i} AS __place FROM {part}" for i, part in enumerate(changes))
        same = " AND ".join(f"old.`{k}` <=> new.`{k}`" for k in state.keys)
        key_list = ", ".join(f"`{k}`" for k in state.keys)
        return (f"SELECT old.* FROM (SELECT {columns} FROM {whole}) AS old LEFT ANTI JOIN ({changed}) AS new ON {same} UNION ALL "
                f"SELECT last.* FROM (SELECT max_by(struct({columns}), __place) AS last FROM ({changed}) GROUP BY {key_list})")

    def exists(self, name: str) -> bool:
        return self._state(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as it is now, or as it was when ``version`` was the last one."""
        state = self._state(name, version)
        if state is None:
            raise ValueError(f"no table {name} in {self.root}" + (f" at version {version}" if version else ""))
        return self.spark.sql(self._select(state))

    def has_batch(self, name: str, batch: str) -> bool:
        """Whether a batch with this label has been worked into table ``name``."""
        state = self._state(name)
        return state is not None and batch in state.batches

    # Writing.

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return it."""
        self.publish_all({name: df})
        return self.read(name)

    def publish_all(self, tables: dict[str, DataFrame], batch: str | None = None) -> int:
        """Replace several tables at once; returns the version that holds them."""
        return self._commit({name: _State([self._write(df, name)], batches=[batch] if batch else []) for name, df in tables.items()})

    def change(self, upserts: dict[str, tuple[DataFrame, list[str]]], appends: dict[str, DataFrame] | None = None,
               batch: str | None = None) -> int:
        """Change several tables at once; tables that do not exist yet are created.

        ``upserts`` gives new rows and the columns that tell which row they replace (NULL is an ordinary value; one new row
        for each key), and ``appends`` rows to add.  Writers that change the same table at the same time both take effect.
        """
        given = {**upserts, **{name: (df, []) for name, df in (appends or {}).items()}}
        new = {name: [self._write(df, name)] for name, (df, _) in given.items()}
        version, label = 0, [batch] if batch else []
        while new:
            log = self.log()
            before = {name: self._state(name, log=log) or _State([]) for name in new}
            version = self._commit({name: _State(state.folders + new[name], given[name][1], state.batches + label)
                                    for name, state in before.items()})
            # Of writers that started from the same state only one is current now: add what it lacks.
            log = self.log()
            missing = {name: [] for name in new}
            for row in log:
                known = before[row.table].folders if row.table in before else None
                if known is not None and row.version == version and row.folders[:len(known)] == known:
                    current = self._state(row.table, log=log).folders
                    missing[row.table] += [folder for folder in row.folders[len(known):] if folder not in current]
            new = {name: folders for name, folders in missing.items() if folders}
        for name in given:
            if len(self._state(name).folders) > MAX_CHANGES:
                self.compact(name)
        return version

    def upsert(self, changes: DataFrame, name: str, keys: str | list[str]) -> DataFrame:
        """Insert new and replace known rows of table ``name``, told apart by ``keys``; returns the table."""
        self.change({name: (changes, [keys] if isinstance(keys, str) else list(keys))})
        return self.read(name)

    def compact(self, name: str) -> None:
        """Write the merged rows of a table into one folder; what readers see stays the same."""
        state = self._state(name)
        folder = self._write(self.spark.sql(self._select(state)), name)
        now = self._state(name)
        # Changes made meanwhile stay on top.
        if now.folders[:len(state.folders)] == state.folders:
            self._commit({name: now._replace(folders=[folder, *now.folders[len(state.folders):]])})

    def restore(self, version: int) -> int:
        """Make every table of an earlier version current again, as a new version."""
        names = {row.table for row in self.log() if row.version <= version}
        return self._commit({name: self._state(name, version) for name in sorted(names)})
