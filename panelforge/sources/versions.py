"""Tables whose states are published as versions of one folder, the lake.

Every write of a table goes to a new folder. It counts only once a version
names it: a small file that lists, for all tables of the lake, the folders
that hold their rows. A version is written under another name and moved into
place, so readers see a table before or after a write, never in between, and
a run that stops earlier has changed nothing. For a table partitioned by a
column, a write may replace some partitions and keep the others where they are.

Earlier versions stay readable, and :meth:`Lake.restore` makes one current again
for all tables together. Nothing is ever deleted here: :meth:`Lake.unused_folders`
lists what can go. One run at a time may write to a lake; its threads may write
different tables at once.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelforge.sources.lake import Files
from panelforge.sources.tables import clustered, partition_values

#: Name of the folder level that tells the writes of a table apart.
WRITE = "_write"
_publishing = threading.Lock()


@dataclass(frozen=True)
class Written:
    """Rows of a table in their folder, not yet published.

    ``parts`` maps partition folder names (or an empty name, for a table without
    partitions) to the write that holds them; with ``whole`` they are all of the table.
    ``made_from`` may say what the rows were computed from.
    """

    table: str
    schema: StructType
    partition_by: str | None
    parts: dict[str, str]
    whole: bool
    made_from: dict | None = None


@dataclass(frozen=True)
class Lake:
    """A folder of versioned tables, named like ``staging/hours_worked``."""

    root: str

    def _folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -------------------------------------------------------------- versions

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all versions, oldest first."""
        return [int(n) for n in Files(spark).list_names(self._folder("versions")) if n.isdigit()]

    def state(self, spark: SparkSession, version: int | None = None) -> dict[str, dict]:
        """Tables of a version, the current one by default, with their schema and parts."""
        known = self.versions(spark)
        if version is None and not known:
            return {}
        text = Files(spark).read_text(self._folder(f"versions/{version or known[-1]:010d}"))
        if text is None:
            raise ValueError(f"{self.root} has no version {version}")
        return json.loads(text)

    def _put(self, spark: SparkSession, state: dict[str, dict]) -> int:
        files, number = Files(spark), max(self.versions(spark), default=0) + 1
        draft = self._folder(f"versions/draft-{uuid.uuid4().hex}")
        files.write_text(draft, json.dumps(state))
        target = self._folder(f"versions/{number:010d}")
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another run published version {number} of {self.root}")
        return number

    def publish(self, spark: SparkSession, *written: Written) -> int:
        """Make writes current, all at once; returns the number of the new version."""
        with _publishing:
            state = self.state(spark)
            for w in written:
                kept = {} if w.whole or w.table not in state else state[w.table]["parts"]
                state[w.table] = {"schema": w.schema.jsonValue(), "partition_by": w.partition_by, "parts": {**kept, **w.parts},
                                  "made_from": w.made_from}
            return self._put(spark, state)

    def restore(self, spark: SparkSession, version: int) -> int:
        """Make all tables what they were in ``version``, as a new version. Doing it again changes nothing more."""
        with _publishing:
            return self._put(spark, self.state(spark, version))

    def unused_folders(self, spark: SparkSession, oldest: int) -> list[str]:
        """Folders that no version from ``oldest`` on needs: stopped writes, and rows replaced since.

        For the caller to delete while nothing writes to the lake; versions before ``oldest`` can't be read after that.
        """
        states = [self.state(spark, v) for v in self.versions(spark) if v >= oldest]
        used = {(t, part, write) for s in states for t, d in s.items() for part, write in d["parts"].items()}
        tables = {t for v in self.versions(spark) for t in self.state(spark, v)}
        found = []
        for table in sorted(tables):
            for name in Files(spark).list_names(self._folder(table)):
                write = name.removeprefix(f"{WRITE}=")
                parts = {part for t, part, w in used if (t, w) == (table, write)}
                folder = self._folder(f"{table}/{name}")
                if not parts:
                    found.append(folder)
                elif "" not in parts:
                    found += [f"{folder}/{p}" for p in Files(spark).list_names(folder) if "=" in p and p not in parts]
        return found

    # ---------------------------------------------------------------- tables

    def exists(self, spark: SparkSession, table: str) -> bool:
        return table in self.state(spark)

    def read(self, spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
        """A table as published, in its declared columns; a filter on its partition column prunes folders."""
        state = self.state(spark, version)
        if table not in state:
            raise ValueError(f"no table {table!r} in {self.root}")
        schema, parts = StructType.fromJson(state[table]["schema"]), state[table]["parts"]
        if not parts:
            return spark.createDataFrame([], schema)
        folders = [self._folder(f"{table}/{WRITE}={write}/{part}").rstrip("/") for part, write in sorted(parts.items())]
        reader = spark.read.schema(schema)
        if state[table]["partition_by"]:
            reader = reader.option("basePath", self._folder(table))
        return reader.parquet(*folders).select(*[f"`{c}`" for c in schema.names])

    def write(self, rows: DataFrame, table: str, partition_by: str | None = None,
              cluster_by: Sequence[str] = (), whole: bool = True) -> Written:
        """Store rows for ``table`` without publishing them; ``whole`` as in :class:`Written`."""
        spark = rows.sparkSession
        write = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        folder = self._folder(f"{table}/{WRITE}={write}")
        writer = clustered(rows, [partition_by] if partition_by else [], cluster_by).write
        if not partition_by:
            writer.parquet(folder)
            return Written(table, rows.schema, None, {"": write}, True)
        writer.partitionBy(partition_by).parquet(folder)
        names = [f"{partition_by}={v}" for v in partition_values(spark, folder, partition_by)]
        return Written(table, rows.schema, partition_by, dict.fromkeys(names, write), whole)

    def replace(self, rows: DataFrame, table: str, partition_by: str | None = None, cluster_by: Sequence[str] = (),
                made_from: dict | None = None) -> DataFrame:
        """Store rows as the whole table, publish them, and return the table read back."""
        self.publish(rows.sparkSession, replace(self.write(rows, table, partition_by, cluster_by), made_from=made_from))
        return self.read(rows.sparkSession, table)
