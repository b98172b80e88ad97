"""The sink for every job: Parquet tables managed with the write-audit-publish pattern.

Spark writes each table, or each set of months, to a new folder. A small versioned JSON manifest lists
the current folders, so creating one file publishes any number of tables atomically. A job that stops
before publishing leaves only unreferenced folders, and nothing is ever overwritten in place.
"""

import json
import re
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from firmatlas.errors import WarehouseUnfinished
from firmatlas.operators.joins import coalesce_if_small
from firmatlas.sources.storage import Location, ScratchFolder, create_scratch_folder
from firmatlas.sources.tables import create_empty_df

WRITE_COLUMN = "warehouse_write"


@dataclass(frozen=True)
class Draft:
    """Table data that has been written but is not yet visible to readers.

    ``replaces`` lists the partitions to replace on publish; ``None`` means the whole table. With multiple
    partition columns, the first identifies these partitions and the rest only organize rows into subfolders.
    """

    name: str
    schema: StructType
    folders: tuple[str, ...]
    replaces: frozenset[str] | None = None

    def only(self, partitions: Iterable[str]) -> "Draft":
        """Return a draft that replaces exactly these partitions. Any for which it has no rows become empty."""
        selected = frozenset(partitions)
        return replace(
            self,
            folders=tuple(
                f for f in self.folders if _get_first_partition_value(f) in selected
            ),
            replaces=selected,
        )

    def values(self, column: str) -> set[str | None]:
        """Return the distinct values of a partition column across the draft's folders."""
        return {_get_partition_value(folder, column) for folder in self.folders}

    def having(self, column: str, values: Iterable[str]) -> "Draft":
        """Return a draft filtered to the folders with the given values of a partition column."""
        selected = set(values)
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if _get_partition_value(folder, column) in selected
            ),
        )

    def emptied(self, partitions: Iterable[str]) -> "Draft":
        """Return a draft that truncates the given partitions."""
        return replace(self, folders=(), replaces=frozenset(partitions))

    def appended(self) -> "Draft":
        """Return a draft that appends its rows without replacing any partitions."""
        return replace(self, replaces=frozenset())


class Warehouse:
    """A snapshot of the tables and notes under a root folder, taken when opened, plus this instance's own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self._lock = threading.Lock()
        self._own_folders: dict[str, tuple[ScratchFolder, set[str]]] = {}
        manifest_names = [
            name for name in (self.root / "published").names() if name.endswith(".json")
        ]
        self.version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )
        manifest = (
            json.loads(self._record(self.version).read_text()) if manifest_names else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, str(create_scratch_folder(spark)))

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def partitions(self, name: str) -> list[str]:
        return sorted(
            {_get_first_partition_value(folder) for folder in self._folders(name)}
            - {None}
        )

    def current(self, name: str) -> Draft:
        """Return a published table as a draft, for republishing in part or under another name."""
        if name not in self._tables:
            raise KeyError(f"the warehouse at {self.root} has no table {name!r}")
        return Draft(
            name,
            StructType.fromJson(self._tables[name]["schema"]),
            tuple(self._folders(name)),
        )

    def read(
        self, table: str | Draft, if_missing: str | StructType | None = None
    ) -> DataFrame:
        """Read a table or a draft. If ``if_missing`` provides a schema, a missing table is read as empty."""
        if isinstance(table, str):
            if if_missing and table not in self._tables:
                return create_empty_df(self.spark, if_missing)
            table = self.current(table)
        if not table.folders:
            return create_empty_df(self.spark, table.schema)
        quoted_columns = [
            "`" + name.replace("`", "``") + "`" for name in table.schema.names
        ]
        scans = (df.selectExpr(*quoted_columns) for df in self.scans(table, self.spark))
        return coalesce_if_small(reduce(DataFrame.union, scans))

    def scans(self, table: Draft, spark: SparkSession) -> Iterable[DataFrame]:
        """Yield one scan per folder layout in the draft (usually just one), including all partition columns."""
        for (table_path, _), folders in groupby(
            sorted(table.folders, key=_parse_folder_layout), _parse_folder_layout
        ):
            reader = spark.read.schema(table.schema).option(
                "basePath", str(self.root / table_path)
            )
            yield reader.parquet(*(str(self.root / folder) for folder in folders))

    def draft(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | Sequence[str] | None = None,
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save,
    ) -> Draft:
        """Write the DataFrame without publishing it. A partitioned draft replaces only the partitions it contains."""
        table_path = "tables/" + re.sub("[^0-9A-Za-z]+", "_", name)
        folder = ScratchFolder(self.root / table_path, f"{WRITE_COLUMN}=w")
        path = f"{table_path}/{folder.name}"
        partition_columns = (
            [partition_by] if isinstance(partition_by, str) else partition_by
        )
        self._own_folders[path] = folder, {path}
        writer = df.write.format("parquet").option("compression", "zstd")
        schema = df.schema.toNullable()
        save(
            writer.partitionBy(*partition_columns) if partition_columns else writer,
            str(folder),
        )
        if not partition_columns:
            return Draft(name, schema, (path,))
        folders = tuple(
            f"{path}/{entry}"
            for entry in folder.matching(
                "/".join(f"{column}=*" for column in partition_columns)
            )
        )
        self._own_folders[path] = folder, set(folders) or {path}
        return Draft(
            name, schema, folders, frozenset(map(_get_first_partition_value, folders))
        )

    def publish(self, *drafts: Draft, **notes: Any) -> None:
        """Publish the drafts and notes atomically. Fails if another job has published a newer version."""
        with self._lock:
            tables = dict(self._tables)
            for draft in drafts:
                existing_folders = (
                    []
                    if draft.replaces is None
                    else tables.get(draft.name, {}).get("folders", [])
                )
                retained_folders = [
                    folder
                    for folder in existing_folders
                    if _get_first_partition_value(folder) not in draft.replaces
                ]
                tables[draft.name] = {
                    "schema": draft.schema.jsonValue(),
                    "folders": [*retained_folders, *draft.folders],
                }
            notes = {**self.notes, **notes}
            self._record(self.version + 1).create_text(
                json.dumps({"notes": notes, "tables": tables})
            )
            self._tables, self.notes, self.version = tables, notes, self.version + 1

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table or, with ``partition_by``, only the partitions present in the DataFrame."""
        self.publish(self.draft(name, df, partition_by))

    def require_finished(self) -> None:
        if self.notes.get("unfinished"):
            raise WarehouseUnfinished(
                f"the last build of {self.root} did not finish; run it again"
            )

    def tidy(self) -> None:
        """Delete folders written by this instance that no table references. Call only when no draft is pending."""
        referenced_folders = self._in_use()
        for path, (folder, written_folders) in list(self._own_folders.items()):
            if (
                retained_folders := written_folders & referenced_folders
            ) != written_folders:
                folder.remove(
                    except_for=[
                        retained.removeprefix(f"{path}/")
                        for retained in retained_folders
                    ]
                )
                self._own_folders[path] = folder, retained_folders
            if not retained_folders:
                del self._own_folders[path]

    def unused_folders(self) -> list[str]:
        """List replaced, expired and orphaned folders from earlier runs, for an operator to delete."""
        referenced_folders = self._in_use()

        def find_unreferenced(parent: str) -> Iterable[str]:
            for name in (self.root / parent).names():
                path = f"{parent}/{name}"
                if any(
                    referenced.startswith(f"{path}/")
                    for referenced in referenced_folders
                ):
                    yield from find_unreferenced(path)
                elif path not in referenced_folders and name != "_SUCCESS":
                    yield str(self.root / path)

        return list(find_unreferenced("tables"))

    def _in_use(self) -> set[str]:
        return {folder for name in self._tables for folder in self._folders(name)}

    def _folders(self, name: str) -> list[str]:
        return self._tables.get(name, {}).get("folders", [])

    def _record(self, version: int) -> Location:
        return self.root / "published" / f"{version:010d}.json"


def _parse_folder_layout(folder: str) -> tuple[str, int]:
    """Return the table path and depth of a folder of the form ``tables/<table>/<write>[/<column>=<value>...]``."""
    return "/".join(folder.split("/")[:2]), folder.count("/")


def _get_partition_value(folder: str, column: str) -> str | None:
    match = re.search(f"/{column}=([^/]*)", folder)
    return match and unquote(match[1])


def _get_first_partition_value(folder: str) -> str | None:
    segments = folder.split("/")
    return unquote(segments[3].partition("=")[2]) if len(segments) > 3 else None
