"""Read the source tables from a folder of Parquet tables."""

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from firmatlas.operators.joins import coalesce_if_small
from firmatlas.sources.schemas import (
    REFERENCE_TABLES,
    MONTH_COLUMN,
    OPTIONAL_TABLES,
    REGISTRY_TABLES,
    SOURCE_SCHEMAS,
)
from firmatlas.sources.storage import Location

MONTH_PATTERN = re.compile("[0-9]{4}-(0[1-9]|1[0-2])")

# Maps each loaded reference table in use to its delivery month.
Versions = dict[str, str]


class RootShards(NamedTuple):
    """One month of the registry tables, sharded by company root. ``hot`` is empty if every row is bucketed."""

    buckets: int
    bucketed: Mapping[str, DataFrame]
    hot: Mapping[str, DataFrame]


class RawMonth(NamedTuple):
    row_count: int
    extract_date: dt.date | None
    last_loaded: dt.date | None


class RegistryStorageMetadata:
    """Registry table metadata available without a scan. This default, for externally written files, provides none."""

    def shares(self, month: str) -> RootShards | None:
        return None

    def months(self, table: str) -> Mapping[str, RawMonth] | None:
        return None


@dataclass(frozen=True)
class SourceTables:
    """Source tables stored at ``<folder>/<name>.parquet``; each may be one file or a folder, partitioned or not."""

    spark: SparkSession
    folder: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    editions: Versions = field(default_factory=dict)
    storage: RegistryStorageMetadata = RegistryStorageMetadata()

    def __contains__(self, name: str) -> bool:
        return (
            name in self.overrides
            or self.folder is not None
            and self._location(name).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name in OPTIONAL_TABLES and name not in self:
            return create_empty_df(self.spark, SOURCE_SCHEMAS[name])
        df = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            str(self._location(name))
        )
        return coalesce_if_small(df) if name in REFERENCE_TABLES else df

    def replacing(self, **overrides: DataFrame) -> "SourceTables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        storage = (
            self.storage
            if overrides.keys().isdisjoint(REGISTRY_TABLES)
            else RegistryStorageMetadata()
        )
        return replace(self, overrides={**self.overrides, **overrides}, storage=storage)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        location = self._location(name)
        if location.names() != [f"{name}.parquet"]:
            return reader.parquet(str(location))
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _location(self, name: str) -> Location:
        if self.folder is None:
            raise ValueError(
                f"{name} has not been loaded, and there is no folder of source tables"
            )
        return Location(self.spark, self.folder) / f"{name}.parquet"


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    null_struct = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(0).select(null_struct.alias("row")).select("row.*")


def validate_month(month: str) -> str:
    if not MONTH_PATTERN.fullmatch(month):
        raise ValueError(f"a month is written YYYY-MM, not {month!r}")
    return month


def get_extract_dates(raw_df: DataFrame) -> dict[str, dt.date | None]:
    """Return the latest extract date for each month of a raw table, in ascending month order."""
    return dict(
        sorted(raw_df.groupBy(MONTH_COLUMN).agg(F.max("data_referencia")).collect())
    )


def get_latest_extract_date(raw_df: DataFrame) -> dict[str, dt.date | None]:
    """Return the last entry of ``get_extract_dates``, computed without a shuffle."""
    return dict(
        raw_df.select(MONTH_COLUMN, "data_referencia")
        .orderBy(desc(MONTH_COLUMN), desc("data_referencia"))
        .take(1)
    )
