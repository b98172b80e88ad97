"""Storage layout of the raw registry tables: partitioned by month and entity, and bucketed by company root if large.

Sites, companies and regimes are joined on root in every build, check and audit, but loaded only once. The load
therefore shuffles once and buckets the three tables identically. The few hot roots that would skew a bucket are
spread evenly over a separate ``share`` partition instead; their companies are few enough to broadcast.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from firmatlas.functions.expressions import columns, literal, map_lookup, named, is_in
from firmatlas.operators.joins import SAMPLE_FRACTION, find_hot_keys, source_bytes
from firmatlas.operators.staging import ROOT
from firmatlas.sources.buckets import read_bucketed, save_bucketed
from firmatlas.sources.footers import aggregate_footer_stats
from firmatlas.sources.schemas import (
    BUCKET_ROOT,
    MONTH_COLUMN,
    REGISTRY_TABLES,
    build_raw_schema,
)
from firmatlas.sources.tables import (
    RawMonth,
    RegistryStorageMetadata,
    RootShards,
    SourceTables,
)
from firmatlas.sources.warehouse import WRITE_COLUMN, Draft, Warehouse

PARTITION_COLUMNS = (MONTH_COLUMN, "entity", "share")
# Values of the ``share`` partition column. Malformed records go to a partition that is never published.
WHOLE = "all"
REJECTED = "rejected"
BUCKETED = "bucketed"
HOT = "hot"

# Compressed input bytes per bucket. A smaller load has so few companies that they are broadcast anyway.
BUCKET_BYTES = 64 << 20
# Rows of a bucket for one task to sort and write. Uncompressed, a bucket is many times its size on disk.
TASK_ROWS = 400_000
# Replaces null dates in the columns stored for their min/max statistics, since footers have no min/max for nulls.
NULL_DATE_SENTINEL = -(1 << 31)


class RootLayout(NamedTuple):
    """The number of buckets (0 disables bucketing) and the hot roots excluded from them."""

    buckets: int = 0
    hot: tuple[str, ...] = ()

    @classmethod
    def fitting(
        cls,
        warehouse: Warehouse,
        roots_df: DataFrame,
        buckets: int | None = None,
        sampled_from: int | None = None,
    ) -> "RootLayout":
        """Choose a layout from ``entity`` and ``root`` rows: a full load, or a sample of a ``sampled_from``-byte load.

        Tables join without a shuffle only if they are bucketed identically. The warehouse's previous layout is reused
        while it is sufficient, so a redelivered entity stays co-partitioned with the other two.
        """
        if buckets is None:
            input_bytes = sampled_from or (
                source_bytes(roots_df) if roots_df.inputFiles() else 0
            )
            min_buckets = max(
                input_bytes // BUCKET_BYTES,
                warehouse.spark.sparkContext.defaultParallelism,
            )
            buckets = (
                1 << (min_buckets - 1).bit_length()
                if input_bytes >= BUCKET_BYTES
                else 0
            )
        roots_df = roots_df.selectExpr(
            f"if({is_in('entity', REGISTRY_TABLES)}, root, NULL) AS root"
        )
        hot_keys = set(
            find_hot_keys(roots_df, "root", buckets, is_sample=sampled_from is not None)
            if buckets
            else ()
        ) - {None}
        previous_buckets, previous_hot_keys = warehouse.notes.get("root_layout", cls())
        if previous_buckets >= buckets and hot_keys.issubset(previous_hot_keys):
            return cls(previous_buckets, tuple(previous_hot_keys))
        return cls(buckets, tuple(sorted(hot_keys)))

    @property
    def name(self) -> str:
        """The layout ID embedded in folder names, which lets readers detect identically bucketed tables."""
        return f"{self.buckets}-{hashlib.sha256(json.dumps(self.hot).encode()).hexdigest()[:16]}"

    def is_bucketed(self, root: str) -> str:
        return f"({is_in('entity', REGISTRY_TABLES)} AND {root} IS NOT NULL AND NOT {is_in(root, self.hot)})"

    def dealt(
        self,
        rows: DataFrame,
        root: str,
        month: str = MONTH_COLUMN,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition by entity and bucket, spreading unbucketed rows over as many extra tasks as there are buckets.

        The number of tasks per bucket is based on monthly counts of ``rows``, or of a ``sample`` taken at
        ``SAMPLE_FRACTION``. This only affects task and file sizes: a row whose ``root`` was estimated incorrectly
        is still written to the correct bucket.
        """
        if not self.buckets:
            return rows
        load_key_expr = f"concat_ws('/', entity, {month})"
        sizing_df, fraction = (rows, 1) if sample is None else (sample, SAMPLE_FRACTION)
        row_counts = (
            sizing_df.where(is_in("entity", REGISTRY_TABLES))
            .groupBy("entity", *named(load=load_key_expr))
            .count()
            .collect()
        )
        slices = _allocate_slices(row_counts, self.buckets * TASK_ROWS * fraction)
        first_slice = map_lookup(
            load_key_expr,
            {load_key: slice_ids.start for load_key, slice_ids in slices.items()},
        )
        slice_count = map_lookup(
            load_key_expr,
            {load_key: len(slice_ids) for load_key, slice_ids in slices.items()},
        )
        slice_id = f"coalesce(int({first_slice}) + int(pmod(xxhash64(likely_root), int({slice_count}))), 0)"
        bucket_task_id = (
            f"{slice_id} * {self.buckets} + pmod(hash(likely_root), {self.buckets})"
        )
        task_id = f"if({self.is_bucketed('likely_root')}, {bucket_task_id}, spark_partition_id() % {self.buckets})"
        routed_df = rows.selectExpr("*", f"{root} AS likely_root").selectExpr(
            "* EXCEPT (likely_root)", f"{task_id} AS task"
        )
        num_tasks = self.buckets * max(
            (slice_ids.stop for slice_ids in slices.values()), default=1
        )
        return routed_df.repartitionById(num_tasks, col("task")).drop("task")


def _allocate_slices(row_counts: Iterable[Row], capacity: float) -> dict[str, range]:
    """Assign slices (groups of one task per bucket) to each entity and month. Slice 0 is reserved for all other rows.

    Small months of an entity share a slice; only a month with more than ``capacity`` rows is split across several.
    """
    slices = {}
    current_range = range(1)
    current_entity = None
    remaining_capacity = 0
    for entity, load_key, row_count in sorted(row_counts):
        if entity != current_entity or row_count > remaining_capacity:
            current_range = range(
                current_range.stop, current_range.stop + math.ceil(row_count / capacity)
            )
            current_entity = entity
            remaining_capacity = len(current_range) * capacity
        slices[load_key], remaining_capacity = (
            current_range,
            remaining_capacity - row_count,
        )
    return slices


def raw_table(entity: str) -> str:
    return f"raw_{entity}"


def write_raw(
    warehouse: Warehouse,
    rows: DataFrame,
    layout: RootLayout,
    is_rejected: str = "false",
) -> Draft:
    """Write raw rows of any months, each tagged with its ``entity``, in a single partitioned write."""
    share_expr = literal(WHOLE)
    if layout.buckets:
        rows = rows.selectExpr("*", f"{ROOT} AS {BUCKET_ROOT}")
        rows = rows.withColumns(
            columns(
                **{
                    BUCKET_ROOT: f"if({layout.is_bucketed(BUCKET_ROOT)}, {BUCKET_ROOT}, NULL)"
                }
            )
        )
        registry_share_expr = f"if({BUCKET_ROOT} IS NULL, '{HOT}-{layout.name}', '{BUCKETED}-{layout.name}')"
        share_expr = f"if({is_in('entity', REGISTRY_TABLES)}, {registry_share_expr}, {share_expr})"
    # Spark looks up footer min/max statistics by column position rather than name, so these two must come first.
    rows = rows.selectExpr(
        f"coalesce(unix_date(data_referencia), {NULL_DATE_SENTINEL}) AS extract_day",
        f"coalesce(unix_date(date(ingerido_em)), {NULL_DATE_SENTINEL}) AS load_day",
        "*",
        f"if({is_rejected}, '{REJECTED}', {share_expr}) AS share",
    )
    bucketed_save_fn = partial(
        save_bucketed, warehouse.spark, BUCKET_ROOT, layout.buckets
    )
    return warehouse.draft(
        "raw",
        rows,
        PARTITION_COLUMNS,
        bucketed_save_fn if layout.buckets else DataFrameWriter.save,
    )


def get_entity_draft(
    raw_draft: Draft, entity: str, months: Iterable[str] | None = None
) -> Draft:
    """Return one entity's draft from a ``write_raw`` result. It replaces ``months``, by default those with rows."""
    entity_draft = raw_draft.having("entity", [entity]).having(
        "share", raw_draft.values("share") - {REJECTED}
    )
    entity_draft = entity_draft.only(
        entity_draft.values(MONTH_COLUMN) if months is None else months
    )
    return replace(
        entity_draft,
        name=raw_table(entity),
        schema=StructType.fromDDL(build_raw_schema(entity)),
    )


def with_raw_tables(
    tables: SourceTables, warehouse: Warehouse, drafts: Mapping[str, Draft]
) -> SourceTables:
    """Override source tables with the warehouse's raw tables, attaching storage metadata when available."""
    tables = tables.replacing(
        **{name: warehouse.read(draft) for name, draft in drafts.items()}
    )
    has_raw_layout = all(
        name in drafts and drafts[name].values("entity") == {name}
        for name in REGISTRY_TABLES
    )
    return (
        replace(tables, storage=_RawTableStorage(warehouse, drafts))
        if has_raw_layout
        else tables
    )


class _RawTableStorage(RegistryStorageMetadata):
    """Storage metadata for the three registry tables. All their folders must come from ``write_raw``."""

    def __init__(self, warehouse: Warehouse, drafts: Mapping[str, Draft]):
        self._warehouse = warehouse
        self._drafts = {name: drafts[name] for name in REGISTRY_TABLES}
        self._opened: dict[str, RootShards | None] = {}

    def shares(self, month: str) -> RootShards | None:
        if month not in self._opened:
            self._opened[month] = self._open(month)
        return self._opened[month]

    def months(self, table: str) -> Mapping[str, RawMonth]:
        return {
            month: RawMonth(*stats)
            for entity, month, *stats in self._extremes
            if entity == table
        }

    @cached_property
    def _extremes(self) -> list[Row]:
        return sorted(get_month_stats(self._warehouse, self._drafts.values()).collect())

    def _open(self, month: str) -> RootShards | None:
        """Read the month's bucketed and hot shards, if all three tables were loaded with the same layout."""
        warehouse = self._warehouse
        drafts = {name: draft.only([month]) for name, draft in self._drafts.items()}
        layouts = {
            share.partition("-")[2]
            for draft in drafts.values()
            for share in draft.values("share")
        }
        layout = min(layouts, default="")
        bucketed_folders = {
            name: draft.having("share", [f"{BUCKETED}-{layout}"]).folders
            for name, draft in drafts.items()
        }
        if len(layouts) != 1 or any(
            len(folders) != 1 for folders in bucketed_folders.values()
        ):
            return None
        buckets = int(layout.partition("-")[0])

        def read_bucketed_table(name: str) -> DataFrame:
            schema = f"{build_raw_schema(name)}, {BUCKET_ROOT} string"
            folder = str(warehouse.root / bucketed_folders[name][0])
            return read_bucketed(
                warehouse.spark, BUCKET_ROOT, buckets, schema, folder
            ).withColumn(MONTH_COLUMN, lit(month))

        hot_drafts = {
            name: draft.having("share", [f"{HOT}-{layout}"])
            for name, draft in drafts.items()
        }
        has_hot_rows = any(draft.folders for draft in hot_drafts.values())
        hot_dfs = {
            name: warehouse.read(draft)
            for name, draft in hot_drafts.items()
            if has_hot_rows
        }
        return RootShards(
            buckets, {name: read_bucketed_table(name) for name in drafts}, hot_dfs
        )


def get_month_stats(warehouse: Warehouse, tables: Iterable[Draft]) -> DataFrame:
    """Return the row count and latest extract and load dates per entity and month, reading only Parquet footers."""
    folders = tuple(folder for draft in tables for folder in draft.folders)
    dates_draft = Draft(
        "raw",
        StructType.fromDDL(f"extract_day int, load_day int, {MONTH_COLUMN} string"),
        folders,
    )
    max_exprs = {name: f"max({name})" for name in ("extract_day", "load_day")}
    folder_stats_df = aggregate_footer_stats(
        warehouse,
        dates_draft,
        (WRITE_COLUMN, *PARTITION_COLUMNS),
        row_count="count(*)",
        **max_exprs,
    )
    date_exprs = {
        name: f"date_from_unix_date(nullif({max_expr}, {NULL_DATE_SENTINEL}))"
        for name, max_expr in max_exprs.items()
    }
    return folder_stats_df.groupBy("entity", MONTH_COLUMN).agg(
        *named(row_count="sum(row_count)", **date_exprs)
    )
