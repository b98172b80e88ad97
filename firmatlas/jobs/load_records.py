"""Load registry records into monthly raw tables, quarantining malformed records and enforcing a reject limit."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import aliased, columns, named
from firmatlas.operators.frames import union_by_name
from firmatlas.operators.records import (
    LIKELY_ROOT,
    REJECT_LIMIT,
    parse_records,
    reject_rate,
)
from firmatlas.operators.snapshots import LOAD_KEY, build_load_key
from firmatlas.session import run_concurrently
from firmatlas.sources.raw_tables import (
    REJECTED,
    RootLayout,
    get_entity_draft,
    raw_table,
    write_raw,
)
from firmatlas.sources.schemas import MONTH_COLUMN, SITES, build_raw_schema
from firmatlas.sources.storage import materialize
from firmatlas.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed records, both valid and malformed, written once to an unpublished draft."""

    warehouse: Warehouse
    written: Draft

    @classmethod
    def write(
        cls,
        warehouse: Warehouse,
        records: DataFrame,
        layout: RootLayout = RootLayout(),
        sample: DataFrame | None = None,
    ) -> "ParsedRecords":
        """Parse and write all entities and months in a single scan. Records are bucketed as text before parsing.

        Pass a ``sample`` to size the tasks when counting the records would require reading their text.
        """
        df = parse_records(
            layout.dealt(
                records.where("entity IS NOT NULL"), LIKELY_ROOT, "month", sample
            )
        )
        df = df.withColumns(columns(record_id="if(well_formed, NULL, record_id)")).drop(
            "well_formed"
        )
        return cls(
            warehouse,
            write_raw(warehouse, df, layout, is_rejected="record_id IS NOT NULL"),
        )

    @property
    def entities(self) -> list[str]:
        return sorted(self.written.values("entity"))

    def rows(self, entity: str, months: Iterable[str] | None = None) -> Draft:
        """Return a draft of the entity's valid rows, optionally restricted to ``months``."""
        return get_entity_draft(self.written, entity, months)

    def quarantine(self) -> Draft:
        """Write the malformed records to a quarantine draft with their archive, ID and original bytes.

        A record with an unclosed quote can span most of a file, so long records have one row per ``piece``.
        """
        derived_columns = aliased(content="encode(record, 'ISO-8859-1')", load=LOAD_KEY)
        rejected = self._read(self.written.having("share", [REJECTED]))
        df = rejected.selectExpr(
            "month", "entity", "archive", "record_id", "piece", *derived_columns
        )
        return self.warehouse.draft(QUARANTINE, df, "load")

    def counts(self) -> DataFrame:
        """Count valid and malformed records per month and archive from the written files."""
        return (
            self._read(self.written)
            .groupBy("month", "archive", "entity")
            .agg(
                *named(
                    extract_date="max(data_referencia)",
                    rows_good=f"count_if(share <> '{REJECTED}')",
                    rows_rejected=f"count_if(share = '{REJECTED}' AND piece <= 1)",
                    bytes="sum(record_bytes)",
                )
            )
        )

    def _read(self, draft: Draft) -> DataFrame:
        return self.warehouse.read(draft).withColumnsRenamed(
            {MONTH_COLUMN: "month", "arquivo_origem": "archive"}
        )


def choose_bucket_layout(
    warehouse: Warehouse, records: DataFrame, buckets: int | None = None
) -> RootLayout:
    return RootLayout.fitting(
        warehouse, records.selectExpr("entity", f"{LIKELY_ROOT} AS root"), buckets
    )


def get_entities_by_month(records: DataFrame) -> dict[str, set[str]]:
    """Map each month to the entities that have records in it. Reads only the month and entity columns."""
    months = (
        records.select("month", "entity")
        .distinct()
        .groupBy("month")
        .agg(*named(entities="collect_set(entity)"))
    )
    return {row.month: set(row.entities) for row in months.collect()}


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    reject_limit: float = REJECT_LIMIT,
    buckets: int | None = None,
) -> DataFrame:
    """Load all months in ``records`` and return a per-archive report of rows read and rows now stored.

    Malformed records are always quarantined. An entity's month that exceeds ``reject_limit`` is
    rejected and keeps its existing data; the others are overwritten, so the load is idempotent.
    Large loads are bucketed by root, using at least ``buckets`` buckets if specified.
    """
    layout = choose_bucket_layout(warehouse, records, buckets)
    parsed = ParsedRecords.write(warehouse, records, layout)
    load_stats = (
        parsed.counts()
        .drop("bytes")
        .withColumns(columns(reject_rate=reject_rate()))
        .withColumns(
            columns(status=f"if(reject_rate > {reject_limit}, 'refused', 'published')")
        )
    )
    quarantine, report = run_concurrently(
        warehouse.spark, [parsed.quarantine, partial(materialize, load_stats)]
    )
    loads = sorted(set(report.select("month", "entity", "status").collect()))
    for load in loads:
        if load.status == "refused":
            log.warning(
                "%s of %s is refused: too many malformed records",
                load.entity,
                load.month,
            )
    warehouse.publish(
        quarantine.only(build_load_key(load.month, load.entity) for load in loads),
        *(
            parsed.rows(load.entity, [load.month])
            for load in loads
            if load.status == "published"
        ),
        root_layout=layout,
    )
    warehouse.tidy()
    stored = union_by_name(
        warehouse.read(raw_table(entity), build_raw_schema(entity)).selectExpr(
            f"{MONTH_COLUMN} AS month", "arquivo_origem AS archive"
        )
        for entity in parsed.entities or [SITES]
    )
    stored_counts = stored.groupBy("month", "archive").agg(
        *named(rows_stored="count(*)")
    )
    return report.join(stored_counts, ["month", "archive"], "left").fillna(
        0, ["rows_stored"]
    )
