"""Streaming ingestion of registry records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.expressions import columns, named
from firmatlas.jobs.load_records import ParsedRecords
from firmatlas.operators.records import REJECT_LIMIT
from firmatlas.session import run_concurrently
from firmatlas.sources.warehouse import Draft, Warehouse
from firmatlas.streaming.sink import start_warehouse_sink

INTAKE_COUNTS_TABLE = "intake_counts"
INTAKE_COUNTS_SCHEMA = "month string, entity string, rows_good bigint, rows_rejected bigint, bytes bigint, extract_date date"


def start_ingestion_stream(
    warehouse: Warehouse, records_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's valid rows to the raw tables, quarantine its malformed records, and count both."""

    def write_batch(batch_df: DataFrame) -> list[Draft]:
        parsed = ParsedRecords.write(warehouse, batch_df)
        sum_exprs = {
            name: f"sum({name})" for name in ("rows_good", "rows_rejected", "bytes")
        }
        counts_df = (
            warehouse.read(INTAKE_COUNTS_TABLE, INTAKE_COUNTS_SCHEMA)
            .unionByName(parsed.counts().drop("archive"))
            .groupBy("month", "entity")
            .agg(*named(**sum_exprs, extract_date="max(extract_date)"))
        )
        quarantine_draft, counts_draft = run_concurrently(
            warehouse.spark,
            [
                parsed.quarantine,
                lambda: warehouse.draft(INTAKE_COUNTS_TABLE, counts_df),
            ],
        )
        return [
            counts_draft,
            quarantine_draft.appended(),
            *(parsed.rows(entity).appended() for entity in parsed.entities),
        ]

    return start_warehouse_sink(
        warehouse, "intake", records_df, write_batch, trigger_interval
    )


def intake_status(
    warehouse: Warehouse, reject_limit: float = REJECT_LIMIT
) -> DataFrame:
    """Return the running counts per month and entity, and whether the rejection rate is within ``reject_limit``."""
    within_limit = (
        f"{ratio('rows_rejected', 'rows_good + rows_rejected')} <= {reject_limit}"
    )
    return warehouse.read(INTAKE_COUNTS_TABLE, INTAKE_COUNTS_SCHEMA).withColumns(
        columns(within_limit=within_limit)
    )
