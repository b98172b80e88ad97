"""Test that streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmatlas import SourceTables
from firmatlas.jobs.load_records import QUARANTINE
from firmatlas.registry import Directories
from firmatlas.sources.deliveries import read_stored_records
from firmatlas.streaming import intake, sites
from tests.comparison import assert_matches_sql
from tests.support import SimulatedCrash, reopen_warehouse, write_table

STREAMS = {
    "stream_monthly_stock": (
        "estabelecimentos",
        sites.start_monthly_stock,
        sites.monthly_stock,
    ),
    "stream_latest_site_state": (
        "estabelecimentos",
        sites.start_latest_state,
        sites.latest_state,
    ),
    "stream_record_intake": (
        "registros_csv",
        lambda warehouse, df, _: intake.start_ingestion_stream(
            warehouse, read_stored_records(df)
        ),
        intake.intake_status,
    ),
}


def inject_publish_failure(warehouse, after_publishing: bool):
    original_publish = warehouse.publish

    def failing_publish(*drafts, **notes):
        if after_publishing:
            original_publish(*drafts, **notes)
        raise SimulatedCrash

    warehouse.publish = failing_publish
    return warehouse


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_rows_exactly_once_across_restarts(
    spark, warehouse, dirty_dir, tmp_path, name
):
    table, start_stream, read_result = STREAMS[name]
    rows = pq.read_table(Path(dirty_dir, f"{table}.parquet")).to_pylist()
    random.Random(2).shuffle(rows)
    directories = Directories(SourceTables(spark, dirty_dir))

    def write_batch(batch_id: int, batch: list[dict]) -> None:
        write_table(
            tmp_path / "landing" / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            batch,
        )

    def run_stream(sink) -> None:
        start_stream(
            sink,
            SourceTables(spark, str(tmp_path / "landing")).stream(table, 1),
            directories,
        ).awaitTermination()

    write_batch(1, rows[300:])
    run_stream(reopen_warehouse(warehouse))
    write_batch(2, rows[2:300])
    for after_publishing in (False, True):
        with pytest.raises(StreamingQueryException):
            run_stream(
                inject_publish_failure(reopen_warehouse(warehouse), after_publishing)
            )
    write_batch(3, rows[:2])
    run_stream(reopen_warehouse(warehouse))

    reopened = reopen_warehouse(warehouse)
    assert_matches_sql(read_result(reopened), name, dirty_dir)
    if name == "stream_record_intake":
        valid_count, rejected_count = (
            read_result(reopened)
            .selectExpr("sum(rows_good)", "sum(rows_rejected)")
            .first()
        )
        assert (
            sum(
                reopened.read(raw).count()
                for raw in reopened.table_names()
                if raw.startswith("raw_")
            )
            == valid_count
        )
        assert reopened.read(QUARANTINE).count() == rejected_count > 0


def test_small_batches_append_without_rewrite_until_compaction(
    spark, warehouse, dirty_dir, tmp_path
):
    rows = pq.read_table(Path(dirty_dir, "estabelecimentos.parquet")).to_pylist()
    directories = Directories(SourceTables(spark, dirty_dir))
    folders_by_batch = []
    for batch_id, batch in enumerate([rows[4:], rows[2:4], rows[:2]]):
        write_table(
            tmp_path / "landing" / "estabelecimentos.parquet" / f"{batch_id}.parquet",
            "estabelecimentos",
            batch,
        )
        stream_df = SourceTables(spark, str(tmp_path / "landing")).stream(
            "estabelecimentos"
        )
        sites.start_latest_state(
            warehouse, stream_df, directories, most_parts=2
        ).awaitTermination()
        folders_by_batch.append(warehouse.current(sites.LATEST_STATE_TABLE).folders)
    assert (
        list(map(len, folders_by_batch)) == [1, 2, 1]
        and folders_by_batch[1][0] == folders_by_batch[0][0]
    )
    assert_matches_sql(
        sites.latest_state(warehouse), "stream_latest_site_state", dirty_dir
    )
