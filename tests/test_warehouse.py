"""Test warehouse read isolation, draft publishing and file cleanup."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas import Warehouse
from firmatlas.sources.clustering import ROW_GROUP_ROWS, write_clustered_draft
from firmatlas.sources.storage import materialize, get_shared_folder
from tests.support import (
    collect_multiset,
    make_df,
    reopen_warehouse,
    count_scanned_rows,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "month string, value int", pairs)


def test_draft_is_invisible_until_published(warehouse, rows):
    warehouse.write("t", rows(("a", 1)))
    draft = warehouse.draft("t", rows(("b", 2)))
    assert set(collect_multiset(reopen_warehouse(warehouse).read("t"))) == {("a", 1)}
    warehouse.publish(draft, checked=True)
    assert set(collect_multiset(reopen_warehouse(warehouse).read("t"))) == {("b", 2)}
    assert reopen_warehouse(warehouse).notes == {"checked": True}


def test_overwrites_appends_to_and_drops_individual_partitions(warehouse, rows):
    warehouse.write("t", rows(("01", 1), ("a b:c", 2), ("03", 3)), "month")
    warehouse.publish(
        warehouse.draft("t", rows(("a b:c", 4), ("01", 9)), "month").only(
            ["a b:c", "03"]
        )
    )
    warehouse.publish(warehouse.draft("t", rows(("01", 5)), "month").appended())
    assert sorted(collect_multiset(warehouse.read("t")).elements()) == [
        ("01", 1),
        ("01", 5),
        ("a b:c", 4),
    ]
    assert warehouse.partitions("t") == ["01", "a b:c"]


def test_empty_and_missing_tables_preserve_schema(warehouse, rows):
    warehouse.write("t", rows(), "month")
    for df in (
        warehouse.read("t"),
        warehouse.read("other", if_missing="month string, value int"),
    ):
        assert (df.dtypes, df.collect()) == (
            [("month", "string"), ("value", "int")],
            [],
        )
    with pytest.raises(KeyError):
        warehouse.read("other")


def test_second_concurrent_writer_fails(warehouse):
    second_writer = reopen_warehouse(warehouse)
    warehouse.publish(winner="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(winner="second")
    assert reopen_warehouse(warehouse).notes == {"winner": "first"}


def test_cleanup_removes_only_unused_folders_from_current_run(warehouse, rows):
    warehouse.write("t", rows(("old", 1), ("kept", 1)), "month")
    reopened = reopen_warehouse(warehouse)
    reopened.write("t", rows(("old", 2), ("new", 2)), "month")
    reopened.write("t", rows(("new", 3)), "month")
    assert len(reopened.unused_folders()) == 2
    reopened.tidy()
    [remaining_folder] = reopened.unused_folders()
    assert remaining_folder.endswith("month=old") and Path(remaining_folder).exists()
    assert set(collect_multiset(reopened.read("t"))) == {
        ("kept", 1),
        ("old", 2),
        ("new", 3),
    }


def test_prevents_path_traversal_via_table_name(warehouse, rows, tmp_path):
    warehouse.write("../../escape", rows(("a", 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]
    assert warehouse.read("../../escape").count() == 1


def test_relative_root_resolves_to_absolute_path(spark):
    assert (
        str(Warehouse(spark, "some/warehouse").root)
        == f"file:{Path.cwd()}/some/warehouse"
    )


def test_materializes_intermediate_results_in_shared_folder(spark, rows):
    assert all(
        str(get_shared_folder(spark)).removeprefix("file:") in file
        for file in materialize(rows(("a", 1))).inputFiles()
    )


def test_filter_on_clustered_mart_skips_most_row_groups(spark, warehouse):
    key_exprs = (
        "int(pmod(hash(id), 1000)) AS activity_key",
        "int(id % 5000) AS town_key",
    )
    mart_df = spark.range(0, 500_000, 1, 1).selectExpr(*key_exprs)
    unclustered = warehouse.draft("plain", mart_df)
    clustered = write_clustered_draft(warehouse, "mart_dynamics", mart_df)
    [file] = Path(str(warehouse.root), clustered.folders[0]).glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups == 500_000 // ROW_GROUP_ROWS
    rows_scanned = [
        count_scanned_rows(warehouse.read(draft).where("activity_key = 500"))
        for draft in (unclustered, clustered)
    ]
    assert rows_scanned[0] == 500_000 and rows_scanned[1] <= 40_000
