"""Load CSV files with a header row: gzipped open-data tables and spreadsheet exports."""

from pyspark.sql import DataFrame, Row

from firmatlas.functions.delimited import split_fields
from firmatlas.functions.expressions import columns, named
from firmatlas.jobs.side_tables import null_unless_published, publish_side_tables
from firmatlas.operators.frames import constant_rows
from firmatlas.operators.records import plain_column_name
from firmatlas.operators.snapshots import get_latest_deliveries
from firmatlas.sources.deliveries import UnpackedFiles
from firmatlas.sources.storage import Scratch, materialize
from firmatlas.sources.warehouse import Warehouse

PORTAL_ENDING = ".csv.gz"
SHEET_ENDING = ".planilha.csv"
SEPARATOR = ","
IS_HEADER = "record_id = 0"
IS_DATA = "record_id > 0"


def load_portal_tables(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Load each ``<table>.csv.gz``, rejecting files that have any malformed record or no data rows."""
    records = _parse_csv_files(deliveries, PORTAL_ENDING)
    status = (
        "CASE WHEN damaged OR fewest_fields <> most_fields THEN 'malformed' "
        "WHEN row_count = 0 THEN 'empty' ELSE 'published' END"
    )
    file_stats = _aggregate_by_file(
        records,
        PORTAL_ENDING,
        fewest_fields="min(array_size(fields))",
        most_fields="max(array_size(fields))",
        row_count=f"count_if({IS_DATA})",
        characters=f"sum(length(array_join(fields, ''))) FILTER (WHERE {IS_DATA})",
    ).withColumns(columns(status=status, column_names="header"))
    _publish_csv_tables(warehouse, records, file_stats)
    detail_exprs = null_unless_published(
        "column_names", "row_count", "null_cells", "characters"
    )
    return file_stats.selectExpr("month", "table_name", "status", *detail_exprs)


def load_sheet_exports(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Load each ``<table>.planilha.csv`` under plain column names, without its blank rows.

    Short rows are filled with nulls, but every value needs a header that gives a name of its own.
    """
    records = _parse_csv_files(deliveries, SHEET_ENDING)
    has_value = "exists(fields, field -> field IS NOT NULL)"
    file_stats = _aggregate_by_file(
        records,
        SHEET_ENDING,
        widest="max(array_max(transform(fields, (field, index) -> if(field IS NULL, 0, index + 1))))",
        row_count=f"count_if({IS_DATA} AND {has_value})",
    )
    valid_name_count = "size(array_distinct(array_remove(column_names, '')))"
    status = (
        f"CASE WHEN damaged THEN 'malformed' WHEN {valid_name_count} < greatest(size(column_names), widest) "
        "THEN 'bad_header' ELSE 'published' END"
    )
    file_stats = file_stats.join(
        _parse_plain_headers(file_stats), "file_id"
    ).withColumns(columns(status=status))
    _publish_csv_tables(warehouse, records.where(has_value), file_stats)
    return file_stats.selectExpr(
        "month",
        "table_name",
        "status",
        *null_unless_published("column_names", "row_count", "null_cells"),
    )


def _parse_csv_files(deliveries: DataFrame, suffix: str) -> DataFrame:
    files = get_latest_deliveries(deliveries.where(f"endswith(name, '{suffix}')"))
    with Scratch(deliveries.sparkSession) as scratch:
        records = UnpackedFiles.of(files, SEPARATOR, scratch).text_records()
        return materialize(
            records.selectExpr(
                "* EXCEPT (record)", f"{split_fields('record', SEPARATOR)} AS fields"
            )
        )


def _aggregate_by_file(records: DataFrame, suffix: str, **measures: str) -> DataFrame:
    """Return each file's header, quality metrics and the given measures, which must include ``row_count``."""
    return materialize(
        records.groupBy(
            "file_id",
            "month",
            *named(table_name=f"left(name, length(name) - {len(suffix)})"),
        )
        .agg(
            *named(
                header=f"transform(max(fields) FILTER (WHERE {IS_HEADER}), title -> coalesce(title, ''))",
                damaged="bool_or(damaged OR record_id IS NOT NULL AND fields IS NULL)",
                filled_cells=f"coalesce(sum(array_size(array_compact(fields))) FILTER (WHERE {IS_DATA}), 0)",
                **measures,
            )
        )
        .withColumns(
            columns(null_cells="row_count * array_size(header) - filled_cells")
        )
    )


def _parse_plain_headers(file_stats: DataFrame) -> DataFrame:
    headers = file_stats.select("file_id", "header").collect()
    rows = [
        (file_id, ",".join(map(plain_column_name, header or [])))
        for file_id, header in headers
    ]
    normalised_headers = constant_rows(
        file_stats.sparkSession, rows, file_id="bigint", names="string"
    )
    return normalised_headers.selectExpr("file_id", "split(names, ',') AS column_names")


def _publish_csv_tables(
    warehouse: Warehouse, records: DataFrame, file_stats: DataFrame
) -> None:
    def get_file_content(file: Row) -> tuple[DataFrame, list[str]]:
        column_exprs = [
            f"get(fields, {index})" for index in range(len(file.column_names))
        ]
        return records.where(f"file_id = {file.file_id} AND {IS_DATA}"), column_exprs

    publish_side_tables(warehouse, file_stats.collect(), get_file_content)
