"""Validate delivered files and load them into raw tables."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs.load_archives import load_archives
from firmatlas.jobs.load_csv_tables import load_portal_tables, load_sheet_exports
from firmatlas.jobs.load_records import load_records
from firmatlas.jobs.load_slices import load_statistic_slices
from firmatlas.operators import snapshots
from firmatlas.operators.records import parse_entity
from firmatlas.registry import EVERY_MONTH
from firmatlas.sources.deliveries import read_stored_deliveries, read_stored_records
from firmatlas.sources.schemas import SITES
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.intake import intake_status, start_ingestion_stream


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ZIP archive is readable, has safe paths, is not corrupt and contains exactly one file."""
    return snapshots.validate_archives(_read_deliveries(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing archives for each delivered month and identify the latest complete month."""
    return snapshots.check_month_completeness(_read_deliveries(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that need reloading because an archive's latest version differs from its first."""
    versions = snapshots.summarise_archive_versions(_read_deliveries(spark, data_dir))
    current_archives, manifest = (
        versions.selectExpr("month", "entity", "archive", "deliveries", f"{version}.*")
        for version in ("latest", "first")
    )
    return snapshots.detect_entity_changes(current_archives, manifest)


def parse_establishment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed establishment records into 30 raw string columns plus lineage metadata."""
    return parse_entity(_records(spark, data_dir), SITES)


def ingest_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered records, and report how many were read, rejected and written per archive."""
    return load_records(Warehouse.scratch(spark), _records(spark, data_dir))


def ingest_month_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every complete month of zipped extracts, and return the manifest."""
    return load_archives(
        Warehouse.scratch(spark), _read_deliveries(spark, data_dir), EVERY_MONTH
    )


def ingest_portal_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gzipped open-data tables, and report which were published."""
    return load_portal_tables(
        Warehouse.scratch(spark), _read_deliveries(spark, data_dir)
    )


def ingest_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spreadsheet exports with normalised column names, and report which were published."""
    return load_sheet_exports(
        Warehouse.scratch(spark), _read_deliveries(spark, data_dir)
    )


def ingest_statistic_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON slices of each statistical table, and report which were published."""
    return load_statistic_slices(
        Warehouse.scratch(spark), _read_deliveries(spark, data_dir)
    )


def stream_record_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available records into raw tables, then return the cumulative counts."""
    warehouse = Warehouse.scratch(spark)
    start_ingestion_stream(
        warehouse,
        read_stored_records(SourceTables(spark, data_dir).stream("registros_csv")),
    ).awaitTermination()
    return intake_status(warehouse)


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_deliveries(SourceTables(spark, data_dir)["arquivos"])


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_records(SourceTables(spark, data_dir)["registros_csv"])
