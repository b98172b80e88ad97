"""List delivered files as a DataFrame and parse their content into records.

A deliveries DataFrame has one row per file arrival: ``file_id``, ``month``, ``name``,
``received_at``, ``bytes``, and either the file's ``content`` or its ``path``.
"""

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.functions.dates import NOW_IN_UTC
from firmatlas.functions.delimited import split_records
from firmatlas.functions.expressions import (
    aliased,
    array_of,
    columns,
    map_lookup,
    named,
    is_in,
)
from firmatlas.functions.file_names import parse_archive_entity, extract_date
from firmatlas.operators.frames import constant_rows, union_by_name
from firmatlas.operators.joins import coalesce_if_small
from firmatlas.sources import file_tasks
from firmatlas.sources.storage import WIDE_ROW_WRITE_OPTIONS, Location, Scratch
from firmatlas.sources.tables import MONTH_PATTERN

cloudpickle.register_pickle_by_value(file_tasks)

REGISTRY_SEPARATOR = ";"
RECORDS_PER_BLOCK = 1 << 32
LARGE_FILE_BYTES = 1 << 20
LATIN_1 = "decode(data, 'ISO-8859-1')"
UTF_8 = "try_validate_utf8(string(data))"


def read_stored_deliveries(files: DataFrame) -> DataFrame:
    """Read deliveries from a table that stores the full content of each file."""
    return coalesce_if_small(files).selectExpr(
        "id_arquivo AS file_id",
        "mes AS month",
        "nome AS name",
        "recebido_em AS received_at",
        "bigint(length(conteudo)) AS bytes",
        "conteudo AS content",
    )


def read_landed_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List deliveries at ``<landing_dir>/<YYYY-MM>/<name>``. Only executors open the files, so they can be any size."""
    landing = Location(spark, landing_dir)
    listing = [
        (
            month,
            file.name,
            dt.datetime.fromtimestamp(file.modified, dt.UTC).replace(tzinfo=None),
            file.size,
            file.uri,
        )
        for month in landing.names()
        if MONTH_PATTERN.fullmatch(month)
        for file in (landing / month).files()
    ]
    return constant_rows(
        spark,
        [(file_id, *file) for file_id, file in enumerate(listing, 1)],
        file_id="bigint",
        month="string",
        name="string",
        received_at="timestamp_ntz",
        bytes="bigint",
        path="string",
    )


def merge_deliveries(*dfs: DataFrame) -> DataFrame:
    """Union deliveries from several landing zones, assigning unique file IDs that preserve each zone's order."""

    def reassign_file_ids(index: int, df: DataFrame) -> DataFrame:
        return df.withColumns(
            columns(
                file_id=f"{_file_index_expr(_collect_file_ids(df))} * {len(dfs)} + {index}"
            )
        )

    return union_by_name(reassign_file_ids(*item) for item in enumerate(dfs))


def read_stored_records(records: DataFrame) -> DataFrame:
    """Decode registry records from a table or stream with one raw record per row, setting ``loaded_at`` to now."""
    return records.selectExpr(
        *aliased(
            record_id="id_registro",
            piece="0",
            month="mes",
            archive="arquivo",
            entity=parse_archive_entity("arquivo"),
            extract_date=extract_date("membro", "mes"),
            loaded_at=NOW_IN_UTC,
            record="decode(registro, 'ISO-8859-1')",
        )
    )


def with_sha256(deliveries: DataFrame) -> DataFrame:
    if "content" in deliveries.columns:
        return deliveries.withColumns(columns(sha256="sha2(content, 256)"))
    return _repartition_by_size(deliveries).mapInArrow(
        file_tasks.add_sha256, f"{deliveries.schema.toDDL()}, sha256 string"
    )


def with_content(deliveries: DataFrame) -> DataFrame:
    """Add a ``content`` column if missing. Intended for files that are small by design and must be parsed whole."""
    if "content" in deliveries.columns:
        return deliveries
    return _repartition_by_size(deliveries).mapInArrow(
        file_tasks.add_content, f"{deliveries.schema.toDDL()}, content binary"
    )


def verify_archives(archives: DataFrame) -> DataFrame:
    """Validate each zip by decompressing it and discarding the output.

    Returns its status as ``verdict`` and, if valid, its ``member`` and ``member_bytes``.
    """
    return _unpack_files(archives, None).select(
        "file_id", "month", "name", "verdict", "member", "member_bytes"
    )


@dataclass(frozen=True)
class UnpackedFiles:
    """Files decompressed once into stored blocks, with one validation result per file in ``verdicts``.

    Each file must be decompressed by a single task, but its blocks can then be parsed in parallel without a shuffle.
    The checksum is only verified at end of file, so a file's blocks are valid only if its ``verdict`` is 'sound'.
    """

    blocks: DataFrame
    verdicts: list[Row]
    separator: str

    @classmethod
    def of(
        cls,
        files: DataFrame,
        separator: str,
        scratch: Scratch,
        block_bytes: int = file_tasks.BLOCK_BYTES,
    ) -> "UnpackedFiles":
        df = scratch.store(
            _unpack_files(
                files, file_tasks.SplitOptions(separator.encode(), block_bytes)
            ),
            WIDE_ROW_WRITE_OPTIONS,
        )
        tagged_df = df.withColumns(
            columns(
                entity=parse_archive_entity("name"),
                extract_date=extract_date("member", "month"),
            )
        )
        statuses = (
            tagged_df.where("verdict IS NOT NULL")
            .drop("block", "piece", "data")
            .collect()
        )
        valid_ids = [file.file_id for file in statuses if file.verdict == "sound"]
        blocks = tagged_df.where(is_in("file_id", valid_ids)).drop(
            "verdict", "member_bytes", "has_pieces", "open_block"
        )
        return cls(blocks, statuses, separator)

    def registry_records(self) -> DataFrame:
        """Return records from valid archives in the ``read_stored_records`` schema, with arrival as ``loaded_at``."""
        lineage_cols = (
            "month",
            "name AS archive",
            "entity",
            "extract_date",
            "received_at AS loaded_at",
        )
        return self._records(LATIN_1).selectExpr(
            "record_id", "piece", *lineage_cols, "record"
        )

    def first_lines(self, fraction: float) -> DataFrame:
        """Sample the first lines of each block as ``month``, ``entity`` and ``record``, without parsing them."""
        sample_df = self.blocks.where("piece = 0").withColumns(
            columns(data=f"substr(data, 1, {fraction} * length(data))")
        )
        return sample_df.selectExpr(
            "month", "entity", f"explode(split({LATIN_1}, '\\n')) AS record"
        )

    def text_records(self) -> DataFrame:
        """Return the records of UTF-8 files, with ``record_id`` starting at 0 in each file.

        Each file also produces a placeholder row with a null record. If a file cannot be fully decompressed or
        decoded, ``damaged`` is true in at least one of its rows.
        """
        records = self._records(UTF_8).selectExpr(
            "*", "record IS NULL OR piece > 0 AS damaged"
        )
        schema = {
            "file_id": "bigint",
            "month": "string",
            "name": "string",
            "damaged": "boolean",
        }
        file_rows = [
            (file.file_id, file.month, file.name, file.verdict != "sound")
            for file in self.verdicts
        ]
        placeholder_df = constant_rows(records.sparkSession, file_rows, **schema)
        return union_by_name(
            [records.select(*schema, "record_id", "record"), placeholder_df]
        )

    def _records(self, decode_expr: str) -> DataFrame:
        """Split blocks into records, reassembling records that span multiple pieces.

        Only a record with an unterminated quote remains split, with its pieces numbered from 1.
        """
        blocks = self.blocks.where("piece = 0")
        if any(file.has_pieces for file in self.verdicts):
            open_blocks = {
                file.file_id: file.open_block
                for file in self.verdicts
                if file.open_block is not None
            }
            pieces = self.blocks.where("piece > 0")
            is_unterminated = f"block <=> {map_lookup('file_id', open_blocks)}"
            concat_expr = "binary(array_join(sort_array(collect_list(struct(piece, string(data) AS text))).text, ''))"
            grouped = pieces.where(f"NOT {is_unterminated}").groupBy(
                *pieces.drop("piece", "data").columns
            )
            blocks = union_by_name(
                [
                    blocks,
                    grouped.agg(*named(piece="0", data=concat_expr)),
                    pieces.where(is_unterminated),
                ]
            )
        records_expr = f"if(piece > 0, array({decode_expr}), {split_records(decode_expr, self.separator)})"
        return blocks.selectExpr(
            "* EXCEPT (data)", f"posexplode_outer({records_expr}) AS (position, record)"
        ).withColumns(columns(record_id=f"block * {RECORDS_PER_BLOCK} + position"))


def _collect_file_ids(files: DataFrame) -> list[int]:
    return sorted(row.file_id for row in files.select("file_id").collect())


def _file_index_expr(file_ids: list[int]) -> str:
    return f"(array_position(cast({array_of(file_ids)} AS array<bigint>), file_id) - 1)"


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Assign each large file its own partition, largest first, and spread small files over a few shared partitions."""
    by_size = sorted(files.select("bytes", "file_id").collect(), reverse=True)
    num_large = sum(size >= LARGE_FILE_BYTES for size, _ in by_size)
    num_shared = max(
        1,
        min(
            len(by_size) - num_large, files.sparkSession.sparkContext.defaultParallelism
        ),
    )
    rank_expr = _file_index_expr([file_id for _, file_id in by_size])
    partition_expr = f"int(if({rank_expr} < {num_large}, {rank_expr}, {num_large} + {rank_expr} % {num_shared}))"
    return files.repartitionById(num_large + num_shared, expr(partition_expr))


def _unpack_files(
    files: DataFrame, cutting: file_tasks.SplitOptions | None
) -> DataFrame:
    source_col = "content" if "content" in files.columns else "path"
    repartitioned_df = _repartition_by_size(files).select(
        "file_id", "month", "name", "received_at", source_col
    )
    schema = from_arrow_schema(file_tasks.UNPACKED_SCHEMA, prefer_timestamp_ntz=True)
    return repartitioned_df.mapInArrow(
        partial(file_tasks.unpack, cutting=cutting), schema
    )
