"""Read and write a corpus as Simple-8b files of token ids, in ascending ``doc_id`` order.

Each file starts with the 8-byte ``MAGIC``, followed by little-endian 64-bit integers:

- the document count ``d``, the block count ``b`` and the escape threshold;
- ``d`` document ids and ``d + 1`` document offsets into the file's token ids;
- ``b + 1`` block offsets into the token ids and ``b + 1`` block offsets into the words;
- the encoded words.

A Parquet ``manifest`` table in the same folder lists each file with its global token offset. It is written last
and lists only files from successful tasks, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from firmatlas.llm import simple8b
from firmatlas.llm.arrays import (
    as_byte_strings,
    as_lists,
    lengths_to_offsets,
    slice_by_weight,
)
from firmatlas.llm.documents import deduplicate_by_id, select_texts
from firmatlas.llm.runtime import Batches, Columns, Steps, map_partitions, slices
from firmatlas.llm.tokenizing import share_tokenizer
from firmatlas.sources.file_tasks import resolve_arrow_path
from firmatlas.sources.storage import Location

MAGIC = b"S8BTOK01"
MANIFEST = "file string, first_doc_id long, n_documents long, n_tokens long, start long"
FILE_IDS = 1 << 23
_DECODE_BATCH_IDS = 1 << 19


@dataclass(frozen=True)
class TokenFile:
    doc_ids: np.ndarray
    offsets: np.ndarray
    coded: simple8b.EncodedIds

    @classmethod
    def joining(cls, parts: list["TokenFile"]) -> "TokenFile":
        return cls(
            np.concatenate([part.doc_ids for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
            simple8b.concatenate([part.coded for part in parts]),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        if not content.startswith(MAGIC):
            raise ValueError("not a token file")
        values = np.frombuffer(content, "<i8", offset=len(MAGIC))
        num_docs, num_blocks, escape_from = values[:3].tolist()
        section_ends = np.cumsum(
            [num_docs, num_docs + 1, num_blocks + 1, num_blocks + 1]
        )
        doc_ids, offsets, id_offsets, word_offsets, words = np.split(
            values[3:], section_ends
        )
        if len(word_offsets) <= num_blocks or len(words) != word_offsets[-1]:
            raise ValueError("the token file is cut off")
        return cls(
            doc_ids,
            offsets,
            simple8b.EncodedIds(
                words.view("<u8"), word_offsets, id_offsets, escape_from
            ),
        )

    def to_bytes(self) -> bytes:
        encoded = self.coded
        header = [len(self.doc_ids), len(encoded.id_offsets) - 1, encoded.escape_from]
        sections = (
            header,
            self.doc_ids,
            self.offsets,
            encoded.id_offsets,
            encoded.word_offsets,
            encoded.words.view(np.int64),
        )
        return MAGIC + np.concatenate(sections, dtype="<i8").tobytes()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each document, append ``end_id``, and write files of about ``file_ids`` tokens to a new folder.

    Null and empty texts produce only ``end_id``. Documents are never split across files, and empty input produces
    an empty manifest. Ids are deduplicated with ``deduplicate_by_id``, and other columns are ignored.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = share_tokenizer(spark, tokenizer_path)
    uri = target.uri()

    def encode_batches(batches: Batches) -> Iterator[TokenFile]:
        parts = []
        for batch in slices(batches):
            ids, offsets = tokenizer.value.encoder.encode(batch["text"])
            encoded = simple8b.encode(np.insert(ids, offsets[1:], end_id))
            parts.append(
                TokenFile(
                    batch["doc_id"].to_numpy().copy(),
                    offsets + np.arange(len(offsets)),
                    encoded,
                )
            )
            if sum(part.offsets[-1] for part in parts) >= file_ids:
                yield TokenFile.joining(parts)
                parts = []
        if parts:
            yield TokenFile.joining(parts)

    def write_files(batches: Batches) -> Iterator[Columns]:
        """Write a partition's token files and yield a single row listing them."""
        entries, total_tokens = [], 0
        for file in encode_batches(batches):
            entries.append(
                (
                    _write_unique_file(uri, file),
                    file.doc_ids[0],
                    len(file.doc_ids),
                    file.offsets[-1],
                    total_tokens,
                )
            )
            total_tokens += file.offsets[-1]
        if entries:
            yield {
                "first_id": [entries[0][1]],
                "total": [total_tokens],
                "files": [entries],
            }

    sorted_df = (
        select_texts(deduplicate_by_id(documents))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    partitions_df = map_partitions(
        sorted_df,
        write_files,
        f"first_id long, total long, files array<struct<{MANIFEST}>>",
    )
    partition_offset = F.sum("total").over(Window.orderBy("first_id")) - col("total")
    with Steps(spark) as steps:
        files_df = (
            steps.store(partitions_df)
            .withColumn("before", partition_offset)
            .select("before", inline("files"))
        )
        files_df.withColumn("start", expr("before + start")).drop(
            "before"
        ).write.parquet(str(target / "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, little-endian uint32 bytes that a trainer can memory-map.
    """
    source = Location(spark, folder)
    uri = source.uri()
    build_ids_column = as_byte_strings if as_bytes else as_lists

    def read_files(batches: Batches) -> Iterator[Columns]:
        filesystem, path = resolve_arrow_path(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_stream(f"{path}/{entry['file']}") as stream:
                file = TokenFile.from_bytes(stream.read())
            for doc_slice in slice_by_weight(np.diff(file.offsets), _DECODE_BATCH_IDS):
                offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = file.coded.decode(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                yield {
                    "doc_id": file.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_ids_column(ids, offsets - offsets[0]),
                }

    manifest_df = spark.read.schema(MANIFEST).parquet(str(source / "manifest"))
    files_df = manifest_df.select("file", "start").repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return map_partitions(files_df, read_files, schema)


def _write_unique_file(folder_uri: str, file: TokenFile) -> str:
    """Write the file under a unique name so task attempts cannot collide, and return that name."""
    filesystem, path = resolve_arrow_path(folder_uri)
    name = f"tokens-{file.doc_ids[0]:020d}-{uuid.uuid4().hex}.s8b"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        stream.write(file.to_bytes())
    return name
