"""Executor-side functions for streaming delivered files, which Spark cannot unzip natively.

The task functions consume and yield Arrow batches for ``mapInArrow``. A file is given by its ``content``
or its ``path``, and is read in chunks, so it can be any size. This module imports nothing from the
library and is pickled by value with its tasks, so the library need not be installed on executors.
"""

import codecs
import gzip
import hashlib
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Generator, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 1 << 20
TAIL_BYTES = 1 << 13
# Each record becomes one row. Decoding can double its size, and the row (text plus fields) must stay below 2 GiB.
MAX_RECORD_BYTES = 400 << 20

UNSAFE_PATH_PATTERN = re.compile(r"^[/\\]|^[A-Za-z]:|(?:^|[/\\])\.\.(?:[/\\]|\Z)")
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)

UNPACKED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "month": pa.string(),
        "name": pa.string(),
        "received_at": pa.timestamp("us"),
        "member": pa.string(),
        "block": pa.int64(),
        "piece": pa.int32(),
        "data": pa.binary(),
        "verdict": pa.string(),
        "member_bytes": pa.int64(),
        "has_pieces": pa.bool_(),
        "open_block": pa.int64(),
    }
)


class SplitOptions(NamedTuple):
    """Options for splitting a file's text into blocks."""

    separator: bytes
    block_bytes: int = BLOCK_BYTES
    longest_record: int = MAX_RECORD_BYTES


class RecordScanner:
    """Finds record boundaries in chunked text, supporting records and quoted fields of any length.

    The parser state is at most one byte, prepended to the next chunk: a quote inside a quoted field, any other byte
    inside unquoted text, and empty where a quote could open. Chunks are therefore never buffered or rescanned.
    """

    def __init__(self, separator: bytes):
        quoted_pattern = b'(?:"[^"]*+")*+'
        field_pattern = quoted_pattern + b'(?!")[^\n' + separator + b"]*+"
        leading_fields_pattern = b"(?:" + field_pattern + separator + b")*+"
        self._records = re.compile(
            b"(?:" + leading_fields_pattern + field_pattern + b"\n)++"
        )
        self._settled = re.compile(leading_fields_pattern + quoted_pattern)
        self._sure_field_end = re.compile(b'[^"\n' + separator + b']"' + separator)
        self._state = b""

    @property
    def is_in_quotes(self) -> bool:
        return self._state == b'"'

    def last_record_end(self, chunk: bytes) -> int:
        """Consume the next chunk and return the end offset of its last complete record, or 0 if none ends in it.

        A single quote character between ordinary text and a separator ends a field regardless of parser state,
        so the search starts from such a sync point near the end of the chunk when possible.
        """
        text = self._state + chunk
        sync_point = self._sure_field_end.search(text, max(0, len(text) - TAIL_BYTES))
        records_match = (
            sync_point and self._records.match(text, sync_point.end())
        ) or self._records.match(text)
        end = records_match.end() if records_match else 0
        state_offset = self._settled.match(text, end).end()
        self._state = text[state_offset : state_offset + 1]
        return end and end - (len(text) - len(chunk))


def unpack(
    batches: Iterable[pa.RecordBatch], cutting: SplitOptions | None
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks of each zip, gzip or plain file (see ``split_into_blocks``), then one validation result row.

    If ``cutting`` is None, zips are only validated and produce no blocks.
    """
    for file in _iter_files(batches):
        with _open(file) as stream:
            is_zip = file["name"].endswith(".zip")
            for row in (
                _unpack_zip(stream, cutting)
                if is_zip
                else _unpack_text(stream, file["name"], cutting)
            ):
                yield pa.RecordBatch.from_pylist([{**file, **row}], UNPACKED_SCHEMA)


def add_sha256(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for file in _iter_files([batch]):
            with _open(file) as stream:
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
        yield batch.append_column("sha256", pa.array(digests, pa.string()))


def add_content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, file in enumerate(_iter_files([batch])):
            with _open(file) as stream:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, mapping the s3a and s3n schemes to s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def split_into_blocks(
    stream: BinaryIO, cutting: SplitOptions, **labels: str
) -> Generator[dict, None, dict]:
    """Split a stream into numbered blocks at record boundaries, and return its validation result.

    A block is emitted whole as ``piece`` 0, unless an oversized record splits it into pieces 1, 2 and so on. If the
    stream ends inside quotes in such a block, it is reported as ``open_block``: one malformed record of any size.
    """
    scanner = RecordScanner(cutting.separator)
    chunk_size = cutting.block_bytes
    block_id = 0
    num_pieces = 0
    flushed_bytes = 0
    max_flushed_bytes = 0
    buffer = b""
    while chunk := stream.read(chunk_size):
        if end := scanner.last_record_end(chunk):
            yield {
                **labels,
                "block": block_id,
                "piece": num_pieces and num_pieces + 1,
                "data": buffer + chunk[:end],
            }
            block_id, num_pieces, flushed_bytes, max_flushed_bytes, buffer = (
                block_id + 1,
                0,
                0,
                max(max_flushed_bytes, flushed_bytes),
                chunk[end:],
            )
        elif len(buffer) < chunk_size:
            buffer += chunk
        else:
            yield {**labels, "block": block_id, "piece": num_pieces + 1, "data": buffer}
            num_pieces = num_pieces + 1
            flushed_bytes = flushed_bytes + len(buffer)
            buffer = chunk
    if buffer:
        yield {
            **labels,
            "block": block_id,
            "piece": num_pieces and num_pieces + 1,
            "data": buffer,
        }
    is_unterminated = num_pieces > 0 and scanner.is_in_quotes
    within_limit = (
        max(max_flushed_bytes, 0 if is_unterminated else flushed_bytes)
        <= cutting.longest_record
    )
    return {
        **labels,
        "verdict": "sound" if within_limit else "record_too_long",
        "has_pieces": max(max_flushed_bytes, flushed_bytes) > 0,
        "open_block": block_id if is_unterminated else None,
    }


def _unpack_zip(stream: BinaryIO, cutting: SplitOptions | None) -> Iterator[dict]:
    """Yield a zip's blocks and validation result. Members are only streamed, never extracted to their paths."""
    try:
        archive = zipfile.ZipFile(stream)
    except CORRUPT_FILE_ERRORS:
        yield {"verdict": "unreadable"}
        return
    if any(
        UNSAFE_PATH_PATTERN.search(entry.orig_filename) for entry in archive.infolist()
    ):
        yield {"verdict": "unsafe_path"}
        return
    members = [entry for entry in archive.infolist() if not entry.is_dir()]
    result = {"verdict": "sound"}
    try:
        for member in members:
            with archive.open(member) as content:
                if cutting and len(members) == 1:
                    result = yield from split_into_blocks(
                        content, cutting, member=member.filename
                    )
                while content.read(BLOCK_BYTES):
                    pass
    except (*CORRUPT_FILE_ERRORS, OSError) as error:
        # bzip2 reports corruption as OSError. Any other OSError is a storage failure, so re-raise to retry the task.
        if isinstance(error, OSError) and member.compress_type != zipfile.ZIP_BZIP2:
            raise
        yield {"verdict": "bad_checksum"}
        return
    if len(members) == 1:
        yield {
            **result,
            "member": members[0].filename,
            "member_bytes": members[0].file_size,
        }
    else:
        yield {"verdict": "member_count"}


def _unpack_text(stream: BinaryIO, name: str, cutting: SplitOptions) -> Iterator[dict]:
    content = (
        gzip.GzipFile(fileobj=stream, mode="rb") if name.endswith(".gz") else stream
    )
    try:
        if content.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            content.seek(0)
        result = yield from split_into_blocks(content, cutting)
    except CORRUPT_FILE_ERRORS:
        result = {"verdict": "unreadable"}
    yield result


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _open(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, path = resolve_arrow_path(file["path"])
    stream = file_system.open_input_file(path)
    if stream.size() > BLOCK_BYTES:
        return stream
    # Buffer small files in one request. This also lets zipfile seek before a tiny file's start, which Arrow rejects.
    with stream:
        return io.BytesIO(stream.read())
