"""Recompress and index WARC archives for random access.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially. Normalising
decompresses it once and recompresses each record as a separate gzip member. Other readers see the same archive, but a
sidecar offset index allows fetching individual records and splitting a file across any number of tasks.

Tasks stream the files directly, so they must be on a filesystem that Arrow can also access: a shared mount, HDFS, S3,
GCS or Azure storage.
"""

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, replace, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from linecycle.functions.columns import as_names
from linecycle.llm.batches import CHUNK_BYTES
from linecycle.sources.folders import materialize, create_folder

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_MANIFEST_SCHEMA = pa.schema(
    {"source": pa.string(), "archive": pa.string(), "n_records": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_END_OF_RECORD = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_BYTES = 64 * 1024 * 1024
_GZIP_WBITS = 31


class ArchiveError(ValueError):
    """Raised when a file is not a complete, gzip-compressed WARC archive."""


def normalise_archives(
    spark: SparkSession, paths: str | Sequence[str], folder: str
) -> DataFrame:
    """Rewrite archives (files, folders or glob patterns) into a new folder, each with a sidecar index.

    Returns a manifest with the output ``archive`` and ``n_records`` for each ``source``. Record bytes and order are
    preserved. Records are streamed, so memory use is independent of file and record size. Sources may have one or more
    gzip members and may be empty; a corrupt source fails the job. Tasks are idempotent and safe to retry: files are
    renamed into place only when complete, and every attempt writes the same bytes.
    """
    sources_df = spark.read.format("binaryFile").load(as_names(paths)).select("path")
    normalise = partial(_normalise_partition, create_folder(spark, folder))
    return materialize(
        sources_df.mapInArrow(normalise, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's record index: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    index_df = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return index_df.select(
        left(index_path, F.length(index_path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_archives(index_df: DataFrame) -> DataFrame:
    """Fetch only the records referenced by the given ``read_index`` rows.

    Returns ``archive``, ``offset``, the WARC ``headers`` keyed by lowercase name, and ``payload``: the record's
    content block, with the HTTP headers stripped if it is an HTTP message.
    """
    return index_df.select("archive", "offset", "length").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _normalise_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        # Append a hash of the source path, since files in different folders can have the same name.
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        archive = (
            f"{folder}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}.warc.gz"
        )
        try:
            count = _normalise_archive(source, archive)
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ArchiveError(f"{source} is damaged: {exc}") from exc
        yield pa.RecordBatch.from_pylist(
            [{"source": source, "archive": archive, "n_records": count}],
            _MANIFEST_SCHEMA,
        )


def _normalise_archive(source: str, target: str) -> int:
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    # Spark readers ignore files whose names start with an underscore.
    temp_path = f"{target_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed_stream,
        gzip.open(compressed_stream) as stream,
        target_fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as archive_file,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, compression=None, buffer_size=CHUNK_BYTES
        ) as index_file,
    ):
        count = offset = 0
        while header_block := _read_header_block(stream):
            headers = _parse_headers(header_block)
            length = sum(
                map(archive_file.write, _compress_record(header_block, headers, stream))
            )
            fields = {
                "record_type": "warc-type",
                "record_id": "warc-record-id",
                "url": "warc-target-uri",
            }
            entry = {
                "offset": offset,
                "length": length,
                **{key: headers.get(name) for key, name in fields.items()},
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            count, offset = count + 1, offset + length
    target_fs.move(temp_path, target_path)
    target_fs.move(temp_path + INDEX_SUFFIX, target_path + INDEX_SUFFIX)
    return count


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read the next record's headers, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ArchiveError(f"expected a record, found {line[:40]!r}")
    header_block = bytearray(line)
    while header_block and not header_block.endswith((b"\n\r\n", b"\n\n")):
        line = stream.readline(CHUNK_BYTES)
        if not line or len(header_block) > _MAX_HEADER_BYTES:
            raise ArchiveError("a record's headers don't end")
        header_block += line
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _compress_record(
    header_block: bytes, headers: dict[str, str], stream: BinaryIO
) -> Iterator[bytes]:
    """Yield a record as gzip-compressed chunks. ``stream`` must be positioned just after the record's headers."""
    if not headers.get("content-length", "").isdecimal():
        raise ArchiveError("a record doesn't state its length")
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    remaining_bytes = int(headers["content-length"])
    yield compressor.compress(header_block)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
        remaining_bytes -= len(chunk)
        yield compressor.compress(chunk)
    if remaining_bytes or stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise ArchiveError("a record doesn't end where its length says")
    yield compressor.compress(_END_OF_RECORD) + compressor.flush()


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    ):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as archive_file:
            for entry in entries:
                record = zlib.decompress(
                    archive_file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )
                rows.append({**entry, **_parse_record(record)})
                buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict[str, object]:
    header_block, content = _HEADER_END_PATTERN.split(
        record.removesuffix(_END_OF_RECORD), maxsplit=1
    )
    headers = _parse_headers(header_block)
    if headers.get("content-type", "").startswith("application/http"):
        content = b"".join(_HEADER_END_PATTERN.split(content, maxsplit=1)[1:])
    return {"headers": headers, "payload": content}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
