"""Write web pages as WARC archives (ISO 28500) and read selected records back through an index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. Callers filter
the index like any other table. The selected byte ranges are then sorted and nearby ranges are coalesced into one
read, so a few records cost a few reads and a full scan costs one pass, split across any number of tasks. Files
written by a crawler are read the same way after a single indexing pass.

Executors open the archives with PyArrow, so the directory must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import chunk_by_size
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.joins import salted_left_join
from tillhouse.llm.warc_records import (
    build_warcinfo_record,
    members,
    build_page_record,
    parse_page,
)
from tillhouse.sizes import shuffle_tasks
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# Smaller payloads take less space than a reference to another record.
MIN_REVISIT_BYTES = 100

# Records at most MAX_GAP_BYTES apart are coalesced into one read, up to the byte and record limits.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 4 * 2**20
MAX_READ_RECORDS = 512

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class WarcArchive:
    """A directory of WARC files and their index. Only files listed in the index belong to the archive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fs, hadoop_path = files.locate(spark, path)
        self.spark = spark
        self.path = path
        self.index_path = f"{path}/index"
        self.uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def write(self, pages: DataFrame, captured_at: datetime | None = None) -> None:
        """Write a record for each row of `page_id`, `url` and `html`. Fails if the directory already has an index.

        Identical payloads of at least 100 bytes are deduplicated: the row with the smallest id (nulls last) is written
        as a response and the rest as revisits. Rows tied for the smallest id are all responses. Null HTML becomes an
        empty payload. Each task attempt uses unique file names, and Spark commits the index rows of only one attempt.
        """
        payload = text_or_empty("html").cast("binary").alias("payload")
        payloads = pages.select(
            col("page_id").cast("long"), col("url").cast("string"), payload
        )
        payloads = payloads.withColumn("payload_digest", sha2("payload", 256))
        first_page = F.min(
            struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
        )
        original = when(F.max(F.length("payload")) >= MIN_REVISIT_BYTES, first_page)
        digest_groups = payloads.groupBy("payload_digest").agg(
            original.alias("original"), count("*").alias("uses")
        )
        records = salted_left_join(
            payloads,
            materialize(digest_groups.where(col("uses") > 1)),
            "payload_digest",
        )
        date = (
            (captured_at or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index = records.mapInArrow(
            partial(_write_files, self.uri, date), from_arrow_schema(INDEX_SCHEMA)
        )
        index.write.parquet(self.index_path)

    def index_files(self) -> None:
        """Index the responses and revisits in the directory's `*.warc.gz` files. Fails if an index already exists.

        Each file is streamed by a single task. Records written by other tools have no `page_id`, and their digests use
        the algorithm declared in the record. Fails if a file is corrupt or is not compressed per record.
        """
        listing = self.spark.read.load(
            files.literal(self.path), format="binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names = listing.select(substring_index("path", "/", -1).alias("file"))
        file_names.mapInArrow(
            partial(_index_files, self.uri), from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self.index_path)

    def index(self) -> DataFrame:
        """Read the index: one row per record, with the columns of `INDEX_SCHEMA`."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            files.literal(self.index_path)
        )

    def read_records(self, index_rows: DataFrame) -> DataFrame:
        """Read the record for each given index row, with the columns of `RECORDS_SCHEMA`.

        A revisit has a null `payload` but reports the size and digest of the original payload. Fails if a record's
        payload digest does not match the index.
        """
        # Many pages may resolve to one record. Including id and URL lets range partitioning split those rows.
        sort_keys = "file", "offset", "page_id", "url"
        ranges = index_rows.select(*INDEX_SCHEMA.names).repartitionByRange(
            shuffle_tasks(self.spark), *sort_keys
        )
        read_partition = partial(_read_files, self.uri)
        return ranges.sortWithinPartitions(*sort_keys).mapInArrow(
            read_partition, from_arrow_schema(RECORDS_SCHEMA)
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Read the `page_id`, `url` and `html` for each given index row.

        Revisits are resolved through the index and have null HTML if their payload is not in this archive. Payloads
        are read as UTF-8 exactly as stored; use `read_records` to get the raw bytes for other encodings.
        """
        location_columns = ("file", "offset", "length")
        is_revisit = col("record_type") == "revisit"
        originals = materialize(
            self.index()
            .groupBy("payload_digest")
            .agg(
                F.min(when(~is_revisit, struct(*location_columns))).alias("at"),
                count_if(is_revisit).alias("uses"),
            )
            .where(col("uses") > 0)
            .select("payload_digest", "uses", "at.*")
        )
        selected = index_rows.select(*INDEX_SCHEMA.names)
        resolved = salted_left_join(
            selected.where(is_revisit).drop(*location_columns),
            originals,
            "payload_digest",
        )
        records = self.read_records(
            selected.where(~is_revisit).unionByName(resolved.where("file IS NOT NULL"))
        )
        pages = records.select("page_id", "url", text_or_empty("payload").alias("html"))
        return pages.unionByName(
            resolved.where("file IS NULL").select("page_id", "url"),
            allowMissingColumns=True,
        )


def _write_files(
    uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one temporary file, yielding its index rows, and rename the file once it is complete."""
    page_chunks = (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), MAX_READ_BYTES
        )
    )
    if not (pages := next(page_chunks, None)):
        return
    fs, archive_dir = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(archive_dir)
    name = f"pages-{uuid.uuid4().hex}.warc.gz"
    with fs.open_output_stream(f"{archive_dir}/{name}.open", compression=None) as file:
        offset = file.write(build_warcinfo_record(name, date))
        while pages:
            for page in pages:
                is_revisit = (
                    page["original"] is not None
                    and page["original"]["page_id"] != page["page_id"]
                )
                page["record_type"] = "revisit" if is_revisit else "response"
                page.update(
                    file=name,
                    offset=offset,
                    length=file.write(build_page_record(page, date)),
                )
                offset += page["length"]
            yield pa.RecordBatch.from_pylist(pages, INDEX_SCHEMA)
            pages = next(page_chunks, None)
    fs.move(f"{archive_dir}/{name}.open", f"{archive_dir}/{name}")


def _index_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for name in batch["file"].to_pylist()
        for entry in _iter_index_entries(uri, name)
    )
    while chunk := list(islice(entries, MAX_READ_RECORDS)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def _iter_index_entries(uri: str, name: str) -> Iterator[dict]:
    fs, archive_dir = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_input_stream(
        f"{archive_dir}/{name}", compression=None, buffer_size=MAX_READ_BYTES
    ) as file:
        try:
            for offset, length, record in members(file):
                if page := parse_page(record):
                    yield page | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"Cannot index {name}: {error}") from error


def coalesce_ranges(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries, already sorted by offset, so that each group can be fetched in one read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > MAX_GAP_BYTES
            or _end_offset(entry) - group[0]["offset"] > MAX_READ_BYTES
            or len(group) == MAX_READ_RECORDS
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for name, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("file")
    ):
        with fs.open_input_file(f"{archive_dir}/{name}") as file:
            for group in coalesce_ranges(entries):
                start = group[0]["offset"]
                buffer = file.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    _parse_gzip_member(
                        buffer[entry["offset"] - start : _end_offset(entry) - start],
                        entry,
                    )
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _parse_gzip_member(member: bytes, entry: dict) -> dict:
    page = parse_page(gzip.decompress(member))
    if page is None or page["payload_digest"] != entry["payload_digest"]:
        raise ValueError(
            f"The record at {entry['offset']} of {entry['file']} does not have its indexed digest."
        )
    return page | {"page_id": entry["page_id"], "url": entry["url"]}
