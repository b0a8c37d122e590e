"""Read and write web archives: WARC files with deduplicated payloads, plus a sorted index of all captures.

An archive folder contains the WARC files in `warc/`, each file's sorted index entries in `runs/`, and the merged index
in `index/`. The index is written last and lists the committed records, so an archive is complete once it exists.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.llm.external_merge import BLOCK_SCHEMA, merge_runs, build_run_blocks
from tallyworks.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    url_key,
)
from tallyworks.llm.workers import (
    SLICE_BYTES,
    task_attempt_file_name,
    create_file,
    resolve_new_folder_uri,
    open_file,
    slice_batches,
    find_key_runs,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.folders import estimate_task_count, working_tables
from tallyworks.sources.paths import literal_path, qualify_path

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Each file's index entries are sorted in memory, so cap the record count regardless of file size.
_RECORDS_PER_FILE = 200_000

# Index line fields, in sort key order. `page_order` is page_id encoded as a string that sorts in numeric order.
_LINE_FIELDS = (
    "url_key",
    "date",
    "page_order",
    "record_type",
    "file",
    "offset",
    "length",
)
_PAGE_ID_BIAS = 1 << 63

_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "url_key": pa.string(),
        "position": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    file_bytes: int = 1 << 30,
) -> None:
    """Write every row of `pages` (page_id, url, html) to a new archive folder and build its index.

    Payloads are deduplicated: the page with the smallest page_id is stored as a response and the rest as revisits.
    Null page_ids rank last, and ties are broken by earliest timestamp, then smallest URL. Rows that match on all of
    these are written as identical records.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Captures with no timestamp in
    `time_column` default to 1970-01-01. Other columns are ignored, and empty input produces an empty index. Files roll
    over after the record that reaches `file_bytes`, so a page is never split across files.
    """
    spark = pages.sparkSession
    folder = resolve_new_folder_uri(spark, folder)
    timestamp = F.coalesce(
        F.col(time_column) if time_column else F.lit(None), F.lit(_EPOCH)
    )
    date = F.date_format(
        F.convert_timezone(None, F.lit("UTC"), timestamp), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    captures = pages.select("page_id", "url", "html", date.alias("date")).select(
        *aliased_columns(
            capture="struct(page_id IS NULL AS unnumbered, bigint(page_id) AS page_id, date, url)",
            payload="binary(coalesce(html, ''))",
            digest="unhex(sha2(payload, 256))",
        )
    )
    with working_tables(spark, estimate_task_count(pages)) as materialize:
        payload_groups = captures.groupBy("digest").agg(
            *aliased_columns(original="min(capture)", captures="count(*)")
        )
        originals = materialize(payload_groups.where("captures > 1").drop("captures"))
        records = lookup_join(captures, originals, "digest").selectExpr(
            "capture", "IF(original = capture, NULL, original) AS original", "payload"
        )
        runs = records.mapInArrow(
            lambda batches: _write_files(batches, folder, file_bytes), BLOCK_SCHEMA
        )
        runs.write.parquet(f"{folder}/runs")
    index_lines = merge_runs(
        spark.read.schema(BLOCK_SCHEMA).parquet(literal_path(f"{folder}/runs"))
    )
    _parse_index_lines(index_lines).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each capture's file, offset, length and zero-based `position` by URL key, date and page_id.

    Captures that share a URL key form that URL's history. The index is stored in this order, so filters on `url_key`
    skip row groups that cannot match.
    """
    index = spark.read.parquet(literal_path(f"{folder}/index"))
    part_offsets = (
        index.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    return with_columns(
        index.join(F.broadcast(part_offsets), "part"), position="before + place"
    ).drop("part", "place", "before")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given `read_index` rows, verifying their payload digests.

    Revisit records include the payload's length and digest, and `refers_to` identifies the page that stores it.
    """
    folder = qualify_path(entries.sparkSession, folder)
    locations = entries.select("file", "offset", "length", "url_key", "position")
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_locations = locations.repartitionByRange(
        n_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_locations.mapInArrow(
        lambda batches: _read_files(batches, folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to rolling WARC files, yielding a sorted run of index lines for each file."""
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        file_name = f"{task_attempt_file_name(file_index)}.warc.gz"
        index_lines = []
        with create_file(f"{folder}/warc/{file_name}") as file:
            offset = file.write(
                build_warcinfo_record(file_name, first_page["capture"]["date"])
            )
            for page in chain([first_page], pages):
                capture, original = _to_capture(page["capture"]), _to_capture(
                    page["original"]
                )
                length = file.write(
                    build_page_record(capture, page["payload"], original)
                )
                index_lines.append(
                    _format_index_line(
                        capture,
                        "revisit" if original else "response",
                        file_name,
                        offset,
                        length,
                    )
                )
                offset += length
                if offset >= file_bytes or len(index_lines) == _RECORDS_PER_FILE:
                    break
        yield pa.RecordBatch.from_pylist(build_run_blocks(file_name, index_lines))


def _to_capture(fields: dict | None) -> Capture | None:
    return fields and Capture(fields["page_id"], fields["date"], fields["url"])


def _format_index_line(
    capture: Capture, record_type: str, file_name: str, offset: int, length: int
) -> str:
    page_order = (
        "none" if capture.page_id is None else f"{capture.page_id + _PAGE_ID_BIAS:020d}"
    )
    return f"{url_key(capture.target())} {capture.date} {page_order} {record_type} {file_name} {offset} {length}"


def _parse_index_lines(index_lines: DataFrame) -> DataFrame:
    parsed = with_columns(
        index_lines,
        **{name: f"split(line, ' ')[{i}]" for i, name in enumerate(_LINE_FIELDS)},
    )
    return with_columns(
        parsed,
        page_id=f"bigint(try_cast(page_order AS DECIMAL(20)) - {_PAGE_ID_BIAS})",
        offset="bigint(offset)",
        length="bigint(length)",
    ).drop("line", "page_order")


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read indexed records, coalescing reads that start in the same `SLICE_BYTES` range of a file."""
    for batch in batches:
        for start, stop in find_key_runs(
            batch["file"].dictionary_encode().indices.to_numpy()
        ):
            file_entries = batch[start:stop]
            with open_file(f"{folder}/warc/{file_entries['file'][0]}") as file:
                for range_start, range_stop in find_key_runs(
                    file_entries["offset"].to_numpy() // SLICE_BYTES
                ):
                    yield _read_record_range(
                        file, file_entries[range_start:range_stop].to_pylist()
                    )


def _read_record_range(file: pa.NativeFile, entries: list[dict]) -> pa.RecordBatch:
    base = entries[0]["offset"]
    data = file.read_at(entries[-1]["offset"] + entries[-1]["length"] - base, base)
    gzip_members = (
        data[entry["offset"] - base : entry["offset"] - base + entry["length"]]
        for entry in entries
    )
    records = [
        entry | parse_page_record(member)
        for entry, member in zip(entries, gzip_members)
    ]
    return pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
