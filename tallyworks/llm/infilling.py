"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with a secondary sort.

Each text is split into chunks with a bounded number of units, keyed by document and output position. Spark sorts a
document's chunks into that order, and they are hashed incrementally. The sentinels in the stream are then used to
re-key each chunk by its original position, and a second sort, which needs no shuffle, restores the original order.
"""

import hashlib
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm.corpus import TEXT_EXPR

# A unit is a word with its leading whitespace, or the trailing whitespace of a text.
UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

_HEADING, _PREFIX, _MIDDLE, _SUFFIX = range(4)

# The output order of the parts in each FIM format.
FIM_FORMATS = {"psm": (_PREFIX, _SUFFIX, _MIDDLE), "spm": (_SUFFIX, _PREFIX, _MIDDLE)}
PLAIN = "plain"

_TASK_BYTES = 32 << 20

# Records are keyed by (document, part, position). A document's first record is a header holding its output columns.
type _Record = tuple[tuple[int, int, int], tuple | str]
_document_key = itemgetter(0)

_OUTPUT_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, "
    "restored_sha256 string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of texts are transformed, and `spm_percent` of those use the suffix-first format."""

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"
    piece_units: int = 1024

    @property
    def marks(self) -> dict[int, str]:
        """The sentinel token that starts each part."""
        return {
            _PREFIX: self.prefix_mark,
            _MIDDLE: self.middle_mark,
            _SUFFIX: self.suffix_mark,
        }


def fill_in_middle(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    with_output: bool = True,
) -> DataFrame:
    """Apply FIM to each row of `docs` (doc_id, text), returning the unit count `n`, `form`, `output` and two digests.

    The split points and format are derived from the SHA-256 of `<seed>:<doc_id>`. `prefix_chars` and `middle_chars`
    count code points and are null for the 'plain' format, which is always used for texts that are empty or contain a
    sentinel. `output_sha256` hashes the output, and `restored_sha256` hashes the text rebuilt from `output` and `form`.
    If `with_output` is false, the full output is never held in memory.

    Null texts are treated as empty, and null ids are hashed as empty strings. Duplicate rows and ids are preserved,
    texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    chunks = _to_keyed_records(
        docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR)),
        partial(_split_for_infilling, infilling),
    )
    num_partitions = _estimate_num_partitions(docs, "text")
    assemble = partial(_digest_output, infilling, with_output)
    assembled = _repartition_and_sort(chunks, num_partitions).mapPartitions(
        assemble, preservesPartitioning=True
    )
    rows = _repartition_and_sort(assembled, num_partitions).mapPartitions(
        _digest_restored
    )
    result = docs.sparkSession.createDataFrame(rows, _OUTPUT_SCHEMA, verifySchema=False)
    return result if with_output else result.drop("output")


def restore_texts(
    outputs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Restore (doc_id, text) from (doc_id, form, output), treating a null output as empty and a null form as plain."""

    def split_output(
        doc_id: int | None, fim_format: str | None, output: str | None
    ) -> Iterator[tuple[int, tuple | str]]:
        yield _HEADING, (doc_id,)
        yield from _parse_fim_parts(infilling, fim_format, [output or ""])

    def concat_chunks(records: Iterable[_Record]) -> Iterator[tuple]:
        for _, headers, chunks in _documents(records):
            text = "".join(chunks)
            yield from ((*header, text) for header in headers)

    records = _to_keyed_records(
        outputs.select(*aliased_columns(doc_id="bigint(doc_id)"), "form", "output"),
        split_output,
    )
    rows = _repartition_and_sort(
        records, _estimate_num_partitions(outputs, "output")
    ).mapPartitions(concat_chunks)
    return outputs.sparkSession.createDataFrame(
        rows, "doc_id long, text string", verifySchema=False
    )


def _split_for_infilling(
    infilling: InfillingConfig, doc_id: int | None, text: str
) -> Iterator[tuple[int, tuple | str]]:
    """Yield a text's header and chunks in their original order, each tagged with its part's position in the output."""
    units = UNIT_PATTERN.findall(text)
    hash_input = f"{infilling.seed}:{'' if doc_id is None else doc_id}"
    first_split, second_split, rate_hash, format_hash = struct.unpack_from(
        ">4I", hashlib.sha256(hash_input.encode()).digest()
    )

    def chunk_units(start: int, stop: int) -> list[str]:
        chunk_size = infilling.piece_units
        return [
            "".join(units[i : min(i + chunk_size, stop)])
            for i in range(start, stop, chunk_size)
        ]

    if (
        not text
        or rate_hash % 100 >= infilling.percent
        or any(sentinel in text for sentinel in infilling.marks.values())
    ):
        yield _HEADING, (doc_id, len(units), PLAIN, None, None)
        yield from ((_PREFIX, chunk) for chunk in chunk_units(0, len(units)))
        return
    fim_format = "spm" if format_hash % 100 < infilling.spm_percent else "psm"
    low, high = sorted(
        split % (len(units) + 1) for split in (first_split, second_split)
    )
    parts = {
        _PREFIX: chunk_units(0, low),
        _MIDDLE: chunk_units(low, high),
        _SUFFIX: chunk_units(high, len(units)),
    }
    yield _HEADING, (
        doc_id,
        len(units),
        fim_format,
        *(sum(map(len, parts[part])) for part in (_PREFIX, _MIDDLE)),
    )
    for part, chunks in parts.items():
        yield from (
            (1 + FIM_FORMATS[fim_format].index(part), chunk)
            for chunk in (infilling.marks[part], *chunks)
        )


def _digest_output(
    infilling: InfillingConfig, with_output: bool, records: Iterable[_Record]
) -> Iterator[_Record]:
    """Append each output's digest to its header and re-key its chunks by their position in the original text."""
    for doc_key, headers, chunks in _documents(records):
        digest, output_chunks = hashlib.sha256(), []

        def update_digest(chunk: str) -> str:
            digest.update(chunk.encode())
            if with_output:
                output_chunks.append(chunk)
            return chunk

        for position, (part, chunk) in enumerate(
            _parse_fim_parts(infilling, headers[0][2], map(update_digest, chunks))
        ):
            yield (doc_key, part, position), chunk
        for header in headers:
            yield (doc_key, _HEADING, 0), (
                *header,
                "".join(output_chunks),
                digest.hexdigest(),
            )


def _digest_restored(records: Iterable[_Record]) -> Iterator[tuple]:
    for _, headers, chunks in _documents(records):
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk.encode())
        yield from ((*header, digest.hexdigest()) for header in headers)


def _parse_fim_parts(
    infilling: InfillingConfig, fim_format: str | None, output_chunks: Iterable[str]
) -> Iterator[tuple[int, str]]:
    """Split an output on its sentinels and yield (part, text), where the preceding sentinel determines the part."""
    part_by_sentinel = {sentinel: part for part, sentinel in infilling.marks.items()}
    sentinel_pattern, part = (
        re.compile(f"({'|'.join(map(re.escape, part_by_sentinel))})"),
        _PREFIX,
    )
    for chunk in output_chunks:
        for i, text in enumerate(
            sentinel_pattern.split(chunk) if fim_format in FIM_FORMATS else [chunk]
        ):
            if i % 2:
                part = part_by_sentinel[text]
            elif text:
                yield part, text


def _to_keyed_records(
    df: DataFrame, split_row: Callable[..., Iterable[tuple[int, tuple | str]]]
) -> RDD:
    """Split each row with `split_row` and key the results by (document, part, position).

    Only identical rows in the same partition share a document key, regardless of read order.
    """

    def key_partition(partition_id: int, rows: Iterable[tuple]) -> Iterator[_Record]:
        for row in rows:
            doc_key = xxhash.xxh3_128_intdigest(
                ":".join(map(str, (partition_id, *row))).encode()
            )
            yield from (
                ((doc_key, part, position), value)
                for position, (part, value) in enumerate(split_row(*row))
            )

    return df.rdd.mapPartitionsWithIndex(key_partition)


def _documents(
    records: Iterable[_Record],
) -> Iterator[tuple[int, list[tuple], Iterator[str]]]:
    """Group sorted records by document, yielding its key, one header per input row, and its deduplicated chunks."""
    for doc_key, group in groupby(records, lambda record: _document_key(record[0])):
        key_groups = groupby(group, itemgetter(0))
        yield doc_key, [header for _, header in next(key_groups)[1]], (
            next(duplicates)[1] for _, duplicates in key_groups
        )


def _repartition_and_sort(records: RDD, num_partitions: int) -> RDD:
    return records.repartitionAndSortWithinPartitions(num_partitions, _document_key)


def _estimate_num_partitions(df: DataFrame, column: str) -> int:
    """Estimate the partition count needed to sort in memory. Spark does not size RDD shuffles automatically."""
    total_bytes = df.selectExpr(f"coalesce(sum(octet_length({column})), 0)").first()[0]
    return max(
        df.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
