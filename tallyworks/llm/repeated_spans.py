"""Exact substring deduplication: remove spans that already occur in an earlier document (Lee et al., 2022).

An index of the whole corpus would not fit in one task, so `anchors` partitions it into groups of passages such that
every match falls within a group. Each group is highly repetitive, which suits a run-length index: earlier passages
are indexed, later passages are queried against the index, and long matching statistics identify the spans to remove.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.llm.anchors import extract_phrases, find_shared_passages
from tallyworks.llm.corpus import TEXT_EXPR
from tallyworks.llm.run_length_index import (
    RunLengthIndex,
    Strings,
    concat_ranges,
    find_true_runs,
)
from tallyworks.llm.screening import approx_is_in
from tallyworks.llm.workers import (
    binary_array,
    flatten_bytes,
    slice_batches,
    rebatch_by_key,
)
from tallyworks.operators.joins import salted_join
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.folders import Materializer, materialize, working_tables

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_OCCURRENCES_SCHEMA = "doc_id long, row long, start int, home long, text binary"
_PASSAGE_KEY = "struct(home, unhex(left(sha2(text, 256), 32)) AS digest)"


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. `min_bytes` is the minimum match length; the others affect only performance.

    Longer anchors match by chance less often, but there are more of them. A group with more than `index_bytes` of
    distinct passages is split further, and a task holds at most twice that many bytes at a time.
    """

    min_bytes: int = 50
    anchor_bytes: int = 26
    index_bytes: int = 1 << 21

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.min_bytes <= 10_000:
            raise ValueError("expected 8 <= anchor_bytes <= min_bytes <= 10000")


def remove_repeated_spans(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, `n_bytes`, removed `spans` (start, stop) and `kept` bytes for each row of `docs` (doc_id, text).

    A byte of the UTF-8 text is removed if it lies in a `min_bytes` window that also occurs in the original text of a
    document with a smaller doc_id. Spans are maximal, sorted and zero-based, and may end inside a multi-byte character.
    Null text is treated as empty, and text is never truncated. Rows with the same id are not matched against each
    other, and rows with a null id are excluded from matching. Other columns are ignored. Empty input gives no rows.
    """
    texts = docs.select(
        *aliased_columns(doc_id="bigint(doc_id)", text=f"binary({TEXT_EXPR})")
    )
    texts = with_columns(texts, row="xxhash64(doc_id, text)")
    marks = _marks(
        texts.where(f"doc_id IS NOT NULL AND length(text) >= {config.min_bytes}"),
        config,
    )
    is_candidate = approx_is_in(marks.select("doc_id"), "doc_id")
    candidates = (
        texts.where(is_candidate)
        .join(marks, ["doc_id", "row"], "left")
        .select("doc_id", "text", "marks")
    )
    unchanged = texts.where(~is_candidate).selectExpr(
        "doc_id", "length(text)", f"CAST(array() AS {_SPANS_TYPE})", "text"
    )
    return candidates.mapInArrow(
        _remove_marked_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    ).union(unchanged)


def flag_repeated_windows(
    passages: pa.Array, group_ids: np.ndarray, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Flag each byte position whose `width`-byte window also occurs in a lower-ranked passage of the same group.

    Each group is bisected by rank: the earlier half is indexed, the later half is queried, and the process repeats
    within both halves. Matched windows are dropped from later steps, since their first occurrence remains. Each step
    also skips phrases whose anchor does not occur in the other half.
    """
    (data, offsets), phrases = flatten_bytes(passages), extract_phrases(
        passages, width, max(8, 3 * width // 4)
    )
    phrase_starts = offsets[phrases.row] + phrases.start
    window_counts = phrases.windows.astype(np.int64)

    def build_window_mask(phrase_indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(data), bool)
        mask[
            concat_ranges(phrase_starts[phrase_indices], window_counts[phrase_indices])
        ] = True
        return mask

    window_mask = build_window_mask(np.arange(len(phrase_starts)))
    rank_bits = int(ranks.max(initial=0)).bit_length()
    unmatched = window_mask.copy()
    for bit in reversed(range(rank_bits)):
        subgroup_ids = np.unique(
            (group_ids << rank_bits | ranks) >> bit + 1, return_inverse=True
        )[1]
        halves = ranks >> bit & 1
        active_phrases = np.flatnonzero(
            np.logical_or.reduceat(unmatched, phrase_starts)
        )
        anchor_ids = np.unique(
            phrases.label[active_phrases] + subgroup_ids[phrases.row[active_phrases]],
            return_inverse=True,
        )[1]
        anchor_in_half = np.zeros((2, len(anchor_ids)), bool)
        anchor_in_half[halves[phrases.row[active_phrases]], anchor_ids] = True
        starts, stops = find_true_runs(
            unmatched
            & build_window_mask(active_phrases[anchor_in_half.all(axis=0)[anchor_ids]])
        )
        if len(starts):
            passage_indices = np.searchsorted(offsets, starts, "right") - 1
            lengths = stops - starts + width - 1
            is_later = halves[passage_indices] == 1
            index = RunLengthIndex(
                Strings.cut(
                    data,
                    starts[~is_later],
                    lengths[~is_later],
                    subgroup_ids[passage_indices[~is_later]],
                )
            )
            patterns = Strings.cut(
                data,
                starts[is_later],
                lengths[is_later],
                subgroup_ids[passage_indices[is_later]],
            )
            is_full_match = index.matching_statistics(patterns, width) == width
            unmatched[
                concat_ranges(starts[is_later], lengths[is_later] + 1)[is_full_match]
            ] = False
    return window_mask & ~unmatched


def _marks(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the sorted, possibly overlapping spans to remove for each row that has any."""
    with working_tables(texts.sparkSession) as materializer:
        locations = materializer(
            find_shared_passages(
                texts.select("row", "text"), config.min_bytes, config.anchor_bytes
            )
        )
        candidates = texts.where(approx_is_in(locations.select("row"), "row")).join(
            locations, "row"
        )
        substring_expr = (
            f"substring(text, p.start + 1, p.windows + {config.min_bytes - 1})"
        )
        passages_expr = f"inline(transform(passages, p -> struct(p.start AS start, p.home AS home, {substring_expr} AS text)))"
        levels = _iter_indexable_groups(
            candidates.selectExpr("doc_id", "row", passages_expr), config, materializer
        )
        matched = union_by_name(
            _join_matches_to_occurrences(
                materializer(_find_long_matches(passages, config)), occurrences
            )
            for occurrences, passages in levels
        )
        shifted_spans_expr = "transform(matches, m -> struct(start + m.start AS start, start + m.stop AS stop))"
        agg_columns = aliased_columns(
            marks=f"sort_array(flatten(collect_set({shifted_spans_expr})))"
        )
        return materialize(matched.groupBy("doc_id", "row").agg(*agg_columns))


def _iter_indexable_groups(
    occurrences: DataFrame, config: MatchConfig, materializer: Materializer
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield passage occurrences together with the distinct passages whose group fits in an index.

    Oversized groups are split into phrases with progressively longer anchors and retried. At the final level an anchor
    spans a whole window, so each group has a single distinct passage.
    """
    min_anchor_bytes = config.anchor_bytes
    max_anchor_bytes = config.min_bytes
    for anchor_bytes in (
        *sorted(
            {
                min_anchor_bytes,
                (min_anchor_bytes + max_anchor_bytes) // 2,
                max_anchor_bytes,
            }
        ),
        None,
    ):
        occurrences = materializer(occurrences)
        distinct_passages = materializer(
            occurrences.groupBy("home", "text").agg(
                *aliased_columns(first="min(doc_id)", last="max(doc_id)")
            )
        )
        group_sizes = distinct_passages.groupBy("home").agg(
            *aliased_columns(size="sum(length(text) * IF(first < last, 2, 1))")
        )
        oversized_groups = materializer(
            group_sizes.where(f"size > {config.index_bytes}").select("home")
        )
        if anchor_bytes is None or oversized_groups.isEmpty():
            yield occurrences, distinct_passages
            return
        yield occurrences, salted_join(
            distinct_passages, oversized_groups, "home", "left_anti", crowded="left"
        )
        remaining = salted_join(
            occurrences, oversized_groups, "home", "left_semi", crowded="left"
        )
        occurrences = _split_into_phrases(remaining, config.min_bytes, anchor_bytes)


def _split_into_phrases(
    occurrences: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    def split_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            (data, offsets), phrases = flatten_bytes(batch["text"]), extract_phrases(
                batch["text"], width, anchor_bytes
            )
            lengths = phrases.windows.astype(np.int64) + width - 1
            phrase_data = data[
                concat_ranges(offsets[phrases.row] + phrases.start, lengths)
            ]
            texts = binary_array(phrase_data, np.append(0, np.cumsum(lengths))).cast(
                pa.binary()
            )
            doc_id, row, start = (
                batch[name].to_numpy()[phrases.row]
                for name in ("doc_id", "row", "start")
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "row": row,
                    "start": start + phrases.start,
                    "home": phrases.label,
                    "text": texts,
                }
            )

    return occurrences.mapInArrow(split_passages, _OCCURRENCES_SCHEMA)


def _find_long_matches(distinct_passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each passage's non-empty `matches` for its `first` and last documents; the last represents all others."""

    def match_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(slice_batches(batches), "home", config.index_bytes):
            _, group_starts, group_ids = np.unique(
                batch["home"].to_numpy(), return_index=True, return_inverse=True
            )
            doc_ids, (_, offsets) = batch["doc_id"].to_numpy(), flatten_bytes(
                batch["text"]
            )
            ranks = np.cumsum(np.append(0, doc_ids[1:] != doc_ids[:-1]))
            is_repeated = flag_repeated_windows(
                batch["text"],
                group_ids,
                ranks - ranks[group_starts][group_ids],
                config.min_bytes,
            )
            starts, stops = find_true_runs(is_repeated)
            matches = _build_span_lists(starts, stops + config.min_bytes - 1, offsets)
            yield batch.select(["passage", "first", "doc_id"]).append_column(
                "matches", matches
            )

    passage_docs = with_columns(
        distinct_passages,
        passage=_PASSAGE_KEY,
        doc_id="explode(array_distinct(array(first, last)))",
    ).drop("last")
    num_partitions = int(
        distinct_passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_passages = passage_docs.repartition(
        num_partitions, "home"
    ).sortWithinPartitions("home", "doc_id")
    schema = f"passage struct<home: long, digest: binary>, first long, doc_id long, matches {_SPANS_TYPE}"
    return (
        sorted_passages.mapInArrow(match_passages, schema)
        .where("size(matches) > 0")
        .selectExpr("passage", "first", "doc_id = first AS in_first", "matches")
    )


def _join_matches_to_occurrences(
    matches: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Join each passage occurrence to the matches that apply to it."""
    keyed_occurrences = occurrences.select(
        "doc_id", "row", "start", *aliased_columns(passage=_PASSAGE_KEY)
    )
    return salted_join(
        keyed_occurrences, matches, "passage", "inner", crowded="left"
    ).where("in_first = (doc_id = first)")


def _remove_marked_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        (data, offsets), marks = flatten_bytes(batch["text"]), batch["marks"].flatten()
        # Pad each text by one position so that spans in adjacent texts do not merge.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, stops = (
            marks.field(name).to_numpy().astype(np.int64) for name in ("start", "stop")
        )
        is_removed = np.zeros(padded_offsets[-1], bool)
        is_removed[
            concat_ranges(
                padded_offsets[batch["marks"].value_parent_indices().to_numpy()]
                + starts,
                stops - starts,
            )
        ] = True
        kept_indices = np.flatnonzero(~np.delete(is_removed, padded_offsets[1:] - 1))
        kept_texts = binary_array(
            data[kept_indices], np.searchsorted(kept_indices, offsets)
        ).cast(pa.binary())
        spans = _build_span_lists(*find_true_runs(is_removed), padded_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_texts,
            }
        )


def _build_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert spans over concatenated texts into one list per text, with positions relative to that text's start."""
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    relative_bounds = [
        (positions - text_starts).astype(np.int32) for positions in (starts, stops)
    ]
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "stop"])
    )
