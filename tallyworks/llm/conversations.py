"""Minimum-cost conversation repair, so that user and assistant turns alternate after an optional system turn.

An edit sequence is a path through a lattice with one layer per turn and one node per dialogue state; `auction` finds
the minimum-cost path. Long conversations are split into segments that are solved in separate tasks.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns, summarize
from tallyworks.llm.auction import (
    AuctionSolver,
    Layer,
    collapse_layers,
    best_path_states,
)
from tallyworks.llm.workers import map_rows
from tallyworks.operators.joins import salted_join, lookup_join
from tallyworks.operators.running import (
    group_sum,
    sum_preceding,
    with_window_aggregates,
)
from tallyworks.sources.folders import (
    Materializer,
    materialize,
    estimate_task_count,
    working_tables,
)

KEEP, REROLE, DELETE, INSERT = "KRDI"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Allowed pairs of consecutive roles, encoded by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SPACE, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)

_EDITS_SCHEMA = (
    "conv_id long, place long, edit string, cost long, fault string, turn long, old_role string, role string, "
    "text string"
)
_SUMMARY_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
_LAYERS_SCHEMA = "conv_id long, segment long, layer string"


@dataclass(frozen=True)
class RepairRules:
    """Edit costs and the penalty for retaining a truncated turn. Keeping a turn is otherwise free.

    The last two settings affect execution only, never the result: conversations longer than `whole_turns` are split
    into segments of `segment_turns` turns.
    """

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3
    whole_turns: int = 512
    segment_turns: int = 16

    def __post_init__(self) -> None:
        if (
            min(
                self.rerole,
                self.delete,
                self.truncated,
                self.insert - 1,
                self.segment_turns - 2,
            )
            < 0
        ):
            raise ValueError(
                "costs cannot be negative, inserting cannot be free, and a segment has two turns or more"
            )


class _Turn(NamedTuple):
    """A turn with its conversation context, including the required start and end states of its segment."""

    conv_id: int | None
    segment: int
    turn: int | None
    role: str
    text: str
    said_before: bool
    is_last: bool
    start_state: int
    end_state: int


# The only turn properties the lattice depends on: (role initial, fault). None marks the end of the conversation.
type _Kind = tuple[str, str | None] | None


def repair_conversations(
    turns: DataFrame, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Return the minimum-cost edits for `turns` (conv_id, turn, role, text), one row per input or inserted turn.

    Each row has a one-letter `edit` code, its `cost`, the turn's first `fault`, its `old_role`, and the role and text
    after the edit; `place` is the sort key within a conversation. A turn is blank if it has no words, a duplicate if
    an earlier turn has the same role and text, and truncated if it lacks sentence-ending punctuation. Blank and
    duplicate turns are always deleted. Cost ties are broken by the lexicographic order of the edit codes.

    Turns are sorted by turn number (nulls first), role and text. A null role or text becomes a single space, and rows
    with a null conv_id form one conversation. There is no length limit on texts or conversations. Extra columns are
    ignored, and empty input produces empty output.
    """
    coalesce_exprs = {name: f"coalesce({name}, ' ')" for name in ("role", "text")}
    turns = _with_null_safe_key(
        turns.select(
            *aliased_columns(
                conv_id="bigint(conv_id)", turn="bigint(turn)", **coalesce_exprs
            )
        )
    )
    long_conv_keys = materialize(
        summarize(turns, ["key"], turns="count(*)")
        .where(f"turns > {rules.whole_turns}")
        .select("key")
    )
    segment_defaults = {
        "segment": "0L",
        "said_before": "false",
        "is_last": "true",
        "start_state": "0",
        "end_state": "0",
    }
    segments = with_columns(turns, **segment_defaults)
    if not long_conv_keys.isEmpty():
        long_conv_segments = _segment_conversations(
            lookup_join(turns, long_conv_keys, "key", "left_semi"), rules
        )
        segments = (
            lookup_join(segments, long_conv_keys, "key", "left_anti")
            .select(*_Turn._fields)
            .union(long_conv_segments.select(*_Turn._fields))
        )

    def repair_segment(segment: list[_Turn]) -> Iterator[tuple]:
        first, kinds = segment[0], _kinds(segment)
        for step, (turn_idx, edit, cost, role) in enumerate(
            _find_min_cost_edits(kinds, first.start_state, first.end_state, rules)
        ):
            row_prefix = first.conv_id, (first.segment << 16) + step, edit, cost
            if edit == INSERT:
                yield *row_prefix, None, None, None, role, ""
            else:
                original = segment[turn_idx]
                yield *row_prefix, kinds[turn_idx][
                    1
                ], original.turn, original.role, role or original.role, original.text

    return _map_segments(segments, repair_segment, _EDITS_SCHEMA)


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as (conv_id, place, role, text)."""
    return edits.where(f"edit <> '{DELETE}'").select("conv_id", "place", "role", "text")


def summarize_repairs(edits: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize `edits` per conversation: fault counts, total cost, the edit codes as `audit`, and a digest.

    `gaps` counts missing turn numbers between the lowest and highest, and `illegal` counts adjacent input role pairs
    not in `VALID_ROLE_TRANSITIONS`. `repaired_sha256` hashes the `role:text` lines. A conv_id in `expected` with no
    edits gets zeros and the empty-string digest. Hashing is sequential, so each conversation streams through one task.
    """

    def summarize_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            digest, audit, counts, separator, prev_turn, prev_role = (
                hashlib.sha256(),
                [],
                Counter(),
                "",
                None,
                None,
            )
            for _, _, edit, cost, fault, turn, old_role, role, text in filter(
                itemgetter(2), group
            ):
                audit.append(edit)
                counts["cost"] += cost
                counts[fault] += 1
                if turn is not None:
                    counts["gaps"] += (
                        0 if prev_turn is None else max(turn - prev_turn - 1, 0)
                    )
                    prev_turn = turn
                if edit != INSERT:
                    counts["illegal"] += (
                        prev_role is not None
                        and prev_role[:1] + old_role[:1] not in VALID_ROLE_TRANSITIONS
                    )
                    prev_role = old_role
                if edit != DELETE:
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            metrics = (counts[name] for name in ("gaps", *FAULTS, "illegal", "cost"))
            yield conv_id, *metrics, "".join(audit), digest.hexdigest()

    df = edits.select(
        "conv_id", "place", "edit", "cost", "fault", "turn", "old_role", "role", "text"
    )
    if expected is not None:
        df = df.unionByName(
            expected.selectExpr("bigint(conv_id) AS conv_id"), allowMissingColumns=True
        )
    return map_rows(
        df.repartition("conv_id").sortWithinPartitions("conv_id", "place"),
        summarize_partition,
        _SUMMARY_SCHEMA,
    )


def _kinds(segment: list[_Turn]) -> tuple[_Kind, ...]:
    kinds, seen = [], set()
    for turn in segment:
        last_character = turn.text.rstrip(_SPACE)[-1:]
        if not last_character:
            fault = BLANK
        elif turn.said_before or (turn.role, turn.text) in seen:
            fault = DUPLICATE
        else:
            fault = None if last_character in _SENTENCE_ENDS else TRUNCATED
        seen.add((turn.role, turn.text))
        kinds.append((turn.role[:1], fault))
    return (*kinds, None) if any(turn.is_last for turn in segment) else tuple(kinds)


@cache
def _options(
    kind: _Kind, state: int, rules: RepairRules
) -> list[tuple[str, int, str | None, int]]:
    """Return (edit, cost, new role, head node) for each arc leaving `state` in a turn's layer, sorted by edit code."""
    role, next_state = (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )
    insert_arc = (INSERT, rules.insert, role, next_state)
    layer_offset = len(_STATES)
    if kind is None:
        return [
            (
                ("", 0, None, layer_offset + _START)
                if state in (_START, _AFTER_ASSISTANT)
                else insert_arc
            )
        ]
    (role_initial, fault), arcs = kind, [
        (DELETE, rules.delete, None, layer_offset + state),
        insert_arc,
    ]
    if fault not in (BLANK, DUPLICATE):
        penalty = rules.truncated if fault else 0
        if role_initial == role[0] or (role_initial, state) == ("s", _START):
            arcs.append(
                (
                    KEEP,
                    penalty,
                    None,
                    layer_offset
                    + (_AFTER_SYSTEM if role_initial == "s" else next_state),
                )
            )
        arcs.append((REROLE, rules.rerole + penalty, role, layer_offset + next_state))
    return arcs


def _build_layers(kinds: Iterable[_Kind], rules: RepairRules) -> list[Layer]:
    return [
        [
            [(cost, head) for _, cost, _, head in _options(kind, s, rules)]
            for s in _STATES
        ]
        for kind in kinds
    ]


@lru_cache(maxsize=4096)
def _find_min_cost_edits(
    kinds: tuple[_Kind, ...], start: int, end: int, rules: RepairRules
) -> list[tuple]:
    """Return (turn index, edit, cost, new role) for each edit. Cached because many conversations share a pattern."""
    _, moves = AuctionSolver(_build_layers(kinds, rules), end).cheapest_path(start)
    steps = (
        (move.layer, *_options(kinds[move.layer], move.state, rules)[move.arc][:3])
        for move in moves
    )
    return [step for step in steps if step[1]]


def _segment_conversations(turns: DataFrame, rules: RepairRules) -> DataFrame:
    """Split long conversations into segments and add the context needed to repair each segment independently."""
    with working_tables(turns.sparkSession, estimate_task_count(turns)) as materializer:
        aggregates = {"number": sum_preceding("1"), "turns": group_sum("1")}
        numbered = with_window_aggregates(
            turns, ["key"], ["turn", "role", "text"], materializer.tasks, **aggregates
        )
        numbered = materializer(
            with_columns(
                numbered,
                saying="struct(conv_id, role, unhex(sha2(text, 256)) AS digest)",
            )
        )
        first_occurrences = summarize(numbered, ["saying"], first="min(number)")
        segmented = with_columns(
            salted_join(
                numbered, first_occurrences, "saying", "inner", "left", left_id="number"
            ),
            segment=f"number div {rules.segment_turns}",
            said_before="number > first",
            is_last="number = turns - 1",
        )
        segmented = materializer(segmented.select(*_Turn._fields[:-2]))

        def collapse_segment(segment: list[_Turn]) -> list[tuple]:
            return [
                (
                    *segment[0][:2],
                    json.dumps(collapse_layers(_build_layers(_kinds(segment), rules))),
                )
            ]

        layers = _map_segments(
            with_columns(segmented, start_state="0", end_state="0"),
            collapse_segment,
            _LAYERS_SCHEMA,
        )
        return materialize(
            _join_boundary_states(
                segmented,
                _solve_boundary_states(layers, rules.segment_turns, materializer),
            ),
            materializer.tasks,
        )


def _solve_boundary_states(
    layers: DataFrame, fan_in: int, materializer: Materializer
) -> DataFrame:
    """Return each segment's start and end states on its conversation's optimal path, given one layer per segment.

    This is the same problem on a lattice `fan_in` times shorter, so it is solved recursively until one segment remains.
    """
    sorted_layers_expr = "sort_array(collect_list(struct(part, layer))).layer"
    block_layers = layers.selectExpr(
        "conv_id", f"segment div {fan_in} AS segment", "segment AS part", "layer"
    )
    blocks = materializer(
        summarize(
            block_layers,
            ["conv_id", "segment"],
            layers=f"'[' || array_join({sorted_layers_expr}, ',') || ']'",
        )
    )

    def collapse_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, block, json.dumps(collapse_layers(json.loads(layers_json))))
            for conv_id, block, layers_json in rows
        )

    def solve_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, block, layers_json, start, end in rows:
            for segment, states in enumerate(
                pairwise(best_path_states(json.loads(layers_json), start, end)),
                block * fan_in,
            ):
                yield conv_id, segment, *states

    if blocks.where("segment > 0").isEmpty():
        blocks_with_states = with_columns(blocks, start_state="0", end_state="0")
    else:
        blocks_with_states = _join_boundary_states(
            blocks,
            _solve_boundary_states(
                map_rows(blocks, collapse_blocks, _LAYERS_SCHEMA), fan_in, materializer
            ),
        )
    return map_rows(
        blocks_with_states,
        solve_blocks,
        "conv_id long, segment long, start_state int, end_state int",
    )


def _join_boundary_states(df: DataFrame, boundary_states: DataFrame) -> DataFrame:
    joined = _with_null_safe_key(df).join(
        _with_null_safe_key(boundary_states).drop("conv_id"), ["key", "segment"]
    )
    return joined.select(*df.columns, "start_state", "end_state")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a join key that wraps conv_id in a struct so that null IDs match each other."""
    return with_columns(df, key="struct(conv_id)")


def _map_segments(
    turns: DataFrame, func: Callable[[list[_Turn]], Iterable[tuple]], schema: str
) -> DataFrame:
    def process_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, segment in groupby(rows, itemgetter(0, 1)):
            yield from func(list(map(_Turn._make, segment)))

    partitioned = turns.select(*_Turn._fields).repartition("conv_id", "segment")
    return map_rows(
        partitioned.sortWithinPartitions(*_Turn._fields), process_partition, schema
    )
