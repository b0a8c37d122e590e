"""Pure-Python reference implementations for computing expected results on small inputs."""

import hashlib
import re
from itertools import groupby, pairwise, product

WHITESPACE = r"\x20\x09-\x0D"
ROLES = ("user", "assistant")


def sha256(text: str | bytes) -> str:
    """Return the SHA-256 hex digest of a string or bytes."""
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def without_repeats(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    """Remove byte windows that also occur in a document with a lower ID.

    Return (doc_id, original byte count, removed spans, remaining bytes) for each (doc_id, text) row.
    """
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    results = []
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[offset : offset + window_size], doc_id)
    for doc_id, data in encoded_rows:
        drop_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + window_size]] < doc_id
            ):
                drop_mask[offset : offset + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", drop_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, drop in zip(data, drop_mask) if not drop),
            )
        )
    return results


def apply_infilling(doc_id: int | None, text: str | None) -> tuple:
    """Compute the expected fill-in-the-middle result for one document.

    Return (doc_id, unit count, form, prefix length, middle length, output, output digest, input digest).
    """
    text = text or ""
    seed_hash = sha256(f"42:{'' if doc_id is None else doc_id}")
    units = re.findall(f"[{WHITESPACE}]*[^{WHITESPACE}]+|[{WHITESPACE}]+", text)
    h1, h2, h3, h4 = (
        int(seed_hash[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, sha256(text), sha256(text)
    start, end = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    form = "spm" if h4 % 100 < 80 else "psm"
    output = {
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
    }[form]
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output,
        sha256(output),
        sha256(text),
    )


def compute_repair_summaries(rows: list[tuple]) -> list[tuple]:
    """Return one repair summary per conversation from (conv_id, turn, role, text) rows."""
    filled = [
        (conv_id, turn, *(" " if value is None else value for value in rest))
        for conv_id, turn, *rest in rows
    ]
    filled.sort(
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0, *row[2:])
    )
    conversations = groupby(filled, lambda row: row[0])
    return [
        (conv_id, *compute_repair_summary([row[1:] for row in group]))
        for conv_id, group in conversations
    ]


def compute_repair_summary(turns: list[tuple]) -> tuple:
    """Summarize the minimum-cost repair of one conversation using dynamic programming.

    Extend the edit scripts one turn at a time, keeping only the best script ending in each role.
    """
    defects, best_scripts = [], [(0, "", ())]

    def role_initials(script: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in script[2])

    def prune(scripts: list[tuple]) -> list[tuple]:
        valid_scripts = sorted(
            (s for s in scripts if re.fullmatch("s?(ua)*u?", role_initials(s))),
            reverse=True,
        )
        return list(
            {role_initials(script)[-1:]: script for script in valid_scripts}.values()
        )

    def add_insertions(scripts: list[tuple]) -> list[tuple]:
        insertions = [
            tuple((role, "") for role in roles)
            for n in range(4)
            for roles in product(ROLES, repeat=n)
        ]
        return prune(
            [
                (c + 3 * len(new), ops + "I" * len(new), output + new)
                for c, ops, output in scripts
                for new in insertions
            ]
        )

    for index, (_, role, text) in enumerate(turns):
        stripped = re.sub(f"[{WHITESPACE}]", "", text)
        is_duplicate = (role, text) in [turn[1:] for turn in turns[:index]]
        defects.append(
            "b"
            if not stripped
            else "d" if is_duplicate else "t" if stripped[-1] not in ".!?" else ""
        )
        edits, penalty = [(4, "D", ())], 3 * (defects[-1] == "t")
        if defects[-1] not in ("b", "d"):
            edits += [
                (penalty, "K", ((role, text),)),
                *((3 + penalty, "R", ((new_role, text),)) for new_role in ROLES),
            ]
        best_scripts = prune(
            [
                tuple(a + b for a, b in zip(script, edit))
                for script in add_insertions(best_scripts)
                for edit in edits
            ]
        )
    cost, audit, repaired = min(
        s
        for s in add_insertions(best_scripts)
        if re.fullmatch("(s?(ua)+)?", role_initials(s))
    )
    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        gaps,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(f"{r}:{t}" for r, t in repaired)),
    )
