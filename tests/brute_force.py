"""Brute-force reference implementations for verifying the library's results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

import numpy as np


def components_of(groups: Iterable[Iterable]) -> dict:
    """Merge overlapping groups into connected components and map each node to its component's smallest node."""
    components = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def solve_page_rank(
    nodes: Sequence, weights: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Solve the PageRank equations directly."""
    index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    transitions = np.zeros((size, size))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores, strict=True))


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the probability that a positive scores above a negative, counting ties as 0.5."""
    labels = np.array(labels)
    scores = np.array(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def build_scd2_history(changes: Iterable[tuple[str, int, bool, int]]) -> list[tuple]:
    """Build SCD type 2 rows ``(key, value, start, end)`` from changes ``(key, sequence, is_delete, value)``."""
    deduped = {}
    for key, sequence, is_delete, value in sorted(changes):
        deduped[key, sequence] = (is_delete, value)
    return [
        (
            key,
            value,
            start,
            min(
                (end for other_key, end in deduped if other_key == key and end > start),
                default=None,
            ),
        )
        for (key, start), (is_delete, value) in deduped.items()
        if not is_delete
    ]


def parse_iso_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 date and time, assuming UTC if it has no offset. Return None for any other input."""
    try:
        timestamp = (
            datetime.fromisoformat(text) if text and text[10:11] in ("T", " ") else None
        )
    except ValueError:
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def decode_avro_strings(payload: bytes | None, num_fields: int) -> tuple:
    """Decode an Avro record of ``num_fields`` strings. Return None for every field if decoding fails."""
    byte_iter, fields = iter(payload or b""), []
    try:
        for _ in range(num_fields):
            varint_bytes = [next(byte_iter)]
            while varint_bytes[-1] >= 128:
                varint_bytes.append(next(byte_iter))
            length, is_negative = divmod(
                sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
            )
            if is_negative:
                raise ValueError
            fields.append(bytes([next(byte_iter) for _ in range(length)]).decode())
    except (StopIteration, ValueError):
        return (None,) * num_fields
    return tuple(fields)


def compute_view_metrics(
    before: list[dict], after: list[dict], keys, control_column: str
) -> tuple:
    """Diff two view snapshots and return ``(inserted, updated, deleted, row count, control total)``."""
    old, new = (
        {tuple(row[key] for key in keys): row for row in rows}
        for rows in (before, after)
    )

    def is_close(left, right):
        are_floats = isinstance(left, float) and isinstance(right, float)
        return (
            abs(left - right) <= 1e-9 * max(abs(left), abs(right), 1)
            if are_floats
            else left == right
        )

    updated = sum(
        not all(map(is_close, old[key].values(), new[key].values()))
        for key in old.keys() & new.keys()
    )
    return (
        len(new.keys() - old.keys()),
        updated,
        len(old.keys() - new.keys()),
        len(new),
        sum(row[control_column] or 0 for row in after),
    )
