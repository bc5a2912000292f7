"""Character spans found in texts, shared by the secret and personal-data scans."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

Span = tuple[str, int, int]     # kind, start, end (exclusive), in code points


def furthest_end(spans: Iterable[tuple[int, int]]) -> Callable[[int], int]:
    """A function of a place: the furthest end of all (start, end) that start there or before.

    Places must be asked in ascending order, so that all answers together take one pass.
    """
    ordered, at, reach = sorted(spans), 0, -1

    def ask(place: int) -> int:
        nonlocal at, reach
        while at < len(ordered) and ordered[at][0] <= place:
            reach = max(reach, ordered[at][1])
            at += 1
        return reach
    return ask


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    """Lower-case hex SHA-256 of the joined spans."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()
