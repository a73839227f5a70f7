"""Pure Python reference implementations of what the jobs compute with Spark."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def connected_component_labels(edges: Iterable[tuple]) -> dict:
    """Map each node of an undirected graph to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def parse_number(text: str) -> Decimal | None:
    try:
        # Decimal cannot represent extreme exponents, even when the value is zero.
        exact = Decimal(text) if float(text) else Decimal(0)
        number = exact.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return number if abs(number) < 10**12 else None


def parse_timestamp(text: str) -> datetime | None:
    pattern = re.sub("[0-9]", "9", text.strip()).replace("T", " ")
    full_pattern = "9999-99-99 99:99:99.999999"
    if pattern not in [
        full_pattern[:length] for length in (10, 16, 19, *range(21, 27))
    ]:
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 else None
