"""Binary labelling of graph nodes using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximizes total ``gains`` minus the weight of cut edges.

    Edges are ``(a, b, weight)`` tuples. A positive gain is a node's capacity from the source, and a negative
    gain is its capacity to the sink. Flow is pushed along shortest augmenting paths until none remain; the
    result is the set of nodes still reachable from the source.
    """
    excess = list(gains)
    residual = [Counter() for _ in excess]
    for a, b, weight in edges:
        residual[a][b] += weight
        residual[b][a] += weight

    # A node that cannot reach the sink is never on a later augmenting path, so later searches skip it.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
            else:
                _push_flow(start, end, predecessors, excess, residual)
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], source_side: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _push_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[Counter],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
