"""Minimum-cost binary labelling of graph nodes via maximum flow (Greig, Porteous and Seheult 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge to the sink.
    An edge ``(u, v, capacity)`` gives the cost of separating two nodes.

    Flow is pushed from each node along shortest augmenting paths to the nearest node with remaining sink capacity.
    Nodes visited by a failed search can never reach the sink, so they join the source side and are not searched again.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, target = _find_augmenting_path(
                start, residual, excess, source_side
            )
            if target is None:
                for node in parents:
                    source_side[node] = True
            else:
                _push_flow(parents, start, target, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int, residual: list[dict], excess: list[int], source_side: list[bool]
) -> tuple[dict, int | None]:
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _push_flow(
    parents: dict, start: int, target: int, residual: list[dict], excess: list[int]
) -> None:
    path, node = [], target
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[target], *(residual[tail][head] for tail, head in path)
    )
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
    excess[start] -= flow
    excess[target] += flow
