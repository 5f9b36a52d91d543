"""Binary labelling by minimum cut (Greig, Porteous and Seheult, 1989), using Dinic's algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Adjacency list holding the residual capacity from each node to each of its neighbours.
_ResidualGraph = list[dict[int, int]]


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total gain minus the cost of the cut edges.

    Each edge is (node, node, cost). Positive gains become capacities from the source, and negative
    gains become capacities to the sink. Ties are broken in favour of the smallest selection.
    """
    source, sink = len(gains), len(gains) + 1
    residual: _ResidualGraph = [{} for _ in range(len(gains) + 2)]
    terminal_edges = (
        (node, source if gain > 0 else sink, abs(gain))
        for node, gain in enumerate(gains)
    )
    for a, b, capacity in (*terminal_edges, *edges):
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(len(gains))]


def _bfs_levels(residual: _ResidualGraph, source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: _ResidualGraph, levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
        if level < levels[sink]
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[a][b] for a, b in path_edges)
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            path = [source]
        elif not level_graph.get(node):
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
