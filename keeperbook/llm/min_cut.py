"""Binary labelling with pairwise smoothness, solved exactly as a minimum cut.

The reduction is from Greig, Porteous and Seheult (1989). Maximum flow uses Dinic's algorithm.
"""

from collections.abc import Sequence


def _compute_bfs_levels(
    residual: list[dict[int, int]], excess: list[int]
) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], excess: list[int], levels: dict[int, int]
) -> None:
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == depth + 1
        ]
        for node, depth in levels.items()
    }
    for start in [node for node, depth in levels.items() if depth == 0]:
        path = [start]
        while path and excess[start] > 0:
            node = path[-1]
            if excess[node] < 0:
                edges = list(zip(path, path[1:]))
                flow = min(
                    excess[start], -excess[node], *(residual[u][v] for u, v in edges)
                )
                excess[start] -= flow
                excess[node] += flow
                for u, v in edges:
                    residual[u][v] -= flow
                    residual[v][u] += flow
                saturated = (i for i, (u, v) in enumerate(edges) if not residual[u][v])
                del path[next(saturated, len(edges)) + 1 :]
            elif not level_graph[node]:
                path.pop()
                if path:
                    level_graph[path[-1]].pop()
            elif residual[node][level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()


def find_optimal_labels(
    gains: Sequence[int], edges: Sequence[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total gain of True nodes minus the weight of cut edges.

    A positive gain is the capacity of an edge from the source, and a negative gain that of an edge
    to the sink. An edge (u, v, weight) costs its weight if u and v have different labels. Ties are
    broken in favour of the labelling with the fewest True nodes.
    """
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    excess = list(gains)
    while True:
        levels = _compute_bfs_levels(residual, excess)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        _push_blocking_flow(residual, excess, levels)
