"""Maximum flow and minimum-cost flow for small graphs, such as the blocks of a page or the shards of a table."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable


class FlowNetwork:
    """A flow network with 0-indexed nodes and integer capacities and costs. The reverse of arc ``i`` is ``i ^ 1``."""

    def __init__(self, num_nodes: int):
        self._arcs_from: list[list[int]] = [[] for _ in range(num_nodes)]
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(
        self,
        tail: int,
        head: int,
        capacity: int,
        cost: int = 0,
        reverse_capacity: int = 0,
    ) -> int:
        """Add an arc and its reverse, and return the index of the forward arc."""
        arc = len(self._head)
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc + 1)
        self._head += head, tail
        self._room += capacity, reverse_capacity
        self._cost += cost, -cost
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc that was added without reverse capacity."""
        return self._room[arc ^ 1]

    def minimum_cut(self, source: int, sink: int) -> set[int]:
        """Compute a maximum flow and return the smallest source-side node set of a minimum cut."""
        return set(self._saturate(source, sink, lambda arc: True))

    def send_cheapest(self, source: int, sink: int) -> None:
        """Compute a minimum-cost maximum flow by saturating successive shortest paths."""
        distance: dict[int, int] = {}

        def is_on_shortest_path(arc: int) -> bool:
            return (
                distance[self._head[arc ^ 1]] + self._cost[arc]
                == distance[self._head[arc]]
            )

        while sink in (distance := self._distances(source)):
            self._saturate(source, sink, is_on_shortest_path)

    def _distances(self, source: int) -> dict[int, int]:
        """Compute shortest distances from ``source`` with Bellman-Ford, since residual arcs can have negative costs."""
        distance = {source: 0}
        queue = deque([(source, 0)])
        while queue:
            node, node_distance = queue.popleft()
            for arc in self._arcs_from[node] if node_distance == distance[node] else ():
                head = self._head[arc]
                new_distance = node_distance + self._cost[arc]
                if self._room[arc] and new_distance < distance.get(head, math.inf):
                    distance[head] = new_distance
                    queue.append((head, new_distance))
        return distance

    def _saturate(
        self, source: int, sink: int, is_admissible: Callable[[int], bool]
    ) -> list[int]:
        """Run Dinic's algorithm on the admissible arcs and return the nodes still reachable from ``source``."""
        while True:
            level = {source: 0}
            reachable = [source]
            level_graph = {}
            for node in reachable:
                level_graph[node] = []
                for arc in self._arcs_from[node]:
                    if self._room[arc] and is_admissible(arc):
                        if (head := self._head[arc]) not in level:
                            level[head] = level[node] + 1
                            reachable.append(head)
                        if level[head] > level[node]:
                            level_graph[node].append(arc)
            if sink not in level:
                return reachable
            self._fill_paths(source, sink, level_graph)

    def _fill_paths(
        self, source: int, sink: int, level_graph: dict[int, list[int]]
    ) -> None:
        path: list[int] = []
        while level_graph[source]:
            node = self._head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path = []
            elif not level_graph[node]:
                level_graph[self._head[path.pop() ^ 1]].pop()
            elif self._room[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
