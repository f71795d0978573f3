"""Plan shard rebalancing as a minimum-cost flow problem, using only the shard sizes."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from lintel.errors import ParameterError

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``origin`` to shard ``target``."""

    origin: int
    target: int
    size: int


@dataclass(eq=False)
class _ResidualEdge:
    head: Hashable
    room: int
    cost: int
    back: _ResidualEdge | None = None


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit the shard ``sizes`` into ``capacities``, moving the fewest bytes.

    Shards with no entry in ``capacities`` are drained. Ties are broken by minimizing traffic
    between ``zones``, such as racks. Transfers are routed through one hub node per zone, so the
    network size is linear rather than quadratic in the number of shards.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if min(capacities, default=-1) < 0 or sum(capacities) < total_bytes:
        raise ParameterError(f"the capacities cannot hold {total_bytes} bytes")

    network = _MinCostFlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add(_SOURCE, ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), ("zone", zones.get(shard)), size, cost=2)
    for shard, capacity in enumerate(capacities):
        network.add(("zone", zones.get(shard)), ("new", shard), capacity)
        network.add(("new", shard), _SINK, capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("zone", zone), _BACKBONE, total_bytes, cost=1)
        network.add(_BACKBONE, ("zone", zone), total_bytes)

    bytes_moved: dict[tuple[int, int], int] = defaultdict(int)
    for path, size in network.cheapest_flow():
        (_, origin), (_, target) = path[0].head, path[-2].head
        if origin != target:
            bytes_moved[origin, target] += size
    return [
        Transfer(*shard_pair, size) for shard_pair, size in sorted(bytes_moved.items())
    ]


class _MinCostFlowNetwork:
    """Primal-dual solver that saturates the shortest augmenting paths until none remain."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[_ResidualEdge]] = defaultdict(list)
        self._given: list[tuple[Hashable, _ResidualEdge]] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        edge = _ResidualEdge(head, capacity, cost)
        edge.back = _ResidualEdge(tail, 0, -cost, edge)
        self._leaving[tail].append(edge)
        self._leaving[head].append(edge.back)
        self._given.append((tail, edge))

    def cheapest_flow(self) -> Iterator[tuple[list[_ResidualEdge], int]]:
        """Return the minimum-cost maximum flow as source-to-sink paths with their flow amounts."""
        while _SINK in (distance := self._distances()):
            admissible_edges = {
                node: deque(
                    edge
                    for edge in self._leaving[node]
                    if distance.get(edge.head) == (cost + edge.cost, hops + 1)
                )
                for node, (cost, hops) in distance.items()
            }
            for path, amount in _decompose_flow(admissible_edges):
                for edge in path:
                    edge.back.room += amount
        flow_edges: dict[Hashable, deque[_ResidualEdge]] = defaultdict(deque)
        for tail, edge in self._given:
            flow_edges[tail].append(_ResidualEdge(edge.head, edge.back.room, edge.cost))
        return _decompose_flow(flow_edges)

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` from the source over edges with residual capacity."""
        distance = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        queued = {_SOURCE}
        while queue:
            queued.remove(node := queue.popleft())
            for edge in self._leaving[node]:
                new_distance = (distance[node][0] + edge.cost, distance[node][1] + 1)
                if edge.room and (
                    edge.head not in distance or new_distance < distance[edge.head]
                ):
                    distance[edge.head] = new_distance
                    if edge.head not in queued:
                        queued.add(edge.head)
                        queue.append(edge.head)
        return distance


def _decompose_flow(
    out_edges: dict[Hashable, deque[_ResidualEdge]],
) -> Iterator[tuple[list[_ResidualEdge], int]]:
    """Saturate the source-to-sink paths of a DAG in place, yielding each path and its flow."""
    path: list[_ResidualEdge] = []
    while path or out_edges[_SOURCE]:
        node = path[-1].head if path else _SOURCE
        if node == _SINK:
            bottleneck = min(edge.room for edge in path)
            for edge in path:
                edge.room -= bottleneck
            yield path, bottleneck
            path = []
        elif not out_edges[node]:
            path.pop()
            out_edges[path[-1].head if path else _SOURCE].popleft()
        elif out_edges[node][0].room:
            path.append(out_edges[node][0])
        else:
            out_edges[node].popleft()
