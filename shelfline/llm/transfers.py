"""Plan a reshard: how many bytes to transfer between shards, and which file blocks to assign to each transfer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfline.llm.flow import FlowNetwork


class Transfer(NamedTuple):
    origin: Hashable
    target: Hashable
    size: int


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    site: Callable[[int], Hashable] = lambda shard: None,
) -> list[Transfer]:
    """Plan transfers from old shards of ``sizes`` to new shards of ``capacities`` using a minimum-cost flow.

    Bytes that keep their shard number cost nothing but are still listed as transfers. Moving a byte costs 1 within
    a ``site``, such as a rack or region, and 2 between sites. Transfers are routed through one hub node per site,
    so the network grows linearly with the number of shards, not quadratically.
    """
    total = sum(sizes)
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into shards that hold {sum(capacities)}"
        )
    source = 0
    sink = 1
    backbone = 2
    old = 3
    new = 3 + len(sizes)
    sites = dict.fromkeys(map(site, range(max(len(sizes), len(capacities)))))
    hubs = {name: new + len(capacities) + i for i, name in enumerate(sites)}
    network = FlowNetwork(new + len(capacities) + len(hubs))
    for hub in hubs.values():
        network.add_arc(hub, backbone, total, cost=1)
        network.add_arc(backbone, hub, total)
    for shard, size in enumerate(sizes):
        network.add_arc(source, old + shard, size)
    for shard, capacity in enumerate(capacities):
        network.add_arc(new + shard, sink, capacity)
    direct_arcs = [
        network.add_arc(old + shard, new + shard, total)
        for shard in range(min(len(sizes), len(capacities)))
    ]
    out_arcs = [
        network.add_arc(old + shard, hubs[site(shard)], total, cost=1)
        for shard in range(len(sizes))
    ]
    in_arcs = [
        network.add_arc(hubs[site(shard)], new + shard, total)
        for shard in range(len(capacities))
    ]
    network.send_cheapest(source, sink)

    site_queues = {name: (deque(), deque()) for name in sites}
    for side, arcs in enumerate((out_arcs, in_arcs)):
        for shard, arc in enumerate(arcs):
            site_queues[site(shard)][side].append((shard, network.flow(arc)))
    in_place = [
        Transfer(shard, shard, network.flow(arc))
        for shard, arc in enumerate(direct_arcs)
        if network.flow(arc)
    ]
    local = [
        transfer
        for senders, receivers in site_queues.values()
        for transfer in match_senders_to_receivers(senders, receivers)
    ]
    remote = match_senders_to_receivers(
        *(
            deque(
                unmatched
                for queues in site_queues.values()
                for unmatched in queues[side]
            )
            for side in (0, 1)
        )
    )
    return [*in_place, *local, *remote]


def match_senders_to_receivers(
    senders: deque[tuple[Hashable, int]], receivers: deque[tuple[Hashable, int]]
) -> Iterator[Transfer]:
    """Greedily match two (name, bytes) queues, consuming them until one is empty. Unmatched bytes stay in the other."""
    while senders and receivers:
        (origin, supply), (target, demand) = senders.popleft(), receivers.popleft()
        if size := min(supply, demand):
            yield Transfer(origin, target, size)
        if supply > size:
            senders.appendleft((origin, supply - size))
        if demand > size:
            receivers.appendleft((target, demand - size))


def assign_blocks(
    sizes: np.ndarray, target_sizes: Sequence[int], heavy: float
) -> np.ndarray:
    """Return a target index for each block, so that the bytes assigned approximate ``target_sizes``.

    Blocks over ``heavy`` bytes go to the target with the most remaining capacity, largest first. The rest are
    assigned in contiguous ranges, which keeps the routing table small.
    """
    remaining = np.array(target_sizes, np.float64)
    assignments = np.zeros(len(sizes), np.int64)
    for block in sorted(np.flatnonzero(sizes > heavy), key=lambda block: -sizes[block]):
        assignments[block] = remaining.argmax()
        remaining[assignments[block]] -= sizes[block]
    if len(small := sizes[sizes <= heavy]):
        bounds = np.cumsum(np.maximum(remaining, 0))
        assignments[sizes <= heavy] = np.searchsorted(
            bounds / bounds[-1], (np.cumsum(small) - small / 2) / small.sum()
        )
    return assignments
