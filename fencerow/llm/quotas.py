"""Split a budget into per-source quotas, and allocate words from overlapping sources to them."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Each pass over a pattern's documents is split into this many steps of increasing cost.
STEPS_PER_PASS = 8


def allocate_quotas(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, redistributing any excess over ``max_repeats`` * source size."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    # Sources reach their caps in ascending order of size-to-weight ratio.
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        cap = Fraction(max_repeats * sizes[source])
        targets[source] = min(cap, remaining_budget * shares[source] / remaining_weight)
        remaining_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def allocate_words(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each membership pattern contributes to each of its sources.

    This is a min-cost max-flow problem. Each pattern is supplied through parallel arcs of
    increasing cost, with a total capacity of ``max_repeats`` times its size, and connects to its
    sources at zero cost. The shortest augmenting path therefore always starts with the cheapest
    supply arc that can still reach an unfilled quota, so arcs are saturated in cost order.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    source_patterns = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            source_patterns[source].append(pattern)
    demand = {source: quotas.get(source, 0) for source in source_patterns}
    pruned: set[Source] = set()
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supply = size * step // STEPS_PER_PASS - sum(flow[pattern].values())
            while supply and (
                path := _augmenting_path(pattern, flow, source_patterns, demand, pruned)
            ):
                start, edges, end = path
                amount = min(
                    supply, demand[end], *(flow[via][src] for via, src, _ in edges)
                )
                flow[pattern][start] += amount
                for via, src, dst in edges:
                    flow[via][src] -= amount
                    flow[via][dst] += amount
                demand[end] -= amount
                supply -= amount
    return flow


def _augmenting_path(
    pattern: Pattern,
    flow: Mapping[Pattern, Mapping[Source, int]],
    source_patterns: Mapping[Source, list[Pattern]],
    demand: Mapping[Source, int],
    pruned: set[Source],
) -> tuple[Source, list[tuple[Pattern, Source, Source]], Source] | None:
    """Find a path to an unfilled quota by BFS; each edge reroutes a pattern's flow between sources.

    If no path exists, the visited sources can never gain one, so they are added to ``pruned``.
    """
    parent_edges = {source: None for source in pattern if source not in pruned}
    queue = deque(parent_edges)
    while queue:
        source = end = queue.popleft()
        if demand[source]:
            edges = []
            while edge := parent_edges[source]:
                edges.append(edge)
                source = edge[1]
            return source, edges, end
        for via in source_patterns[source]:
            for neighbor in via if flow[via][source] else ():
                if neighbor not in parent_edges and neighbor not in pruned:
                    parent_edges[neighbor] = (via, source, neighbor)
                    queue.append(neighbor)
    pruned.update(parent_edges)
    return None
