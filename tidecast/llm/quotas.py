"""Compute per-source word quotas for a mix and allocate them across membership patterns.

This module operates only on per-source and per-pattern totals, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of increasing per-word cost tiers in one pass over a pattern's documents.
COST_STEPS = 4


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Split ``total`` by weight, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda name: caps[name] / shares[name]):
        target = min(remaining_words * shares[source] / remaining_weight, caps[source])
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def route_words(
    supply: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[SourcePattern, Source], int]:
    """Compute the maximum flow of words from patterns to source quotas with minimal repetition.

    Each pattern supplies its words ``max_repeats`` times, through ``COST_STEPS`` arcs per pass with
    increasing per-word cost. All other arcs have zero cost. The shortest augmenting path therefore
    always starts with the cheapest arc that can still reach an unfilled quota, so saturating arcs
    in cost order is the successive shortest path algorithm for minimum-cost flow.
    """
    network, active_patterns = _FlowNetwork(quotas), list(supply)
    for step in range(max_repeats * COST_STEPS):
        # The arc capacities in each pass sum to exactly the pattern's word count.
        capacities = {
            pattern: (supply[pattern] + step % COST_STEPS) // COST_STEPS
            for pattern in active_patterns
        }
        active_patterns = [
            pattern
            for pattern, words in capacities.items()
            if network.push(pattern, words)
        ]
    return {
        (pattern, source): words
        for source, inflows in network.received.items()
        for pattern, words in inflows.items()
        if words
    }


class _FlowNetwork:
    """Tracks each source's remaining quota and the words it has received from each pattern."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.open = Counter(quotas)
        self.received: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)

    def push(self, pattern: SourcePattern, words: int) -> bool:
        """Route a pattern's words to unfilled quotas and return whether all of them were routed."""
        while words and (path := self._path(pattern)):
            end_source = path[0][2]
            residuals = [
                self.received[old_source][supplier]
                for supplier, old_source, _ in path[:-1]
            ]
            bottleneck = min(words, self.open[end_source], *residuals)
            for supplier, _, new_source in path:
                self.received[new_source][supplier] += bottleneck
            for supplier, old_source, _ in path[:-1]:
                self.received[old_source][supplier] -= bottleneck
            self.open[end_source] -= bottleneck
            words -= bottleneck
        return not words

    def _path(
        self, pattern: SourcePattern
    ) -> list[tuple[SourcePattern, Source, Source]]:
        """Find an augmenting path by breadth-first search, or return an empty list if none exists.

        Edges are (pattern, old source, new source), from an unfilled quota back to ``pattern``.
        """
        parent_edges = {source: (pattern, source, source) for source in pattern}
        queue = deque(pattern)
        while queue:
            source = queue.popleft()
            if self.open[source] > 0:
                path = [parent_edges[source]]
                while path[-1][1] != path[-1][2]:
                    path.append(parent_edges[path[-1][1]])
                return path
            for supplier in +self.received[source]:
                for neighbor in supplier:
                    if neighbor not in parent_edges:
                        parent_edges[neighbor] = (supplier, source, neighbor)
                        queue.append(neighbor)
        return []
