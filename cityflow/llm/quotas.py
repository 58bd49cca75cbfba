"""Compute per-source word quotas and fill them from overlapping sources with a min-cost flow."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

COST_STEPS_PER_EPOCH = 16


def allocate_capped_shares(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's cap to the others."""
    shares = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]),
            remaining_budget * positive_weights[source] / remaining_weight,
        )
        remaining_budget -= shares[source]
        remaining_weight -= positive_weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Counter[tuple[Pattern, Source]]:
    """Return how many words each pattern supplies to each source in a min-cost maximum flow.

    A pattern supplies its size up to ``max_epochs`` times, at a cost per word that rises with
    each step of an epoch. All other arcs have zero cost, so successive shortest paths can be found
    by raising the patterns' capacities one step at a time, cheapest first.
    """
    network = _FlowNetwork(sizes)
    deficits = {source: quota for source, quota in quotas.items() if quota > 0}
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        network.open(
            {
                pattern: size * step // COST_STEPS_PER_EPOCH
                for pattern, size in sizes.items()
            }
        )
        # Order doesn't affect cost. Largest relative deficit first spreads out any shortfall.
        for source in sorted(
            deficits, key=lambda source: -deficits[source] / quotas[source]
        ):
            while deficits[source] and (
                added_flow := network.augment(source, deficits[source])
            ):
                deficits[source] -= added_flow
    return +network.flow


class _FlowNetwork:
    """Tracks the flow from patterns to their sources and each pattern's residual capacity."""

    def __init__(self, sizes: Mapping[Pattern, int]) -> None:
        self.flow: Counter[tuple[Pattern, Source]] = Counter()
        self._supplied: Counter[Pattern] = Counter()
        self._patterns_of: dict[Source, list[Pattern]] = {}
        for pattern in sizes:
            for source in pattern:
                self._patterns_of.setdefault(source, []).append(pattern)
        self.open(dict.fromkeys(sizes, 0))

    def open(self, capacities: Mapping[Pattern, int]) -> None:
        """Raise each pattern's total capacity to the given value."""
        self._capacities = capacities
        self._unspent = {
            source: list(patterns) for source, patterns in self._patterns_of.items()
        }

    def augment(self, source: Source, demand: int) -> int:
        """Push up to ``demand`` words to a source along one augmenting path; return the amount."""
        if not (path := self._path_to_supply(source)):
            return 0
        forward_arcs = path[::2]
        reverse_arcs = path[1::2]
        supplier = path[-1][0]
        amount = min(
            demand, self._spare(supplier), *(self.flow[arc] for arc in reverse_arcs)
        )
        self._supplied[supplier] += amount
        self.flow.update(
            dict.fromkeys(forward_arcs, amount) | dict.fromkeys(reverse_arcs, -amount)
        )
        return amount

    def _spare(self, pattern: Pattern) -> int:
        return self._capacities[pattern] - self._supplied[pattern]

    def _path_to_supply(self, source: Source) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path of alternating forward and reverse arcs, breadth first."""
        paths, queue = {source: []}, [source]
        for current in queue:
            available = self._unspent[current]
            while available and not self._spare(available[-1]):
                available.pop()
            if available:
                return [*paths[current], (available[-1], current)]
            for pattern in self._patterns_of[current]:
                for neighbour in pattern:
                    if neighbour not in paths and self.flow[pattern, neighbour]:
                        paths[neighbour] = [
                            *paths[current],
                            (pattern, current),
                            (pattern, neighbour),
                        ]
                        queue.append(neighbour)
        return []
