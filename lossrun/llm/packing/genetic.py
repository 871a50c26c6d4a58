"""A single island of a grouping genetic algorithm for bin packing.

Genes are whole bins (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996). A
*packing* is an array that maps each item to its bin, with bins numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1

# Maximum number of underfilled bins that a mutation dissolves.
_MAX_DISSOLVED_BINS = 4

# Items are placed by descending length, jittered by up to this fraction to diversify packings.
_ORDER_NOISE = 0.3


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = bin_count_lower_bound(self.lengths, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy variants."""
        unassigned = np.full(len(self.lengths), _UNASSIGNED)
        return [
            self._best_fit(unassigned, noise)
            for noise in np.linspace(0, _ORDER_NOISE, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate ``n_children`` offspring and return the best packings, best first.

        At most ``population_size`` packings are kept. A child replaces the worst one if its cost is
        lower and unique in the population, so the best is never lost. The search stops early once
        the best packing is provably optimal.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(n_children):
            best_costs = sorted(population)[:population_size]
            if best_costs[0][0] <= self.fewest_bins:
                break
            population = {cost: population[cost] for cost in best_costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(best_costs), size=3)
            child = self.cross(
                population[best_costs[min(rank_a, rank_b)]],
                population[best_costs[donor_rank]],
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, which are closer to freeing a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the receiver.

        Receiver bins that contain an injected item are dissolved, along with a few underfilled
        bins as a mutation. The displaced items are reinserted by best fit.
        """
        donor_loads = self._fills(donor)
        loads = self._fills(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        n_injected = int(len(well_filled) ** self.random.random())
        is_injected = np.isin(
            donor, self.random.choice(well_filled, n_injected, replace=False)
        )

        is_dissolved = np.zeros(len(loads), bool)
        is_dissolved[receiver[is_injected]] = True
        priority = (self.capacity - loads) * self.random.random(len(loads))
        is_dissolved[
            np.argsort(-priority)[: self.random.integers(1, _MAX_DISSOLVED_BINS + 1)]
        ] = True

        child = np.where(is_dissolved[receiver], _UNASSIGNED, receiver)
        child[is_injected] = len(loads) + donor[is_injected]
        return self._best_fit(child, _ORDER_NOISE * self.random.random() ** 2)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item in the fullest bin it fits, opening a new bin if needed."""
        items = np.flatnonzero(partial_packing == _UNASSIGNED)
        noisy_lengths = self.lengths[items] * (
            1 + noise * self.random.uniform(-1, 1, len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self._fills(partial_packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        n_bins, assignments = len(loads), []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        packing = partial_packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins.

    For any threshold ``k``, an item longer than ``capacity - k`` cannot share a bin with an item
    of length ``k`` or more.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    thresholds = np.append(0, sorted_lengths[2 * sorted_lengths <= capacity])
    starts = np.searchsorted(sorted_lengths, thresholds)
    ends = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    lower_bounds = (
        len(sorted_lengths)
        - ends
        - (prefix_sums[starts] - prefix_sums[ends]) // capacity
    )
    return int(max(lower_bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))
