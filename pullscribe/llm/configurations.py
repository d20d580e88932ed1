"""Plan sequence packing from a histogram of item lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear
program (LP) minimises the fractional number of sequences needed to cover the histogram. It is
solved with multiplicative weights: each length has a weight, each configuration is used in
proportion to the product of its items' weights, discounted by its waste, and a length's weight is
scaled up or down when it is under- or over-covered. Starting from a feasible set, column generation
adds configurations by solving a knapsack pricing problem over the weights. The fractional solution
is then rounded, and best-fit decreasing packs the few remaining items.

The problem size depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Item lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

_PRICING_ROUNDS = 30
_SPARSIFY_ROUNDS = 30
_UPDATES_PER_ROUND = 40
# Annealing range for the tolerance: the waste fraction that divides a configuration's usage by e.
_FIRST_TOLERANCE = 1 / 8
_FINAL_TOLERANCE = 1 / 1400
_SPARSIFY_STEP = 0.7
# A configuration is pruned when it covers less than this share of each of its lengths.
_EPSILON = 1e-4


def _histogram_to_counter(histogram: np.ndarray) -> Counter:
    return Counter(
        {length: count for length, count in enumerate(histogram.tolist()) if count}
    )


def price_configurations(values: np.ndarray) -> list[Configuration]:
    """For each length with a finite value, return the highest-value configuration containing it.

    A single unbounded knapsack pass finds the optimum for every capacity up to ``len(values) - 1``.
    """
    capacity = len(values) - 1
    best_values = np.zeros(capacity + 1)
    packings = [()]
    for size in range(1, capacity + 1):
        candidate_values = values[1 : size + 1] + best_values[size - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[size] = max(candidate_values[length - 1], best_values[size - 1])
        is_better = best_values[size] > best_values[size - 1]
        packings.append(
            (length, *packings[size - length]) if is_better else packings[-1]
        )
    seed_lengths = np.flatnonzero(np.isfinite(values)).tolist()
    return [
        tuple(sorted((seed, *packings[capacity - seed]), reverse=True))
        for seed in seed_lengths
    ]


class _PackingLinearProgram:
    """The LP restricted to the configurations generated so far. Weights are stored in log space."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.lengths = np.flatnonzero(histogram)
        self.log_demand = np.log(histogram[self.lengths] / histogram.sum())
        self.weights = self.log_demand / 2
        self.tolerance = self.capacity * _FIRST_TOLERANCE
        self.configurations: list[Configuration] = []
        self.favour = self.importance = np.empty(0)
        # Sparse constraint matrix: (configuration, index into ``lengths``, item count) per entry.
        self.entries = np.empty((3, 0), np.int64)
        # These columns are never pruned, so the LP stays feasible.
        feasible = _pack_best_fit_decreasing(
            Counter(), _histogram_to_counter(histogram), self.capacity
        )
        self.add([*feasible, *((length,) for length in self.lengths.tolist())])
        self.permanent = len(self.configurations)

    def add(self, candidates: list[Configuration]) -> None:
        new_configurations = sorted(set(candidates) - set(self.configurations))
        indexed = enumerate(new_configurations, len(self.configurations))
        triplets = [
            (i, *entry) for i, lengths in indexed for entry in Counter(lengths).items()
        ]
        entries = np.array(triplets, np.int64).reshape(-1, 3).T
        entries[1] = np.searchsorted(self.lengths, entries[1])
        entries = np.concatenate([self.entries, entries], axis=1)
        self.entries = np.ascontiguousarray(
            entries[:, np.argsort(entries[1], kind="stable")]
        )
        self.configurations += new_configurations
        self.favour = np.append(self.favour, np.zeros(len(new_configurations)))

    def price(self) -> None:
        values = np.full(self.capacity + 1, -np.inf)
        values[self.lengths] = self.weights + self.lengths / self.tolerance
        self.add(price_configurations(values))

    def balance(self) -> np.ndarray:
        """Update the weights, prune unused configurations and return the log usage of the rest."""
        column, row, counts = self.entries
        row_starts = np.searchsorted(row, np.arange(len(self.lengths)))
        waste = self.capacity - np.bincount(column, counts * self.lengths[row])
        sizes = np.bincount(column, counts)[column]
        for _ in range(_UPDATES_PER_ROUND):
            log_usage = np.bincount(column, counts * self.weights[row])
            log_usage += self.favour - waste / self.tolerance
            row_max = np.maximum.reduceat(log_usage[column], row_starts)
            shares = counts * np.exp(log_usage[column] - row_max[row])
            coverage = np.add.reduceat(shares, row_starts)
            # All items in a configuration change its usage at once, so divide the step among them.
            step = coverage / np.add.reduceat(shares * sizes, row_starts)
            self.weights += step * (self.log_demand - row_max - np.log(coverage))
        keep_mask = np.bincount(column, shares > _EPSILON) > 0
        keep_mask[: self.permanent] = True
        self.importance = (np.bincount(column, shares) / np.bincount(column))[keep_mask]
        self.configurations = [
            c for c, keep in zip(self.configurations, keep_mask) if keep
        ]
        self.favour = self.favour[keep_mask]
        reindexed = np.array([(np.cumsum(keep_mask) - 1)[column], row, counts])
        self.entries = np.ascontiguousarray(reindexed[:, keep_mask[column]])
        return log_usage[keep_mask]


def solve_fractional(histogram: np.ndarray) -> dict[Configuration, float]:
    """Return the usage of each configuration in a near-optimal fractional packing."""
    program = _PackingLinearProgram(histogram)
    for tolerance in np.geomspace(_FIRST_TOLERANCE, _FINAL_TOLERANCE, _PRICING_ROUNDS):
        program.tolerance = tolerance * program.capacity
        program.price()
        log_usage = program.balance()
    # Many solutions are equally good. Favour high-usage configurations to get one that rounds well.
    for _ in range(_SPARSIFY_ROUNDS):
        program.favour += _SPARSIFY_STEP * program.importance
        log_usage = program.balance()
    usage = np.exp(np.minimum(log_usage, 0)) * histogram.sum()
    return dict(zip(program.configurations, usage.tolist()))


def _round_solution(
    solution: dict[Configuration, float], remaining: Counter
) -> Counter:
    """Allocate integer parts, then round up fractions >= 0.5, while enough items remain.

    Allocated items are subtracted from ``remaining`` in place.
    """
    integer_parts = [
        (lengths, int(usage)) for lengths, usage in solution.items() if usage >= 1
    ]
    fractions = sorted(
        ((usage % 1, lengths) for lengths, usage in solution.items()), reverse=True
    )
    plan = Counter()
    for lengths, requested in integer_parts + [
        (lengths, 1) for fraction, lengths in fractions if fraction >= 0.5
    ]:
        required = Counter(lengths)
        n_sequences = min(
            requested,
            *(remaining[length] // count for length, count in required.items())
        )
        remaining.subtract(
            {length: count * n_sequences for length, count in required.items()}
        )
        plan[lengths] += n_sequences
    return +plan


def _pack_best_fit_decreasing(
    initial_plan: Counter, remaining: Counter, capacity: int
) -> Counter:
    """Extend a plan using best-fit decreasing, placing items of equal length in bulk."""
    groups = sorted(
        (capacity - sum(lengths), lengths, n_sequences)
        for lengths, n_sequences in initial_plan.items()
    )
    for length, n_items in sorted(remaining.items(), reverse=True):
        while n_items:
            index = bisect_left(groups, (length,))
            free_space, lengths, n_sequences = (
                groups.pop(index) if index < len(groups) else (capacity, (), 0)
            )
            per_sequence = min(free_space // length, n_items)
            n_filled = min(n_items // per_sequence, n_sequences or n_items)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_sequences > n_filled:
                insort(groups, (free_space, lengths, n_sequences - n_filled))
            n_items -= per_sequence * n_filled
    plan = Counter()
    for _, lengths, n_sequences in groups:
        plan[tuple(sorted(lengths, reverse=True))] += n_sequences
    return plan


def plan_sequences(histogram: np.ndarray) -> Counter:
    """Return the number of sequences per configuration needed to pack exactly the given items.

    ``histogram[n]`` is the number of items with ``n`` tokens, for ``n`` up to the capacity.
    """
    remaining = _histogram_to_counter(histogram)
    initial_plan = (
        _round_solution(solve_fractional(histogram), remaining)
        if remaining
        else Counter()
    )
    return _pack_best_fit_decreasing(initial_plan, remaining, len(histogram) - 1)
