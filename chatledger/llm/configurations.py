"""Bin packing of a length histogram using the configuration linear program (LP).

A *configuration* is one way to fill a sequence. The LP minimizes the fractional number of sequences
whose configurations cover the demand for every length (Gilmore and Gomory, 1961). It is solved with
multiplicative weights (Garg and Könemann, 1998): each length has a price, a knapsack solver
finds the highest-value configuration, its usage is increased by a small step, and the prices of its
lengths decay according to the fraction of demand just covered. Runtime depends on the capacity,
not on the number of items.
"""

import math
from collections import Counter, defaultdict
from itertools import islice
from typing import NamedTuple

import numpy as np

# Each step covers at most this fraction of a length's demand, or a single item if that is more.
STEP = 0.2
# Log of the price decay from an uncovered length to a fully covered one. A low rate keeps prices
# close to the lengths, which works when sequences can be filled; a high rate works when they
# cannot. Rates are tried in order until a plan is within `CONVERGENCE_TOLERANCE` of the lower bound.
LEARNING_RATES = (0.005, 0.1, 1.0)
CONVERGENCE_TOLERANCE = 1e-3
# The last configurations found are built from leftover items, so rounding also tries omitting them.
ROUNDING_FRACTIONS = (1.0, 0.9, 0.7, 0.5)
_EPSILON = 1e-6

# (length, item count) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]


class PackingPlan(NamedTuple):
    """The number of sequences per configuration, and a lower bound on the total for any plan."""

    copies: dict[Configuration, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        return sum(self.copies.values())


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Plan how to pack all items in a length histogram, aiming for the fewest sequences."""
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = _martello_toth_lower_bound(demand)
    candidates = []
    for learning_rate in LEARNING_RATES:
        usage, dual = solve_relaxation(demand, learning_rate)
        lower_bound = max(lower_bound, math.ceil(dual * (1 - 1e-12)))
        for fraction in ROUNDING_FRACTIONS:
            usage_prefix = islice(usage.items(), math.ceil(fraction * len(usage)))
            candidates.append(round_usage(dict(usage_prefix), demand))
        plan = PackingPlan(
            min(candidates, key=lambda copies: sum(copies.values())), lower_bound
        )
        if plan.sequences <= lower_bound * (1 + CONVERGENCE_TOLERANCE):
            break
    return plan


def solve_relaxation(
    demand: np.ndarray, learning_rate: float
) -> tuple[dict[Configuration, float], float]:
    """Return a fractional cover of `demand` (indexed by length) and the best dual value found.

    Prices only decrease, so one knapsack table is reused for many configurations and is rebuilt
    only when their value has dropped by more than one step's decay (Fleischer, 2000).
    """
    lengths = np.arange(len(demand))
    # Long items start at a slightly higher price because they are the hardest to place at the end.
    prices = lengths * (1 + learning_rate * lengths / lengths[-1]) * (demand > 0)
    remaining = demand.astype(float)
    usage: dict[Configuration, float] = defaultdict(float)
    dual = 0.0
    while prices.any():
        best_values = _solve_knapsack(prices)
        dual = max(dual, demand @ prices / best_values[-1])
        configuration, value = _backtrack_best_configuration(
            prices, best_values, remaining
        )
        min_value = value * math.exp(-learning_rate * STEP)
        while value >= min_value:
            amount = min(
                min(remaining[length] / count, max(STEP * demand[length] / count, 1))
                for length, count in configuration
            )
            usage[configuration] += amount
            for length, count in configuration:
                remaining[length] -= amount * count
                decay = math.exp(-learning_rate * amount * count / demand[length])
                prices[length] *= decay if remaining[length] > _EPSILON else 0
            configuration, value = _backtrack_best_configuration(
                prices, best_values, remaining
            )
    return usage, dual


def round_usage(
    usage: dict[Configuration, float], demand: np.ndarray
) -> dict[Configuration, int]:
    """Round a fractional cover down, then pack the remaining items with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_gap: list[list[tuple[Configuration, int]]] = [[] for _ in remaining]
    for configuration, amount in usage.items():
        max_copies = min(remaining[length] // count for length, count in configuration)
        if copies := min(int(amount + _EPSILON), max_copies):
            bins_by_gap[capacity - _used_capacity(configuration)].append(
                (configuration, copies)
            )
            for length, count in configuration:
                remaining[length] -= count * copies

    bins_by_gap[capacity].append(((), sum(remaining)))
    has_gap = np.array([bool(groups) for groups in bins_by_gap])
    for length in range(capacity, 0, -1):
        while remaining[length]:
            gap = length + int(has_gap[length:].argmax())
            configuration, copies = bins_by_gap[gap].pop()
            count = min(gap // length, remaining[length])
            used_copies = min(copies, remaining[length] // count)
            if used_copies < copies:
                bins_by_gap[gap].append((configuration, copies - used_copies))
            extended = _to_configuration(
                Counter(dict(configuration)) + Counter({length: count})
            )
            bins_by_gap[gap - count * length].append((extended, used_copies))
            has_gap[gap], has_gap[gap - count * length] = bool(bins_by_gap[gap]), True
            remaining[length] -= count * used_copies

    plan: dict[Configuration, int] = defaultdict(int)
    for groups in bins_by_gap[:capacity]:
        for configuration, copies in groups:
            plan[configuration] += copies
    return dict(plan)


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the best unbounded knapsack value for each capacity.

    The optimum is either a single item, or an item of at most half the capacity plus the optimum
    for the remainder.
    """
    best_values = np.maximum.accumulate(prices)
    for capacity in range(2, len(prices)):
        half = capacity // 2
        split_value = (
            prices[half:0:-1] + best_values[capacity - half : capacity]
        ).max()
        if split_value > best_values[capacity]:
            best_values[capacity] = split_value
    return best_values


def _backtrack_best_configuration(
    prices: np.ndarray, best_values: np.ndarray, remaining: np.ndarray
) -> tuple[Configuration, float]:
    """Backtrack through the knapsack table to build a configuration from the remaining items."""
    available_prices = np.where(prices > 0, prices, -np.inf)
    capacity = len(prices) - 1
    value = 0.0
    counts = Counter()
    while capacity:
        residual_capacity = int(
            (available_prices[capacity:0:-1] + best_values[:capacity]).argmax()
        )
        length = capacity - residual_capacity
        if available_prices[length] < 0:
            break
        counts[length] += 1
        if counts[length] >= remaining[length] - _EPSILON:
            available_prices[length] = -np.inf
        capacity = residual_capacity
        value = value + prices[length]
    return _to_configuration(counts), value


def _martello_toth_lower_bound(demand: np.ndarray) -> int:
    """Compute the Martello-Toth L2 lower bound: an item that leaves less than `t` free capacity
    cannot share a bin with any item of length at least `t`."""
    capacity = len(demand) - 1
    cum_items = np.cumsum(demand)
    cum_tokens = np.cumsum(demand * np.arange(capacity + 1))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    mid_tokens = cum_tokens[capacity - thresholds] - cum_tokens[thresholds - 1]
    return int(
        (
            cum_items[-1] - cum_items[capacity - thresholds] - (-mid_tokens // capacity)
        ).max()
    )


def _to_configuration(counts: Counter) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _used_capacity(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)
