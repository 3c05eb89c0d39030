"""Cutting stock: how to fill bins of one size with items of few different sizes.

The linear program over patterns (how many items of each size share a bin) has too many
columns to list, so they are made when needed: the prices of the current solution go into a
knapsack problem, whose best pattern enters the program as long as it pays.
"""

from __future__ import annotations

import numpy as np

# The program has a few hundred rows.  It avoids the routines of numpy that start threads of their own:
# beside a busy JVM these can wait for each other for minutes, and here they would save nothing.

GAP = 5e-3  # stop when bounds show that no solution saves more than this part of the bins


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The items (of sizes 1, 2, ...) worth most that fit in ``capacity``; each may repeat."""
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        total = worth[room - n : room][::-1] + prices[:n]
        k = int(np.argmax(total))
        worth[room], last[room] = worth[room - 1], 0
        if total[k] > worth[room] + 1e-12:
            worth[room], last[room] = total[k], k + 1
    counts, room = np.zeros(len(prices)), capacity
    while room > 0:
        if last[room]:
            counts[last[room] - 1] += 1
        room -= last[room] or 1
    return worth[capacity], counts


def inverse_of(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a small matrix, by elimination with row pivots."""
    n = len(matrix)
    both = np.hstack([matrix.astype(float), np.eye(n)])
    for i in range(n):
        pivot = i + int(np.argmax(np.abs(both[i:, i])))
        both[[i, pivot]] = both[[pivot, i]]
        both[i] /= both[i, i]
        others = both[:, i].copy()
        others[i] = 0
        both -= others[:, None] * both[i]
    return both[:, n:]


def starting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern for each size that uses up what is left of it, filled with smaller items.

    A pattern holds no larger size than its own, so together they have an inverse.
    """
    left, patterns = demand.astype(float).copy(), np.zeros((len(sizes), len(sizes)))
    for i in range(len(sizes) - 1, -1, -1):
        patterns[i, i] = capacity // sizes[i]
        uses, room = left[i] / patterns[i, i], capacity % sizes[i]
        for k in np.flatnonzero(left[:i] >= max(uses, 1e-9))[::-1]:
            n = min(room // sizes[k], left[k] // uses) if uses > 0 else 0
            patterns[i, k] = n
            left[k] -= n * uses
            room -= n * sizes[k]
    return patterns


def relaxed_patterns(demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one in each row) and how often to use each, as fractions, for ``demand``.

    ``demand[i]`` items have the size ``i + 1``.
    """
    sizes = np.flatnonzero(demand) + 1
    patterns = starting_patterns(sizes, demand[sizes - 1], capacity)
    inverse = inverse_of(patterns.T)  # of the matrix with a column for each pattern
    use = np.maximum((inverse * demand[sizes - 1]).sum(axis=1), 0)
    least = (sizes * demand[sizes - 1]).sum() / capacity  # bins that any solution needs
    for step in range(2 * len(sizes)):  # the patterns are valid wherever it stops
        if step % 200 == 199:  # against rounding errors
            inverse = inverse_of(patterns.T)
            use = np.maximum((inverse * demand[sizes - 1]).sum(axis=1), 0)
        prices = np.zeros(capacity)
        prices[sizes - 1] = inverse.sum(axis=0)
        worth, counts = best_pattern(prices, capacity)
        least = max(least, use.sum() / worth)
        if use.sum() <= (1 + gap) * least or worth <= 1 + 1e-9:
            break
        entering = counts[sizes - 1]
        change = (inverse * entering).sum(axis=1)
        steps = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(steps))
        use = np.maximum(use - steps[leaves] * change, 0)
        use[leaves] = steps[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= change[:, None] * row
        inverse[leaves] = row
        patterns[leaves] = entering
    full = np.zeros((len(sizes), len(demand)))
    full[:, sizes - 1] = patterns
    return full, use


def first_fit(demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns that fill bins one by one, the largest item that fits first."""
    left, found = demand.astype(int).copy(), []
    while left.any():
        pattern, room = np.zeros(len(left), int), capacity
        for size in np.flatnonzero(left)[::-1] + 1:
            n = min(left[size - 1], room // size)
            pattern[size - 1] = n
            room -= n * size
        uses = int(np.min(left[pattern > 0] // pattern[pattern > 0]))
        left -= uses * pattern
        found.append(np.append(uses, pattern))
    return found


def fill_bins(demand: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How many bins hold which items: (bins, {size: items in each bin}).

    Uses of the relaxed patterns are rounded down, and what is left is filled first fit.
    Every item lies in exactly one bin.
    """
    demand = np.asarray(demand)
    if not demand.any():
        return []
    patterns, use = relaxed_patterns(demand, capacity)
    # A pattern may hold more items than are asked for; no use takes more than are left.
    left, plan = demand.astype(int).copy(), []
    for pattern, n in zip(patterns.astype(int), np.floor(use + 1e-6).astype(int)):
        held = pattern > 0
        n = min(n, int(np.min(left[held] // pattern[held])))
        if n > 0:
            left -= n * pattern
            plan.append(np.append(n, pattern))
    plan += first_fit(left, capacity)
    return [(int(p[0]), {int(i) + 1: int(p[i + 1]) for i in np.flatnonzero(p[1:])}) for p in plan]
