"""Bin completion: which lengths share a sequence, found by branch and bound.

Sequences of equal make-up are planned together, so the work depends on the
number of distinct lengths, which the capacity bounds, and not on the number
of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Search effort: fillings compared at each branch, and steps of the whole search
#: before the best plan found so far is used.
FILLINGS = 24
STEPS = 60_000


def _next_length(counts: list[int], below: int, smallest: int) -> int:
    """The largest length from ``smallest`` to ``below`` that is still left, or 0."""
    while below >= smallest:
        if counts[below]:
            return below
        below -= 1
    return 0


def best_fit(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over whole groups of equal sequences: the first incumbent."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    done: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            room = min((r for r, g in groups.items() if r >= length and g), default=None)
            held, times = groups[room].pop() if room else ((), left)
            fit = min((room or capacity) // length, left)
            use = min(times, left // fit)
            if use < times and room:
                groups[room].append((held, times - use))
            rest = (room or capacity) - fit * length
            group = (held + (length,) * fit, use)
            left -= use * fit
            groups.setdefault(rest, []).append(group) if rest else done.append(group)
    return done + [g for some in groups.values() for g in some]


def fillings(counts: list[int], gap: int, top: int, spare: int, wanted: int,
             steps: list[int], smallest: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``gap`` with lengths up to ``top``, wasting at most ``spare``.

    A single length that closes the gap exactly dominates every other filling,
    and a filling that leaves room for one more length is dominated by the one
    that takes it.  Stops at the first exact filling, after ``wanted`` of them,
    or when the count in ``steps`` is used up.
    """
    steps[0] -= 1
    if gap and gap <= top and counts[gap]:
        return [(gap,)]
    length = _next_length(counts, min(gap, top), smallest)
    if not length:
        return [()] if gap <= spare else []
    found: list[tuple[int, ...]] = []
    while length and len(found) < wanted and steps[0] > 0:
        counts[length] -= 1
        for rest in fillings(counts, gap - length, length, spare, wanted - len(found), steps, smallest):
            found.append((length, *rest))
        counts[length] += 1
        if found and sum(found[-1]) == gap:
            break
        length = _next_length(counts, length - 1, smallest)
    return found


def plan_sequences(counts_by_length: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill as few sequences as the search finds: pairs of (lengths in a sequence, number of such sequences).

    Every branch takes the largest length left and completes its sequence.
    The incumbent's number of sequences bounds the waste that a better plan
    may have; a branch beyond it is pruned, and a plan that reaches the lower
    bound (total length over capacity, or the lengths over half of it) is
    optimal and ends the search.
    """
    counts = [0] * (capacity + 1)
    for length, n in counts_by_length.items():
        counts[length] = n
    smallest = min(counts_by_length, default=1)
    total = sum(length * n for length, n in counts_by_length.items())
    least = max(-(-total // capacity), sum(counts[capacity // 2 + 1:]))
    incumbent = best_fit(counts, capacity)
    fewest = sum(n for _, n in incumbent)
    stack: list[tuple[tuple[int, ...], int, int, Iterator[tuple[int, ...]]]] = []
    plan: list[tuple[tuple[int, ...], int]] = []
    waste, steps = 0, [STEPS]

    def choices() -> Iterator[tuple[int, ...]]:
        largest = _next_length(counts, capacity, smallest)
        spare = (fewest - 1) * capacity - total - waste
        counts[largest] -= 1
        found = fillings(counts, capacity - largest, largest, max(0, spare), FILLINGS, steps, smallest)
        counts[largest] += 1
        return iter([(largest, *f) for f in sorted(found, key=lambda f: (-sum(f), len(f)))])

    options = choices() if total else iter(())
    while fewest > least and steps[0] > 0:
        steps[0] -= 1
        filling = next(options, None)
        if filling is None:
            if not stack:
                break
            filling, times, lost, options = stack.pop()
            plan.pop()
            waste -= lost
            for length in filling:
                counts[length] += times
            continue
        times = min(counts[length] // filling.count(length) for length in set(filling))
        lost = (capacity - sum(filling)) * times
        if waste + lost > (fewest - 1) * capacity - total:
            affordable = ((fewest - 1) * capacity - total - waste) // max(1, capacity - sum(filling))
            if affordable < 1:
                continue
            times = min(times, affordable)
            lost = (capacity - sum(filling)) * times
        stack.append((filling, times, lost, options))
        plan.append((filling, times))
        waste += lost
        for length in filling:
            counts[length] -= times
        if _next_length(counts, capacity, smallest):
            options = choices()
        else:
            used = sum(n for _, n in plan)
            if used < fewest:
                incumbent, fewest = list(plan), used
            options = iter(())
    return incumbent
