"""Allocate a budget by weight using exact arithmetic, as fractions or as whole seats."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    weights: Sequence[float], budget: Fraction, caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    nonzero_indices = (index for index, weight in enumerate(exact_weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / exact_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), budget * exact_weights[index] / remaining_weight
        )
        budget = budget - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def apportion_sainte_lague(
    votes: Sequence[Fraction | int], seats: int, limits: Sequence[int]
) -> list[int]:
    """Assign each seat to the highest quotient ``votes / (2 * seats held + 1)``.

    Ties go to the lowest index. No entry exceeds its limit, so some seats may stay unassigned.
    Instead of assigning seats one at a time, all quotients above a common divisor get a seat at
    once, and that divisor is found by binary search.
    """
    scale = math.lcm(*(vote.denominator for vote in votes))
    int_votes = [int(vote * scale) for vote in votes]
    seats = min(seats, sum(limit for vote, limit in zip(int_votes, limits) if vote))
    if not seats:
        return [0] * len(int_votes)
    max_votes = max(int_votes)

    def allocate_at(level: int) -> list[int]:
        """Count seats with quotient >= ``max_votes / level``. Each level adds at most one per entry."""
        return [
            min(limit, (vote * level + max_votes) // (2 * max_votes))
            for vote, limit in zip(int_votes, limits)
        ]

    upper_bound = 1
    while sum(allocate_at(upper_bound)) < seats:
        upper_bound *= 2
    level = bisect_left(
        range(upper_bound), seats, key=lambda level: sum(allocate_at(level))
    )
    allocation = allocate_at(level - 1)
    candidates = [
        index
        for index, count in enumerate(allocate_at(level))
        if count > allocation[index]
    ]
    candidates.sort(
        key=lambda index: -Fraction(int_votes[index], 2 * allocation[index] + 1)
    )
    for index in candidates[: seats - sum(allocation)]:
        allocation[index] += 1
    return allocation
