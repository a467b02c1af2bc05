"""Capped proportional allocation and Sainte-Laguë seat apportionment."""

from __future__ import annotations

import numpy as np


def allocate_capped_shares(
    weights: np.ndarray, ceilings: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, iteratively redistributing any excess over a ceiling.

    If the total exceeds the combined ceilings of the positive-weight parties, each gets its ceiling.
    """
    is_active = weights > 0
    shares = np.zeros(len(weights))
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_ceiling = is_active & (shares > ceilings)
        if not exceeds_ceiling.any():
            break
        shares[exceeds_ceiling] = ceilings[exceeds_ceiling]
        is_active &= ~exceeds_ceiling
    return shares


def sainte_lague(votes: np.ndarray, ceilings: np.ndarray, n_seats: int) -> np.ndarray:
    """Return seats per party, awarding each in turn to the highest ``votes / (2 * seats + 1)``.

    A party at its ceiling gets no more seats, and ties go to the lower index. Increasing
    ``n_seats`` never reduces a party's allocation. The cutoff quotient is found by bisection, so
    runtime does not grow with the number of seats.
    """
    ceilings = np.where(votes > 0, ceilings, 0)
    if n_seats >= ceilings.sum():
        return ceilings

    def allocate_seats(min_quotient: float) -> np.ndarray:
        return np.minimum((votes / min_quotient + 1) // 2, ceilings).astype(np.int64)

    low = (votes / (2 * ceilings + 1))[ceilings > 0].min()
    high = 2 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        if allocate_seats(mid).sum() > n_seats:
            low = mid
        else:
            high = mid
    # Raise the cutoff beyond any rounding error so tied quotients are ranked exactly below.
    seats = allocate_seats(high * (1 + 1e-14))
    next_quotients = np.where(seats < ceilings, votes / (2 * seats + 1), 0)
    seats[np.argsort(-next_quotients, kind="stable")[: n_seats - seats.sum()]] += 1
    return seats
