"""Seats customers in the restaurants of a Pitman-Yor process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

DISCOUNT, STRENGTH = 0.65, 1.0

#: Gives random numbers from 0 to 1 for the dishes at some positions, in one step of their seating.
Draws = Callable[[np.ndarray, int], np.ndarray]


def hashed_draws(keys: np.ndarray, seed: int) -> Draws:
    """Draws that depend on each dish's key and the seed alone, and not on which dishes are seated together."""
    keys = keys.astype(np.uint64)

    def draw(at: np.ndarray, step: int) -> np.ndarray:
        # The splitmix64 finalizer.
        x = keys[at] + np.uint64((0x9E3779B97F4A7C15 * (1 + step + 1000 * seed)) % 2 ** 64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53

    return draw


def seat(customers: np.ndarray, new_table: np.ndarray, draw: Draws, discount: float = DISCOUNT) -> np.ndarray:
    """Tables opened by each dish's customers, where `new_table` weighs a new table against the seated customers.

    Customers come one by one at first and then in blocks of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1)
    active, seated, step = np.flatnonzero(customers > 1), 1, 0
    while len(active):
        block = np.minimum(max(1, seated // 16), customers[active] - seated)
        weight = new_table[active]
        chance = weight / (weight + np.maximum(seated - discount * tables[active], 1e-9))
        tables[active] += np.floor(block * np.clip(chance, 0, 1) + draw(active, step)).astype(np.int64)
        seated += max(1, seated // 16)
        step += 1
        active = active[customers[active] > seated]
    return tables
