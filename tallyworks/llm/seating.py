"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process (Teh, 2006).

In the standard terminology, a *restaurant* is a context, a *dish* is a word in that context, and
its *customers* are the word's occurrences there. Customers are partitioned into one or more
*tables*, and each table counts as one customer in the parent restaurant.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyworks.llm import arrays

# Each step resamples every eighth customer, so an eight-step sweep resamples each once on average.
STEPS_PER_SWEEP = 8
# Up to this many customers, a dish has few enough seating layouts to enumerate them all.
SMALL_DISH_THRESHOLD = 16
_DRAWS_PER_DISH = 2**16


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters. Raising either shifts probability mass to the parent."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 <= self.discount < 1 and self.strength > 0):
            raise ValueError("the discount must lie in [0, 1) and the strength above 0")

    def predict(
        self,
        dish_counts: tuple,
        restaurant_counts: tuple,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's predictive probability. Both count tuples are ``(customers, tables)``."""
        discounted_count = dish_counts[0] - self.discount * dish_counts[1]
        backoff_mass = self.strength + self.discount * restaurant_counts[1]
        return (discounted_count + backoff_mass * parent_prob) / (
            self.strength + restaurant_counts[0]
        )


class Seating(NamedTuple):
    """The number of ``tables`` per dish, and the flattened table ``sizes`` in dish order."""

    tables: np.ndarray
    sizes: np.ndarray


def init_seating(customers: np.ndarray) -> Seating:
    """Initialize the chain with one table per observed dish, i.e. interpolated Kneser-Ney."""
    return Seating(np.minimum(customers, 1), customers[customers > 0])


def resample_seating(
    seating: Seating,
    restaurant_ids: np.ndarray,
    total_tables: np.ndarray,
    parent_prob: np.ndarray,
    prior: PitmanYorPrior,
    n_sweeps: int,
    rng: np.random.Generator,
    small_dish_threshold: int = SMALL_DISH_THRESHOLD,
) -> Seating:
    """Run Gibbs sweeps over the dishes, given each one's restaurant id and parent probability.

    ``total_tables`` is the table count per restaurant, including tables held by other tasks. Each
    sweep first resamples the customers of large dishes a few at a time. It then block-samples each
    dish with at most ``small_dish_threshold`` customers, conditioned on the current table counts of
    all other dishes.
    """
    offsets = arrays.counts_to_offsets(seating.tables)
    customers = np.diff(arrays.counts_to_offsets(seating.sizes)[offsets])
    # Skip single-customer dishes (the majority), which have only one possible seating.
    small = np.flatnonzero((customers > 1) & (customers <= small_dish_threshold))
    large = np.flatnonzero(customers > small_dish_threshold)
    tables = seating.tables.copy()
    large_seating = Seating(
        tables[large],
        seating.sizes[arrays.concat_ranges(offsets[large], tables[large])],
    )
    unique_ids, local_ids = np.unique(restaurant_ids[large], return_inverse=True)
    small_counts = customers[small]
    layouts = _SeatingLayouts(prior.discount, int(small_counts.max(initial=1)))

    def count_restaurant_tables(dishes: np.ndarray) -> np.ndarray:
        return np.bincount(restaurant_ids[dishes], tables[dishes], len(total_tables))

    fixed_tables = (
        total_tables - count_restaurant_tables(small) - count_restaurant_tables(large)
    )
    for _ in range(n_sweeps):
        base_tables = fixed_tables + count_restaurant_tables(small)
        for _ in range(STEPS_PER_SWEEP if len(large) else 0):
            large_seating = _gibbs_step(
                large_seating,
                local_ids,
                base_tables[unique_ids],
                parent_prob[large],
                prior,
                rng,
            )
        tables[large] = large_seating.tables
        other_tables = (base_tables + count_restaurant_tables(large))[
            restaurant_ids[small]
        ] - tables[small]
        tables[small] = _sample_table_counts(
            layouts, small_counts, other_tables, parent_prob[small], prior, rng
        )

    offsets = arrays.counts_to_offsets(tables)
    sizes = np.ones(offsets[-1], np.int64)
    sizes[arrays.concat_ranges(offsets[large], tables[large])] = large_seating.sizes
    sampled_sizes = _sample_table_sizes(layouts, small_counts, tables[small], rng)
    sizes[arrays.concat_ranges(offsets[small], tables[small])] = sampled_sizes
    return Seating(tables, sizes)


class _SeatingLayouts:
    """All seating layouts for up to ``max_customers`` customers, one row of ``sizes`` per layout.

    Layouts with n customers at t tables start at row ``first[n, t]``. Their total ``weight`` is a
    generalized Stirling number. ``ladder`` holds each (n, t) group's CDF, offset by ``first``, for
    inverse transform sampling.
    """

    def __init__(self, discount: float, max_customers: int) -> None:
        groups = defaultdict(Counter, {(1, 1): Counter({(1,): 1.0})})
        self.weight = np.zeros((max_customers + 1, max_customers + 1))
        self.first = np.zeros((max_customers + 1, max_customers + 1), np.int64)
        rows, offset_cdf = [], []
        for n in range(1, max_customers + 1):
            for t in range(1, n + 1):
                cum_weights = np.cumsum(list(groups[n, t].values()))
                self.weight[n, t], self.first[n, t] = cum_weights[-1], len(rows)
                offset_cdf.extend(len(rows) + cum_weights / cum_weights[-1])
                for sizes, weight in groups[n, t].items():
                    rows.append(sizes + (0,) * (max_customers - t))
                    groups[n + 1, t + 1][(1, *sizes)] += weight
                    for i, size in enumerate(sizes):
                        next_sizes = tuple(
                            sorted((*sizes[:i], size + 1, *sizes[i + 1 :]))
                        )
                        groups[n + 1, t][next_sizes] += weight * (size - discount)
        self.sizes = np.array(rows, np.int8)
        self.ladder = np.array(offset_cdf)


def _sample_table_counts(
    layouts: _SeatingLayouts,
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_prob: np.ndarray,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count exactly, conditioned on its restaurant's ``other_tables``.

    Uses weighted reservoir sampling: each candidate count replaces the current choice with
    probability equal to its share of the cumulative weight.
    """
    tables = np.ones(len(customers), np.int64)
    dish_idx = np.arange(len(customers))
    weight_product = np.ones(len(customers))
    total_weight = layouts.weight[customers, 1]
    for count in range(2, len(layouts.weight)):
        eligible = np.flatnonzero(customers[dish_idx] >= count)
        dish_idx = dish_idx[eligible]
        new_table_weight = (
            prior.strength + prior.discount * (other_tables[dish_idx] + count - 1)
        ) * parent_prob[dish_idx]
        weight_product = weight_product[eligible] * new_table_weight
        weight = weight_product * layouts.weight[customers[dish_idx], count]
        total_weight = total_weight[eligible] + weight
        tables[dish_idx[rng.random(len(dish_idx)) * total_weight < weight]] = count
    return tables


def _sample_table_sizes(
    layouts: _SeatingLayouts,
    customers: np.ndarray,
    tables: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table sizes given each dish's customer and table counts, flattened in dish order."""
    first_row = layouts.first[customers, tables]
    sampled_row = np.searchsorted(
        layouts.ladder, first_row + rng.random(len(first_row))
    )
    sizes = layouts.sizes[np.maximum(sampled_row, first_row)]
    return sizes[sizes > 0]


def _gibbs_step(
    seating: Seating,
    restaurant_ids: np.ndarray,
    base_tables: np.ndarray,
    parent_prob: np.ndarray,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
) -> Seating:
    """Remove a subset of customers and resample their tables, conditioned on the rest.

    A dish with up to eight customers has at most one removed, which is an exact Gibbs update. For
    larger dishes it is approximate: customers in the same step are not conditioned on each other.
    """
    offsets = arrays.counts_to_offsets(seating.tables)
    first, last = offsets[:-1], offsets[1:] - 1
    phase = np.repeat(rng.integers(STEPS_PER_SWEEP, size=len(first)), seating.tables)
    ends = np.cumsum(seating.sizes) + phase
    n_removed = ends // STEPS_PER_SWEEP - (ends - seating.sizes) // STEPS_PER_SWEEP
    sizes = seating.sizes - n_removed
    n_resampled = np.add.reduceat(n_removed, first)

    weights = np.maximum(sizes - prior.discount, 0)
    n_occupied = np.diff(np.cumsum(sizes > 0)[last], prepend=0)
    total_tables = base_tables + np.bincount(
        restaurant_ids, n_occupied, len(base_tables)
    )
    new_table_weight = (
        prior.strength + prior.discount * total_tables[restaurant_ids]
    ) * parent_prob
    existing_weight = np.add.reduceat(weights, first)
    n_new_tables = rng.binomial(
        n_resampled, new_table_weight / (new_table_weight + existing_weight)
    )

    # The first table is usually by far the largest, so sample its share with one binomial draw.
    n_to_first = rng.binomial(
        n_resampled - n_new_tables,
        weights[first] / np.where(existing_weight > 0, existing_weight, 1),
    )
    sizes[first] += n_to_first
    n_pending = n_resampled - n_new_tables - n_to_first
    cum_weights = np.cumsum(weights)
    while n_pending.any():
        n_draws = np.minimum(n_pending, _DRAWS_PER_DISH)
        dish_idx = arrays.group_indices(n_draws)
        low = cum_weights[first[dish_idx]]
        high = cum_weights[last[dish_idx]]
        np.add.at(
            sizes,
            np.searchsorted(
                cum_weights, high - rng.random(len(dish_idx)) * (high - low)
            ),
            1,
        )
        n_pending -= n_draws
    sizes = np.insert(sizes, np.repeat(last + 1, n_new_tables), 1)
    return Seating(n_occupied + n_new_tables, sizes[sizes > 0])
