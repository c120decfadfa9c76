"""BagMinHash signatures (Ertl, "BagMinHash - minwise hashing algorithm for weighted sets", 2018).

Weights are discretised to integer units. Every unit of every element has a Poisson process of rate 1. Each point of a
process is assigned to one signature slot, and each slot stores its earliest point. Two bags share exactly the processes
of their common units, so the probability that they match in a slot equals their weighted Jaccard similarity.

The processes are not sampled individually. They are the leaves of a binary tree whose nodes each represent a range of
units, and only the nodes (0, 1], (1, 2], (2, 4], (4, 8] and so on are sampled, up to the element's weight. Random bits
map each point from its node to a leaf, and the point is accepted if that leaf is within the weight. A process stops
once it passes its bag's time limit, which for most elements happens at the first point.
"""

import numpy as np

from roofatlas.llm.arrays import concat_ranges
from roofatlas.llm.words import GOLDEN_GAMMA, mix_hash64

# Times are integers so that their sums do not depend on how many points are sampled at once.
_TICKS_PER_UNIT = 2.0**40
EMPTY_SLOT = np.iinfo(np.int64).max


def _update_min_slots(
    slots: np.ndarray,
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Update the minima in `slots` in place with all points that arrive before their bag's time limit."""
    n_nodes = np.frexp(weights - 1)[1] + 1
    level = concat_ranges(0, n_nodes)
    bag_ids, elements, weights = (
        np.repeat(column, n_nodes) for column in (bag_ids, elements, weights)
    )
    seeds = mix_hash64(elements + level.view(np.uint64))
    lower_bounds = (1 << level) >> 1
    widths = np.maximum(lower_bounds, 1)

    active_nodes = np.arange(len(bag_ids))
    last_times = np.zeros(len(bag_ids), np.int64)
    n_sampled = 0
    while len(active_nodes):
        counters = np.arange(
            n_sampled, n_sampled + n_sampled // 2 + 1, dtype=np.uint64
        )[:, None]
        random_bits = mix_hash64(seeds[active_nodes] + counters * GOLDEN_GAMMA)
        intervals = np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) * (
            -_TICKS_PER_UNIT / widths[active_nodes]
        )
        arrival_times = last_times + np.cumsum(intervals.astype(np.int64), axis=0)
        within_limit = arrival_times < time_limits[bag_ids[active_nodes]]

        node_ids = np.broadcast_to(active_nodes, random_bits.shape)[within_limit]
        selector_bits = mix_hash64(random_bits[within_limit]).view(np.int64)
        is_accepted = (
            lower_bounds[node_ids] + ((selector_bits >> 32) & (widths[node_ids] - 1))
            < weights[node_ids]
        )
        slot_index = bag_ids[node_ids] * slots.shape[1] + (
            (selector_bits & 0xFFFFFFFF) * slots.shape[1] >> 32
        )
        np.minimum.at(
            slots.ravel(),
            slot_index,
            np.where(is_accepted, arrival_times[within_limit], EMPTY_SLOT),
        )
        active_nodes = active_nodes[within_limit[-1]]
        last_times = arrival_times[-1][within_limit[-1]]
        n_sampled = n_sampled + len(counters)


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute an `n_slots`-wide signature per bag from each element's bag ID, 64-bit hash and positive integer weight."""
    slots = np.full((n_bags, n_slots), EMPTY_SLOT)
    # About 90% of bags fill every slot within this limit. The rest retry with a higher one, so results are unaffected.
    time_limits = (
        _TICKS_PER_UNIT
        * n_slots
        * (np.log(n_slots) + 2.3)
        / np.maximum(np.bincount(bag_ids, weights, n_bags), 1)
    )
    while len(bag_ids):
        _update_min_slots(
            slots, bag_ids, elements, weights, time_limits.astype(np.int64)
        )
        needs_retry = (slots == EMPTY_SLOT).any(1)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        time_limits = 2 * time_limits
    return slots


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into one key per LSH band."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for band_row in np.split(
        signatures.view(np.uint64), signatures.shape[1] // n_bands, axis=1
    ):
        keys = mix_hash64(keys + band_row)
    return keys.view(np.int64)
