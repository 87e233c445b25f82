"""The cube method of balanced sampling (Deville and Tillé, 2004), with two constraints.

Units start with fractional inclusion probabilities. The *flight phase* runs an unbiased random
walk in the null space of the document count and word count constraints until most probabilities
are 0 or 1. The *landing phase* rounds the few that remain.
"""

import numpy as np

LANDING_UNITS = 12

_PROBABILITY_TOLERANCE = 1e-9
_MAX_PROJECTIONS = 200
# Landing penalty per document of count error beyond the first, relative to mean document length.
_DOCUMENT_COST = 0.25


def is_undecided(chances: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (chances > 0) & (chances < 1)


def fly(
    chances: np.ndarray,
    documents: np.ndarray,
    words: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """Run the flight phase until at most ``LANDING_UNITS`` units are undecided.

    Both expected totals are preserved exactly. Units are decided largest first, which leaves small
    ones for the landing phase. Units close to the largest size are updated together, in disjoint
    triples. When fewer than three of those remain, all smaller units jointly offset the update to
    the largest.
    """
    chances = chances.copy()
    totals = np.stack([documents, words], axis=1).astype(float)
    units = np.argsort(-words, kind="stable")
    n_projections = 0
    while len(units := units[is_undecided(chances[units])]) > LANDING_UNITS:
        n_large = np.count_nonzero(2 * words[units] >= words[units[0]])
        if n_large < 3 and n_projections < _MAX_PROJECTIONS:
            active_units = units[None]
            directions = _null_space_direction(totals[units], chances[units])[None]
            n_projections += 1
        else:
            n_triples = min(n_large // 3 or len(units) // 3, len(units) - LANDING_UNITS)
            active_units = units[: 3 * n_triples].reshape(n_triples, 3)
            directions = _cross_product_directions(totals[active_units])
        chances[active_units] = _random_walk_step(
            chances[active_units], directions, random
        )
    return chances


def land(
    chances: np.ndarray,
    documents: np.ndarray,
    words: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """Run the landing phase: enumerate all roundings of the undecided units and pick the best.

    The best rounding minimises the word count error. A document count error of up to one is not
    penalised, and a larger one is accepted only if it substantially reduces the word count error.
    Ties are broken at random.
    """
    units = np.flatnonzero(is_undecided(chances))
    candidates = (
        random.permutation(1 << len(units))[:, None] >> np.arange(len(units))
    ) & 1
    deltas = candidates - chances[units]
    excess = np.ceil(
        np.abs(deltas @ documents[units]) - 1 - _PROBABILITY_TOLERANCE
    ).clip(0)
    costs = (
        np.abs(deltas @ words[units])
        + excess * _DOCUMENT_COST * words.sum() / documents.sum()
    )
    rounded = chances.copy()
    rounded[units] = candidates[costs.round(6).argmin()]
    return rounded


def _null_space_direction(totals: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Project the first movable unit's axis onto the null space, damping nearly decided units."""
    weights = np.sqrt(np.minimum(chances, 1 - chances))
    basis = np.linalg.qr(totals * weights[:, None])[0]
    unit = np.argmax((basis**2).sum(axis=1) < 1 - 1e-6)
    direction = -basis @ basis[unit]
    direction[unit] += 1
    return direction * weights


def _cross_product_directions(totals: np.ndarray) -> np.ndarray:
    """Return a null vector for each triple of units: the cross product of its two constraints."""
    documents = totals[:, :, 0]
    directions = np.cross(documents, totals[:, :, 1])
    # For equal-sized units the constraints are collinear, so any two units can offset each other.
    fallback = np.cross(documents, [0, 0, 1])
    return np.where(directions.any(axis=1, keepdims=True), directions, fallback)


def _random_walk_step(
    chances: np.ndarray, directions: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Step each row forward or backward to a face of the cube, preserving its expected value."""
    magnitudes = np.maximum(np.abs(directions), 1e-200)
    slack = np.where(directions > 0, 1 - chances, chances)
    forward = (slack / magnitudes).min(axis=1)
    back = ((1 - slack) / magnitudes).min(axis=1)
    step_sizes = np.where(
        random.random(len(chances)) * (forward + back) < back, forward, -back
    )
    updated = chances + step_sizes[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
        updated.round(),
        updated,
    )
