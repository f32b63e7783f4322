"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) in NumPy.

Sequences lie end to end in one array, and every step advances all of them at once. Tag 0 is the
background: a sequence is scored as if that tag stood before and after it.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from riskframe.llm.learning import minimize_lbfgs
from riskframe.llm.ragged import lengths_to_offsets

BACKGROUND_TAG = 0


def fit(
    views: Sequence[np.ndarray],
    traits: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    l2: float,
    margin: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """The weights by view, trait and tag, and the transitions, of the best penalized likelihood.

    Each view gives every token a type, such as that of the token before it. Row `t` of `traits`
    numbers the traits of type `t`; 0 stands for none and keeps the weight 0. No sequence is empty.

    While training, wrong tags on background tokens get a head start of `margin`, which the model
    learns to beat (Gimpel and Smith, "Softmax-Margin CRFs", 2010). It then raises few false alarms
    on text with far more background than its examples have.
    """
    n_traits = traits.max() + 1
    n_tags = tags.max() + 1
    observed = np.eye(n_tags)[tags]
    head_start = margin * np.outer(
        tags == BACKGROUND_TAG, np.arange(n_tags) != BACKGROUND_TAG
    )
    padded = np.insert(tags, lengths_to_offsets(lengths), BACKGROUND_TAG)
    observed_moves = np.zeros((n_tags, n_tags))
    np.add.at(observed_moves, (padded[:-1], padded[1:]), 1)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        transitions, weights = np.split(parameters.reshape(-1, n_tags), [n_tags])
        return weights.reshape(len(views), n_traits, n_tags), transitions

    def by_trait(by_token: np.ndarray, types: np.ndarray) -> np.ndarray:
        by_type = _sum_rows_by_group(by_token, types, len(traits))
        return sum(_sum_rows_by_group(by_type, column, n_traits) for column in traits.T)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(parameters)
        scores = compute_emissions(weights[:, traits].sum(axis=2), views)
        log_total, expected, moves = forward_backward(
            scores + head_start, transitions, lengths
        )
        loss = (
            log_total - np.sum(observed * scores) - np.sum(observed_moves * transitions)
        )
        by_weight = np.array([by_trait(expected - observed, types) for types in views])
        by_weight[:, 0] = 0.0
        gradient = np.r_[(moves - observed_moves).ravel(), by_weight.ravel()]
        return loss + l2 / 2 * np.sum(parameters**2), gradient + l2 * parameters

    start = np.zeros((n_tags + len(views) * n_traits) * n_tags)
    return unpack(minimize_lbfgs(objective, start, max_steps=60))


def compute_emissions(by_type: np.ndarray, views: Sequence[np.ndarray]) -> np.ndarray:
    """Each token's score for each tag, given the summed weights by view, type and tag."""
    return sum(table.take(types, axis=0) for table, types in zip(by_type, views))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """The log partition function, each token's tag probabilities, and the expected transitions."""
    peaks = emissions.max(axis=1, keepdims=True)
    local = np.exp(emissions - peaks)
    moves = np.exp(transitions)
    steps = list(_iter_timesteps(lengths))
    last = lengths_to_offsets(lengths)[1:] - 1
    local[steps[0]] *= moves[BACKGROUND_TAG]
    local[last] *= moves[:, BACKGROUND_TAG]

    forward = local.copy()
    scales = np.empty((len(local), 1))
    for depth, at in enumerate(steps):
        reached = local[at] * (forward[at - 1] @ moves) if depth else local[at]
        scales[at] = reached.sum(axis=1, keepdims=True)
        forward[at] = reached / scales[at]
    backward = np.ones_like(local)
    expected_moves = np.zeros_like(moves)
    for at in reversed(steps[1:]):
        ahead = local[at] * backward[at] / scales[at]
        backward[at - 1] = ahead @ moves.T
        expected_moves += moves * (forward[at - 1].T @ ahead)

    marginals = forward * backward
    expected_moves[BACKGROUND_TAG] += marginals[steps[0]].sum(axis=0)
    expected_moves[:, BACKGROUND_TAG] += marginals[last].sum(axis=0)
    return np.log(scales).sum() + peaks.sum(), marginals, expected_moves


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The tags of each sequence's best path."""
    steps = list(_iter_timesteps(lengths))
    best = emissions.copy()
    for depth, at in enumerate(steps):
        if depth:
            best[at] += (best[at - 1, :, None] + transitions).max(axis=1)
        else:
            best[at] += transitions[BACKGROUND_TAG]
    tags = np.empty(len(best), np.int64)
    following = np.full(len(best), BACKGROUND_TAG)
    for depth, at in reversed(list(enumerate(steps))):
        tags[at] = (best[at] + transitions.T[following[at]]).argmax(axis=1)
        if depth:
            following[at - 1] = tags[at]
    return tags


def max_gain_over_background(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Per token, the most that another tag and the step into it can gain over the background."""
    entering = transitions.max(axis=0) - transitions[BACKGROUND_TAG, BACKGROUND_TAG]
    return (emissions + entering)[:, 1:].max(axis=1) - emissions[:, BACKGROUND_TAG]


def find_candidate_tokens(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Which tokens lie in some stretch whose `most_gained`, with the step out of it, is positive.

    A best path has the background at all other tokens. They cut a long text into short sequences
    that can be decoded apart, with the same result.
    """
    leaving = (
        transitions[1:, BACKGROUND_TAG].max()
        - transitions[BACKGROUND_TAG, BACKGROUND_TAG]
    )
    sums = np.r_[0.0, np.cumsum(gains)]
    best_end = np.maximum.accumulate(sums[::-1])[::-1]
    return best_end[1:] - np.minimum.accumulate(sums)[:-1] + leaving > -1e-6


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of all first tokens, then of all second tokens, and so on."""
    offsets = lengths_to_offsets(lengths)
    at, ends = offsets[:-1], offsets[1:]
    while len(at):
        yield at
        goes_on = at + 1 < ends
        at, ends = at[goes_on] + 1, ends[goes_on]


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    width = rows.shape[1]
    cells = (groups[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), n_groups * width).reshape(n_groups, width)
