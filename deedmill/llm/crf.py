"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated and processed as a batch, with ``lengths`` giving the length of each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from deedmill.llm.batches import positions_in_runs

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 30
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. The rows of ``weights`` score label 1 from the features of the current,
    previous and next element. ``transitions[a, b]`` scores the transition from label a to b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's log odds of label 1 from its own and its neighbors' features."""
        logits, to_next, to_previous = np.einsum("nf,wf->wn", features, self.weights)
        has_previous = positions_in_runs(lengths)[1:] > 0
        logits[1:] += to_next[:-1] * has_previous
        logits[:-1] += to_previous[1:] * has_previous
        return logits

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its full sequence."""
        return forward_backward(
            self.scores(features, lengths), self.transitions, lengths
        )[0]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the label 1 marginals, expected transition counts and log partition function."""
    positions = positions_in_runs(lengths)
    potentials = np.exp(transitions)
    emissions = sigmoid(np.stack([-scores, scores]))
    forward = _forward_messages(emissions, potentials, positions)
    backward = _forward_messages(
        emissions[:, ::-1], potentials.T, positions_in_runs(lengths[::-1])
    )[:, ::-1]

    non_initial = np.flatnonzero(positions)
    incoming = np.ones_like(emissions)
    incoming[:, non_initial] = np.einsum(
        "an,ab->bn", forward[:, non_initial - 1], potentials
    )
    joint = incoming * backward
    normalizers = joint.sum(axis=0)
    expected_counts = potentials * (
        forward[:, non_initial - 1] @ (backward / normalizers)[:, non_initial].T
    )
    log_partition = (
        np.log((incoming * emissions).sum(axis=0)).sum() + np.logaddexp(0, scores).sum()
    )
    return joint[1] / normalizers, expected_counts, log_partition


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    has_previous = positions_in_runs(lengths)[1:] > 0
    observed_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[has_previous], minlength=4
    ).reshape(2, 2)

    def unpack_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            parameters[4:].reshape(3, -1), parameters[:4].reshape(2, 2)
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(parameters)
        scores = model.scores(features, lengths)
        marginals, expected_counts, log_partition = forward_backward(
            scores, model.transitions, lengths
        )
        residuals = np.zeros((3, len(labels)))
        residuals[0] = marginals - labels
        residuals[1, :-1] = residuals[0, 1:] * has_previous
        residuals[2, 1:] = residuals[0, :-1] * has_previous
        loss = (
            log_partition
            - scores @ labels
            - (observed_counts * model.transitions).sum()
        )
        return loss, np.concatenate(
            [
                (expected_counts - observed_counts).ravel(),
                (residuals @ features).ravel(),
            ]
        )

    return unpack_model(
        _minimize(loss_and_gradient, 4 + 3 * features.shape[1], l2_penalty)
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression weights: the same model without neighbor features or transitions."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ weights
        loss = np.logaddexp(0, scores).sum() - scores @ labels
        return loss, (sigmoid(scores) - labels) @ features

    return _minimize(loss_and_gradient, features.shape[1], l2_penalty)


def _forward_messages(
    emissions: np.ndarray, potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each label's probability given the sequence up to and including each element.

    This is a prefix product of 2x2 matrices, computed by recursive doubling, so a sequence of a
    million elements takes twenty vectorized passes instead of a million steps.
    """
    products = np.where(positions > 0, potentials[:, :, None], 1.0) * emissions
    active, stride = np.flatnonzero(positions), 1
    while len(active):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    return products[0] / products[0].sum(axis=0)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize a convex loss plus an L2 penalty using L-BFGS with a backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(params)
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    params, history = np.zeros(num_params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = regularized_loss(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= _TOLERANCE * max(loss, 1):
            break
        step /= max(1, np.abs(step).max())
        while (trial := regularized_loss(params + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
