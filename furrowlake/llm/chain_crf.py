"""A linear-chain conditional random field (CRF) that classifies each line of a document as bad (0) or good (1).

Labels are only available per document. The model is therefore fitted so that the length-weighted mean of its line
marginals predicts the document label, which lets it identify bad lines without line-level supervision.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np

from furrowlake.llm.arrays import bounds

log = logging.getLogger(__name__)

# Assumed fraction of incorrect labels, which bounds a single document's contribution to the loss.
_LABEL_NOISE = 0.001
_FINITE_DIFFERENCE_STEP = 1e-4
_TOLERANCE = 1e-4
_STEP_SIZES = 0.5 ** np.arange(12)


@dataclass(frozen=True)
class Lines:
    """The flattened lines of a batch of documents, with the line count per document (at least one)."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.add.reduceat(values, bounds(self.counts)[:-1])

    def shares(self) -> np.ndarray:
        """Return each line's fraction of its document's length, or 0 for the lines of a blank document."""
        return self.lengths / np.repeat(
            np.maximum(self.sums(self.lengths), 1), self.counts
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_forward_messages(
    logits: np.ndarray, counts: np.ndarray, agreement: float
) -> np.ndarray:
    """Compute each line's forward message (log odds) from the preceding lines, vectorised across documents."""
    messages = np.zeros_like(logits)
    longest_first = np.argsort(-counts)
    starts = bounds(counts)[longest_first]
    for position, num_active in enumerate(
        np.searchsorted(-counts[longest_first], -np.arange(1, counts.max()))
    ):
        line_indices = starts[:num_active] + position
        belief = logits[line_indices] + messages[line_indices]
        messages[line_indices + 1] = np.logaddexp(0, belief + agreement) - np.logaddexp(
            agreement, belief
        )
    return messages


def forward_backward(
    logits: np.ndarray, counts: np.ndarray, agreement: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good and of matching the previous line's label (0 for a first line).

    A labelling's score is the sum of its good lines' ``logits``, plus ``agreement`` per adjacent pair of equal labels.
    """
    forward = logits + _compute_forward_messages(logits, counts, agreement)
    backward = (
        logits + _compute_forward_messages(logits[::-1], counts[::-1], agreement)[::-1]
    )
    prev_forward = np.roll(forward, 1)
    agree_probs = _logistic(
        agreement
        + np.logaddexp(0, prev_forward + backward)
        - np.logaddexp(prev_forward, backward)
    )
    agree_probs[bounds(counts)[:-1]] = 0
    return _logistic(forward + backward - logits), agree_probs


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. Features are standardised by ``centre`` and ``scale``. The ``weights`` apply to the features of
    the current, previous and next lines; the last two are the bias and the pairwise agreement weight.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def neutral(cls, num_features: int) -> "ChainCrf":
        """Create a zero-weight model that predicts a probability of 0.5 for every line."""
        return cls(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(3 * num_features + 2),
        )

    def inputs(self, lines: Lines) -> np.ndarray:
        current = (lines.features - self.centre) / self.scale
        previous = np.roll(current, 1, axis=0)
        following = np.roll(current, -1, axis=0)
        offsets = bounds(lines.counts)
        previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
        return np.column_stack([current, previous, following, np.ones(len(current))])

    def marginals(self, lines: Lines) -> np.ndarray:
        """Return the probability that each line is good."""
        return forward_backward(
            self.inputs(lines) @ self.weights[:-1], lines.counts, self.weights[-1]
        )[0]


def score_gradients(
    lines: Lines, inputs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of each document's score with respect to the weights, using central differences.

    The Hessian of the log partition function is symmetric, so this equals the change in the expected features when the
    logits are perturbed by the lines' length fractions (Domke, "Implicit Differentiation by Perturbation", 2010).
    """
    logits = inputs @ weights[:-1]
    delta = _FINITE_DIFFERENCE_STEP * lines.shares()
    probs_plus, probs_minus = (
        np.array(forward_backward(perturbed, lines.counts, weights[-1]))
        for perturbed in (logits + delta, logits - delta)
    )
    unary_grad, pairwise_grad = (probs_plus - probs_minus) / (
        2 * _FINITE_DIFFERENCE_STEP
    )
    return lines.sums(np.column_stack([inputs * unary_grad[:, None], pairwise_grad]))


def fit_chain_crf(
    lines: Lines, labels: np.ndarray, penalty: float = 1.0, max_steps: int = 200
) -> ChainCrf:
    """Fit the CRF by Fisher scoring, minimising document log loss plus ``penalty / 2`` times the squared weights."""
    # Floor the scale so that features with near-zero variance in training are not amplified on unseen documents.
    scale = np.maximum(lines.features.std(axis=0), 0.05)
    model = replace(
        ChainCrf.neutral(len(scale)), centre=lines.features.mean(axis=0), scale=scale
    )
    inputs, length_fractions, weights = (
        model.inputs(lines),
        lines.shares(),
        model.weights,
    )

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        line_probs, _ = forward_backward(
            inputs @ weights[:-1], lines.counts, weights[-1]
        )
        doc_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * lines.sums(
            length_fractions * line_probs
        )
        return (
            penalty / 2 * weights @ weights
            - np.log(np.where(labels, doc_probs, 1 - doc_probs)).sum(),
            doc_probs,
        )

    loss, doc_probs = evaluate(weights)
    for _ in range(max_steps):
        jacobian = (1 - 2 * _LABEL_NOISE) * score_gradients(lines, inputs, weights)
        weighted_jacobian = jacobian.T / (doc_probs * (1 - doc_probs))
        fisher_information = weighted_jacobian @ jacobian + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            fisher_information,
            weighted_jacobian @ (labels - doc_probs) - penalty * weights,
        )
        previous_loss = loss
        for trial_weights in weights + _STEP_SIZES[:, None] * step:
            trial_loss, trial_probs = evaluate(trial_weights)
            if trial_loss < loss:
                weights, loss, doc_probs = trial_weights, trial_loss, trial_probs
                break
        if previous_loss - loss <= _TOLERANCE * loss:
            break
    else:
        log.warning("The line classifier had not converged after %d steps.", max_steps)
    return replace(model, weights=weights)
