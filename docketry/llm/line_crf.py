"""A linear-chain conditional random field with two labels (Lafferty et al. 2001): 0 is content, 1 is boilerplate."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from docketry.llm.batches import lengths_to_offsets

_MAX_ITERATIONS = 150
_RELATIVE_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10
_TYPICAL_LABEL_VARIANCE = 0.01


class Observations(NamedTuple):
    """CRF inputs for consecutive lines: per-line ``features`` and word counts (``sizes``), and per-word hash ``buckets``."""

    features: np.ndarray
    sizes: np.ndarray
    buckets: np.ndarray

    def scores(self, weights: np.ndarray, word_weights: np.ndarray) -> np.ndarray:
        """Return each line's linear score. Word weights are scaled by 1/sqrt(word count) so long lines do not dominate."""
        scores = np.einsum("lf,f->l", self.features, weights)
        if len(word_weights) and len(self.sizes):
            scores += np.add.reduceat(
                word_weights[self.buckets], lengths_to_offsets(self.sizes)[:-1]
            ) / np.sqrt(self.sizes)
        return scores


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: ``weights`` and ``word_weights`` score boilerplate lines, and ``transitions`` score adjacent labels.

    A text should be kept if at least ``min_content_share`` of it is labelled as content.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]
    word_weights: tuple[float, ...] = ()
    min_content_share: float = 0.5

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.weights), np.array(self.word_weights)

    def emissions(self, lines: Observations) -> np.ndarray:
        """Return each line's emission score for the boilerplate label."""
        return lines.scores(*self._arrays)

    def viterbi(self, emissions: Sequence[float]) -> list[bool]:
        """Decode the most likely label sequence from the emission scores. Ties resolve to content."""
        if not emissions:
            return []
        # t_ij is the transition score from label i to label j.
        (t_00, t_01), (t_10, t_11) = self.transitions
        content = 0.0
        boilerplate = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_content = (content + t_00, boilerplate + t_10)
            to_boilerplate = (content + t_01, boilerplate + t_11)
            backpointers.append(
                (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
            )
            content = max(to_content)
            boilerplate = max(to_boilerplate) + emission
        labels = [boilerplate > content]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def fitted(
        self,
        lines: Observations,
        labels: np.ndarray,
        lengths: np.ndarray,
        buckets: int,
        prior_strength: float = 0.03,
    ) -> "LineModel":
        """Return the MAP model for concatenated sequences of the given ``lengths``, with ``buckets`` hashed word weights.

        The Gaussian prior is centred on this model's weights and transitions, and on zero for the word weights.
        """
        prior = np.concatenate(
            [self.weights, np.ravel(self.transitions), np.zeros(buckets)]
        )
        offsets = lengths_to_offsets(lengths)
        indices_by_length = [
            offsets[:-1][lengths == length, None] + np.arange(length)
            for length in np.unique(lengths)
        ]
        non_final_indices = np.delete(np.arange(len(labels)), offsets[1:] - 1)
        transition_counts = np.bincount(
            2 * labels[non_final_indices] + labels[non_final_indices + 1], minlength=4
        )
        split_points = len(self.weights), len(self.weights) + 4

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            (weights, transitions, word_weights), delta = (
                np.split(parameters, split_points),
                parameters - prior,
            )
            emissions = lines.scores(weights, word_weights)
            residuals = -1.0 * labels
            transition_grad = -1.0 * transition_counts
            loss = (
                prior_strength * _dot(delta, delta) / 2
                - _dot(emissions, labels)
                - transitions @ transition_counts
            )
            for indices in indices_by_length:
                log_z, marginals, expected_counts = forward_backward(
                    emissions[indices], transitions.reshape(2, 2)
                )
                loss = loss + log_z
                transition_grad = transition_grad + expected_counts.ravel()
                residuals[indices] += marginals
            word_grad = np.bincount(
                lines.buckets,
                np.repeat(residuals / np.sqrt(lines.sizes), lines.sizes),
                buckets,
            )
            feature_grad = np.einsum("l,lf->f", residuals, lines.features)
            return (
                loss,
                np.concatenate([feature_grad, transition_grad, word_grad])
                + prior_strength * delta,
            )

        # Use a diagonal preconditioner: the loss has much higher curvature along common features than along rare words.
        word_curvature = np.bincount(
            lines.buckets, np.repeat(1 / lines.sizes, lines.sizes), buckets
        )
        curvature = np.concatenate(
            [(lines.features**2).sum(axis=0), transition_counts, word_curvature]
        )
        optimum = _minimize_lbfgs(
            compute_loss_and_gradient,
            prior,
            1 / (prior_strength + _TYPICAL_LABEL_VARIANCE * curvature),
        )
        weights, transitions, word_weights = (
            tuple(part.tolist()) for part in np.split(optimum, split_points)
        )
        return replace(
            self,
            weights=weights,
            transitions=(transitions[:2], transitions[2:]),
            word_weights=word_weights,
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, per-line boilerplate marginals, and expected transition counts."""
    scores = np.stack([np.zeros(emissions.T.shape), emissions.T], axis=1)
    forward = scores.copy()
    backward = np.zeros(scores.shape)
    for line in range(1, len(scores)):
        forward[line] += np.logaddexp(
            *(forward[line - 1][:, None] + transitions[..., None])
        )
        backward[-line - 1] = np.logaddexp(
            *((scores[-line] + backward[-line])[:, None] + transitions.T[..., None])
        )
    log_z = np.logaddexp(*forward[-1])
    log_pair_marginals = (
        forward[:-1, :, None]
        + transitions[..., None]
        + (scores + backward)[1:, None]
        - log_z
    )
    return (
        log_z.sum(),
        np.exp((forward + backward)[:, 1] - log_z).T,
        np.exp(log_pair_marginals).sum(axis=(0, 3)),
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads cost far more than these short sums on a busy machine."""
    return np.einsum("i,i->", left, right)


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple],
    point: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, using a diagonal preconditioner of per-coordinate step sizes."""
    (loss, gradient), history = loss_fn(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for past_step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(past_step, step) / curvature)
            step -= alphas[-1] * grad_diff
        step *= preconditioner
        if history:
            _, grad_diff, curvature = history[-1]
            step *= curvature / _dot(grad_diff, preconditioner * grad_diff)
        for past_step, grad_diff, curvature in history:
            step += (alphas.pop() - _dot(grad_diff, step) / curvature) * past_step
        if (expected_decrease := -_dot(gradient, step)) < _RELATIVE_TOLERANCE * max(
            loss, 1
        ):
            break
        while (trial := loss_fn(point + step))[0] > loss - 1e-4 * expected_decrease:
            step /= 2
        history.append((step, grad_diff := trial[1] - gradient, _dot(step, grad_diff)))
        point, (loss, gradient) = point + step, trial
    return point
