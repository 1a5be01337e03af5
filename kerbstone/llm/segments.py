"""Find maximal scoring segments in a text and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A segment is significant below this E-value: the expected number scoring as high in a clean text of equal length.
MAX_E_VALUE = 0.5


class _Candidate(NamedTuple):
    first: int
    end: int
    sum_before: float
    sum_after: float
    lower: int


def maximal_segments(
    positions: Iterable[int], scores: Iterable[float], default_score: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal scoring segment in linear time (Ruzzo and Tompa, 1999).

    The sequence is sparse: positive ``scores`` at ascending ``positions``, and a negative ``default_score`` elsewhere.
    Each candidate links to the most recent one with a lower starting prefix sum, so none is skipped twice.
    """
    stack: list[_Candidate] = []
    prefix_sum, end = 0.0, 0
    for position, score in zip(positions, scores, strict=True):
        start = position
        sum_before = prefix_sum + default_score * (position - end)
        prefix_sum, end = sum_before + score, position + 1
        previous_idx = len(stack) - 1
        while previous_idx >= 0:
            previous = stack[previous_idx]
            if previous.sum_before < sum_before:
                if previous.sum_after >= prefix_sum:
                    break
                start = previous.first
                sum_before = previous.sum_before
                del stack[previous_idx:]
            previous_idx = previous.lower
        stack.append(_Candidate(start, end, sum_before, prefix_sum, previous_idx))
    return [
        (segment.first, segment.end, segment.sum_after - segment.sum_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model: a clean text of n tokens averages ``rate * n * exp(-decay * s)`` segments scoring above s.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fitted(
        cls, num_tokens: int, num_segments: int, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to clean text by maximum likelihood. A pseudo-segment of score 1 smooths towards the theoretical decay."""
        return cls(
            (num_segments + 1) / (num_tokens + 1),
            (num_segments + 1) / (total_score + 1),
        )

    def surprise(self, score_expr: str, num_tokens_expr: str) -> str:
        """Return a SQL expression for the negative log E-value of a segment score, given the text's token count."""
        return (
            f"({self.decay!r}D * {score_expr} - ln({self.rate!r}D * {num_tokens_expr}))"
        )


def fit_univariate_logistic(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression and return (intercept, slope). A weak prior keeps both finite and favours label 0."""
    features = np.stack([np.ones_like(values), values], axis=1)
    prior, l2_penalty = np.array([-2.0, 1.0]), 0.01
    weights = prior.copy()
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
