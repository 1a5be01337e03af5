"""Statistical tests for whether a string could have been sampled uniformly from an encoding's alphabet."""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np


@dataclass(frozen=True)
class Encoding:
    """An alphabet, split into character classes that rarely mix in natural language."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> bytes:
        """All characters of the encoding, in class order."""
        return "".join(self.classes).encode()

    def symbols(self, text: bytes) -> np.ndarray:
        """Map characters to alphabet indices, falling back to the opposite case and dropping unknown characters."""
        indices = {
            byte: i
            for variant in (self.alphabet.swapcase(), self.alphabet)
            for i, byte in enumerate(variant)
        }
        table = bytes.maketrans(bytes(indices), bytes(indices.values()))
        return np.frombuffer(
            text.translate(table, bytes(range(256)).translate(None, bytes(indices))),
            np.uint8,
        )


# Encodings used for keys and tokens, ordered by increasing alphabet size.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789")),
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex_upper", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36_upper", (digits, ascii_uppercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64_url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


def infer_encoding(token: bytes) -> Encoding | None:
    """Return the encoding with the smallest alphabet that contains every character of the token, if any."""
    return next(
        (
            encoding
            for encoding in ENCODINGS
            if not token.translate(None, encoding.alphabet)
        ),
        None,
    )


def run_randomness_tests(sequences: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return four p-values for each row in a matrix of equal-length symbol sequences.

    The tests are a chi-squared test for uniform characters, a chi-squared test for class frequencies proportional
    to class sizes, a runs test on class transitions, and a serial correlation test on adjacent symbols.
    """
    class_sizes = np.array([len(characters) for characters in encoding.classes])
    alphabet_size = class_sizes.sum()
    class_probs = class_sizes / class_sizes.sum()
    num_pairs = sequences.shape[1] - 1
    classes = np.repeat(np.arange(len(class_sizes), dtype=np.uint8), class_sizes)[
        sequences
    ]

    p_same = (class_probs**2).sum()
    runs_variance = num_pairs * p_same * (1 - p_same) + 2 * (num_pairs - 1) * (
        (class_probs**3).sum() - p_same**2
    )
    runs_z = (
        (classes[:, 1:] == classes[:, :-1]).sum(axis=1) - num_pairs * p_same
    ) / math.sqrt(runs_variance)

    centred = sequences - np.float32((alphabet_size - 1) / 2)
    serial_z = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / (
        (alphabet_size**2 - 1) / 12 * math.sqrt(num_pairs)
    )

    uniformity_p = _chi_squared(sequences, np.full(alphabet_size, 1 / alphabet_size))
    return np.stack(
        [
            uniformity_p,
            _chi_squared(classes, class_probs),
            2 * _normal_survival(abs(runs_z)),
            2 * _normal_survival(abs(serial_z)),
        ],
        axis=1,
    )


def combine_p_values(p_values: np.ndarray) -> np.ndarray:
    """Combine each row's p-values into one using Fisher's method."""
    half_statistic = -np.log(np.maximum(p_values, 1e-300)).sum(axis=1)
    return np.exp(-half_statistic) * sum(
        half_statistic**k / math.factorial(k) for k in range(p_values.shape[1])
    )


def _chi_squared(sequences: np.ndarray, expected_probs: np.ndarray) -> np.ndarray:
    """Return the p-value of Pearson's chi-squared test for each row.

    Tokens are too short for the asymptotic distribution, so the approximation matches the exact variance and skewness.
    """
    length = sequences.shape[1]
    num_bins = len(expected_probs)
    counts = np.stack([np.bincount(row, minlength=num_bins) for row in sequences])
    statistic = (counts**2 / (length * expected_probs)).sum(axis=1) - length

    inv_sum = (1 / expected_probs).sum()
    inv_sq_sum = (1 / expected_probs**2).sum()
    variance = 2 * (num_bins - 1) + (inv_sum - num_bins**2 - 2 * num_bins + 2) / length
    third_moment = (
        8 * (num_bins - 1)
        + (22 * inv_sum - 18 * num_bins**2 - 36 * num_bins + 32) / length
        + (
            inv_sq_sum
            - (3 * num_bins + 22) * inv_sum
            + 2 * num_bins**3
            + 18 * num_bins**2
            + 28 * num_bins
            - 24
        )
        / length**2
    )
    dof = 8 * variance**3 / third_moment**2
    ratio = 1 + (statistic - num_bins + 1) * math.sqrt(2 / (dof * variance))
    return _normal_survival(
        (np.cbrt(ratio) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))
    )


def _normal_survival(z_scores: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores.tolist()])
