"""Statistical randomness tests that distinguish generated tokens from words, paths and identifiers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from unstick.llm.chi_squared import chi_squared_cdf

# Encodings ordered by alphabet size. The number is the effective alphabet size of human-written strings: how many
# equally likely symbols would give the same collision rate. It is about 16 for the letters of European languages.
ENCODINGS = {
    "decimal": (digits, 8),
    "hex": (digits + "abcdef", 7),
    "upper_hex": (digits + "ABCDEF", 7),
    "lower": (ascii_lowercase, 18),
    "upper": (ascii_uppercase, 18),
    "base32": (ascii_uppercase + "234567", 15),
    "base36": (digits + ascii_lowercase, 15),
    "upper_base36": (digits + ascii_uppercase, 15),
    "letters": (ascii_letters, 22),
    "base62": (ascii_letters + digits, 22),
    "base64": (ascii_letters + digits + "+/", 22),
    "base64url": (ascii_letters + digits + "-_", 22),
    "mixed": (ascii_letters + digits + "+/-_", 22),
}
TOKEN_CHARACTERS = ENCODINGS["mixed"][0]

# A token is considered non-random if any single test gives a p-value below this level.
_SIGNIFICANCE_LEVEL = 5e-4


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that covers `token`, which must use only `TOKEN_CHARACTERS`."""
    return next(
        name for name, (alphabet, _) in ENCODINGS.items() if not token.strip(alphabet)
    )


def human_token_p_value(token: str, encoding: str) -> float:
    """Return the probability that a human-written string of this length and alphabet looks at least this random.

    For a random token, the uniformity, runs and serial correlation statistics sum to a chi-squared variable.
    Human-written strings shift that sum in proportion to their length, so a short token cannot give strong evidence
    however uniform it looks. The result is 1 if any single test rejects randomness.
    """
    alphabet, effective_size = ENCODINGS[encoding]
    centred_index = {
        symbol: alphabet.index(symbol) - (len(alphabet) - 1) / 2
        for symbol in set(token)
    }
    centred = [centred_index[symbol] for symbol in token]
    signs = [value > 0 for value in centred]
    classes = _character_classes(token)
    core_stats = [
        _uniformity_statistic(token, alphabet),
        _runs_statistic(signs),
        _runs_statistic(classes),
        _serial_correlation_statistic(centred, len(alphabet)),
    ]
    # Symbol counts are sparse in a short token; grouping them by character class can still identify a word.
    all_stats = [
        *core_stats,
        _uniformity_statistic(classes, _character_classes(alphabet)),
    ]
    if any(
        dof and chi_squared_cdf(statistic, dof) > 1 - _SIGNIFICANCE_LEVEL
        for statistic, dof in all_stats
    ):
        return 1.0
    statistic, dof = map(sum, zip(*core_stats))
    return chi_squared_cdf(
        statistic, dof, (len(token) - 1) * (len(alphabet) / effective_size - 1)
    )


def _uniformity_statistic(token: str, alphabet: str) -> tuple[float, int]:
    """Return Pearson's chi-squared statistic for the symbol counts, and its degrees of freedom."""
    token_counts = Counter(token)
    alphabet_counts = Counter(alphabet)
    sum_sq = sum(
        count**2 / alphabet_counts[symbol] for symbol, count in token_counts.items()
    )
    return sum_sq * len(alphabet) / len(token) - len(token), len(alphabet_counts) - 1


def _runs_statistic(classes: Sequence[Hashable]) -> tuple[float, int]:
    """Return the squared z-score and degrees of freedom of the Wald-Wolfowitz runs test, given the class counts."""
    n = len(classes)
    counts = Counter(classes).values()
    sum_sq, sum_cubes = (sum(count**power for count in counts) for power in (2, 3))
    variance = (sum_sq * (sum_sq + n * (n + 1)) - 2 * n * sum_cubes - n**3) / (
        n**2 * (n - 1)
    )
    transitions = sum(left != right for left, right in pairwise(classes))
    return ((transitions - n + sum_sq / n) ** 2 / variance, 1) if variance else (0.0, 0)


def _serial_correlation_statistic(
    centred: list[float], alphabet_size: int
) -> tuple[float, int]:
    """Return the squared z-score of the lag-1 serial correlation, and its degrees of freedom."""
    variance = (alphabet_size**2 - 1) / 12
    return (sum(left * right for left, right in pairwise(centred)) / variance) ** 2 / (
        len(centred) - 1
    ), 1


def _character_classes(symbols: str) -> str:
    return "".join(
        [
            "a" if symbol.islower() else "A" if symbol.isupper() else "0"
            for symbol in symbols
        ]
    )
