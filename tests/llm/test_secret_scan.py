"""Secret scanning tests. All keys, tokens and passwords in this file are fake."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import table
from unstick.llm import queries
from unstick.llm.chi_squared import chi_squared_cdf, chi_squared_quantile
from unstick.llm.randomness import ENCODINGS, infer_encoding, human_token_p_value

WORDS = """abstract account buffer builder cache client config context customer default document element exception
factory format handler header index internal listener manager message network object parser pending provider queue
reader registration request resource response service session stream string table thread update value window""".split()


def generate_random_token(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding][0], k=length))


def generate_identifier(rng):
    parts = rng.sample(WORDS, rng.randint(3, 7))
    styles = [
        "".join(parts),
        "".join(map(str.title, parts)),
        "_".join(parts).upper(),
        "/".join(parts),
        "-".join(parts),
    ]
    return rng.choice(styles) + rng.choice(["", "", "2", "2024"])


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_chi_squared_matches_reference_values_and_simulation():
    assert chi_squared_quantile(0.95, 8) == pytest.approx(15.507, rel=0.005)
    assert chi_squared_cdf(30.578, 15) == pytest.approx(0.99, abs=0.001)
    samples = np.random.default_rng(0).noncentral_chisquare(20, 30, 200_000)
    assert chi_squared_cdf(35, 20, 30) == pytest.approx(
        (samples <= 35).mean(), abs=0.01
    )


def test_infers_encoding_with_smallest_alphabet():
    expected = {
        "0129": "decimal",
        "0a1f": "hex",
        "xyz": "lower",
        "Z27": "base32",
        "aZ0": "base62",
        "a/-": "mixed",
    }
    assert {token: infer_encoding(token) for token in expected} == expected


@pytest.mark.parametrize(
    "token", ["0123456789abcdef" * 3, "0f1e2d3c4b5a6978" * 3, "deadbeef" * 6]
)
def test_sequential_alternating_and_skewed_tokens_are_not_random(token):
    assert human_token_p_value(token, "hex") == 1


def test_tokens_with_too_few_or_too_many_character_class_transitions_are_not_random():
    assert human_token_p_value("valuebuilderconfigstream2024", "base36") == 1
    assert human_token_p_value("q7Lm2Xa9RtBb4Kx7Zw2Pc5Hd0Ue8Wf", "base62") == 1


def test_longer_random_tokens_have_lower_p_values():
    rng = random.Random(0)
    short_p_values, long_p_values = (
        [
            human_token_p_value(generate_random_token(rng, "base62", n), "base62")
            for _ in range(99)
        ]
        for n in (20, 60)
    )
    assert np.median(long_p_values) < 1e-6 < np.median(short_p_values)
