"""Tests for secret scanning with base patterns and inferred formats. All credentials are fake."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm.automata import encode, infer_automaton
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    make_text,
    table,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def random_string(seed, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_vendor_key(seed) -> str:
    return "zzk_" + random_string(seed, string.ascii_letters + string.digits, 24)


def make_license_key(seed) -> str:
    return "-".join(
        random_string(f"{seed} {part}", string.ascii_uppercase, 5) for part in range(4)
    )


def reference_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_is_normalized_and_learns_prefix_and_length():
    automaton = infer_automaton([make_vendor_key(n) for n in range(200)])
    assert np.allclose(np.exp2(automaton.bits).sum(axis=1), 1)
    key = make_vendor_key("new")
    valid_score, *invalid_scores = (
        automaton.log_likelihood(encode(t)) for t in (key, key[:-2], "abc" + key[3:])
    )
    assert valid_score == pytest.approx(-24 * np.log2(62), rel=0.05)
    assert valid_score > max(invalid_scores) + 10


def test_variable_length_examples_merge_states_into_loop():
    rng = random.Random(1)
    examples = [
        f"id-{random_string(n, string.digits, 1 + int(rng.expovariate(0.2)))}"
        for n in range(500)
    ]
    automaton = infer_automaton(examples, alpha=0.001)
    assert len(automaton.bits) <= 7 < max(map(len, examples))
    long_id = f"id-{random_string(0, string.digits, 100)}"
    assert automaton.log_likelihood(encode(long_id)) > -4 * 100


TEXTS = {
    1: f'𝄞 API_KEY": "{random_string(1, "0123456789abcdef", 30)}" and AKIA{random_string(1, "QZ19", 16)}.',
    2: "token=token: abcdefg secret=short AKIA12345 " + "a" * 23,
    3: "paſſword = abcdefgh, toKen = 12345678",
    4: f"{LONG_TEXT} {make_vendor_key('bare')}. url?key={make_vendor_key('joined')}",
    5: f"serial {make_license_key('bare')} card 4000123412341234 internationalisation",
    6: "f" * 100_000,
    **{100 + n: f"{make_text(n, 9)} token = {make_vendor_key(n)}" for n in range(40)},
    **{200 + n: make_text(n, 8).replace(" ", "") for n in range(200)},
}


def make_short_key(seed) -> str:
    return "zq_" + random_string(seed, string.digits, 5)


def make_long_key(seed) -> str:
    alphabet = string.ascii_letters + string.digits + "-_"
    parts = (
        random_string(f"{seed} {length}", alphabet, length) for length in (400, 43)
    )
    return ".".join(["eyJtYWRlIjoidXAifQ", *parts])
