"""Infer credential and non-secret string formats from examples, and classify strings against them."""

from __future__ import annotations

import math
import os
import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from twinledger.llm.automata import Automaton, infer_automaton

# Minimum log-likelihood margin, in bits, of a secret format over every non-secret format.
MIN_MARGIN_BITS = 8.0
# A string may cost this many more bits per character than the least likely example of a format.
TOLERANCE_BITS = 0.25

# Automata represent each character class by its first member. Within a class, all characters are equally likely.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS_SYMBOL = {
    ord(char): char_class[0] for char_class in _CHAR_CLASSES for char in char_class
}
_BITS_WITHIN_CLASS = {
    char_class[0]: math.log2(len(char_class)) for char_class in _CHAR_CLASSES
}

_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
# Templates for synthetic examples: {alphabet:min-max} expands to random text and (a|b) to one alternative.
# These follow the published formats of common tokens.
_SECRET_TEMPLATES = {
    "cloud_key_id": "A(KIA|SIA){base32:16-16}",
    "cloud_api_key": "AIza{base64url:35-35}",
    "repository_token": "gh(p|o|u|s|r)_{base62:36-36}",
    "chat_token": "xox(b|p)-{digit:10-13}-{digit:10-13}-{base62:24-32}",
    "payment_key": "sk_(live|test)_{base62:24-48}",
    "web_token": "eyJ{base64url:17-40}.eyJ{base64url:20-80}.{base64url:43-43}",
    "hex_key": "({hex:32-64}|{HEX:32-64})",
    "random_key": "({base62:24-64}|{base64url:32-64}|{base64:32-64}(|=|==))",
}
_NON_SECRET_TEMPLATES = {
    "word": "(|{upper:1-1}){lower:15-40}",
    "capitals": "{upper:3-20}(_|-|){upper:3-12}(|_{upper:2-8}|_{digit:1-4})",
    "camel_case": "(|{upper:1-1}){lower:2-8}{upper:1-1}{lower:2-9}(|{digit:1-3}|{upper:2-4}){upper:1-1}{lower:2-9}",
    "path": (
        "(|/|//){lower:2-9}(/|.|_|-)(|{upper:1-1}){lower:2-9}(|{digit:1-4})"
        "(/|.|_|-)({lower:2-9}|{digit:1-8}).{lower:2-4}"
    ),
    "file_name": 4 * "({upper:2-5}|{digit:2-8}|{digit:2-8}|{lower:2-8})(_|_|-|.)"
    + "({lower:2-4}|{upper:2-4})",
    "number": "{digit:4-20}(|.|-|/){digit:2-6}(|.|-|/){digit:2-8}",
    "uuid": "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
}


@dataclass(frozen=True)
class CredentialFormat:
    """A string format modelled as a fixed `prefix` followed by an automaton over character classes."""

    kind: str
    is_secret: bool
    prefix: str
    automaton: Automaton
    min_length: int
    max_bits_per_character: float

    def bits(self, value: str) -> float:
        """Return the negative log2 likelihood of a string under this format."""
        return (
            _compute_cost_bits(self.automaton, value[len(self.prefix) :])
            if value.startswith(self.prefix)
            else math.inf
        )

    def admits(self, value: str, bits: float) -> bool:
        """Return whether a string with cost `bits` meets this format's length and per-character cost thresholds."""
        return len(
            value
        ) >= self.min_length and bits <= self.max_bits_per_character * _count_transitions(
            value, self.prefix
        )


def infer_format(
    kind: str, is_secret: bool, examples: Sequence[str]
) -> CredentialFormat:
    """Infer a format from one or more examples."""
    prefix = os.path.commonprefix(list(examples))
    automaton = infer_automaton(
        example[len(prefix) :].translate(_CHAR_TO_CLASS_SYMBOL) for example in examples
    )
    max_cost = max(
        _compute_cost_bits(automaton, example[len(prefix) :])
        / _count_transitions(example, prefix)
        for example in examples
    )
    return CredentialFormat(
        kind,
        is_secret,
        prefix,
        automaton,
        min(map(len, examples)),
        max_cost + TOLERANCE_BITS,
    )


def classify_secret(value: str, formats: Sequence[CredentialFormat]) -> str | None:
    """Return the best matching secret kind if it beats every non-secret format by `MIN_MARGIN_BITS`, else None."""
    costs = (
        (fmt.bits(value), fmt)
        for fmt in formats
        if fmt.is_secret and len(value) >= fmt.min_length
    )
    matches = [(bits, fmt.kind) for bits, fmt in costs if fmt.admits(value, bits)]
    if not matches:
        return None
    bits, kind = min(matches)
    return (
        kind
        if all(
            fmt.bits(value) >= bits + MIN_MARGIN_BITS
            for fmt in formats
            if not fmt.is_secret
        )
        else None
    )


def generate_synthetic_examples(
    examples_per_kind: int, seed: int = 0
) -> Iterator[tuple[str, bool, str]]:
    """Yield random (kind, is_secret, value) examples of common credential formats and long non-secret strings."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    for kind, template in (_SECRET_TEMPLATES | _NON_SECRET_TEMPLATES).items():
        for _ in range(examples_per_kind):
            variant = re.sub(
                r"\(([^)]*)\)", lambda match: rng.choice(match[1].split("|")), template
            )
            yield kind, kind in _SECRET_TEMPLATES, re.sub(
                r"\{(\w+):(\d+)-(\d+)\}", expand_placeholder, variant
            )


def _compute_cost_bits(automaton: Automaton, text: str) -> float:
    symbols = text.translate(_CHAR_TO_CLASS_SYMBOL)
    return automaton.bits(symbols) + sum(
        symbols.count(symbol) * bits for symbol, bits in _BITS_WITHIN_CLASS.items()
    )


def _count_transitions(value: str, prefix: str) -> int:
    """Count one transition per character after the prefix, plus one for the end symbol."""
    return len(value) - len(prefix) + 1
