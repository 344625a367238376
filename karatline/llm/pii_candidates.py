"""Find strict PII spans (matched by format alone) and candidate spans, and extract candidate features.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

# Texts that do not match this pattern cannot yield a span of any kind.
PREFILTER_PATTERN = r"[0-9@]|(?i:[\[(]at[\])]| dot |:[a-f]*:)|AKIA"


class Span(NamedTuple):
    """A text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


# Also consume runs that are not addresses, so the regex does not retry from each of their characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_PATTERNS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)+",
        re.IGNORECASE,
    ),
    "ip": re.compile(
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
        r"|(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?!\w)"
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|AKIA)[A-Za-z0-9_+/-]{16,}+={0,2}"
    ),
}
_NUMBER = re.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGITS_BY_KIND = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_GROUPS = 6

# Context keywords that typically precede each PII kind, and those that precede non-PII numbers and codes.
PII_KEYWORDS = {
    "email": ("mail", "email", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "auth"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "total",
    "commit",
    "checksum",
    "tracking",
    "ref",
)
_CONTEXT_CHARS = 32


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost matches of the four strict formats that pass validation, ordered by kind, then start."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(extract_digits(match[0])) <= 15
    )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Each window of consecutive digit groups is considered, so spans may overlap."""
    for kind, pattern in _LOOSE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for number_match in _NUMBER.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *number_match.span()))
        for i, first_group in enumerate(groups):
            digit_count = 0
            for last_group in groups[i : i + _MAX_GROUPS]:
                digit_count += len(last_group[1])
                kinds = (
                    kind
                    for kind, lengths in _DIGITS_BY_KIND.items()
                    if digit_count in lengths
                )
                yield from (
                    Span(kind, first_group.start(), last_group.end()) for kind in kinds
                )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and context."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + 3]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_counts = Counter(value)
    char_freqs = {char: count / len(value) for char, count in char_counts.items()}
    preceding_words = set(re.findall(r"[^\W\d_]+", left_context.lower())[-3:])
    return [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, value),
        len(value),
        len(extract_digits(value)),
        *(
            sum(freq for char, freq in char_freqs.items() if check(char))
            for check in (str.isalpha, str.isupper)
        ),
        -sum(freq * math.log2(freq) for freq in char_freqs.values()),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(char_counts[separator] for separator in " -./+"),
        char_counts["("] != char_counts[")"],
        value[0] == "0",
        bool(re.search(r"[0-9+][ ()./-]{0,2}\Z", left_context)),
        bool(re.match(r"[ ()./-]{0,2}[0-9]", right_context)),
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        bool(re.search(r"[=:] ?[\"']?\Z", left_context)),
        not preceding_words.isdisjoint(PII_KEYWORDS[span.kind]),
        not preceding_words.isdisjoint(NON_PII_KEYWORDS),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(extract_digits(value))
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return bool(
                re.fullmatch(
                    r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}", value
                )
            )
        case "secret":
            return value.startswith(("AKIA", "ghp_", "sk-", "sk_", "xox"))
        case "ip":
            try:
                return bool(ipaddress.ip_address(value.replace("[.]", ".")))
            except ValueError:
                return False
    return value[-2:].isalpha() if kind == "email" else value[0] in "+(0"
