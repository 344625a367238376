"""Generate labelled examples by inserting synthetic PII and hard negatives into passages of an unlabelled corpus.

All values are randomly generated and do not come from real people.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from karatline.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

# Template placeholders: each expands to a random character from its alphabet, and "*" to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}
_PII_TEMPLATES = {
    "email": [
        "*.*@*.com",
        "*é##@*.org",
        "* [at] * [dot] com",
        "*(at)*.net",
        "* at * dot org",
        "*.* @ *.de",
    ],
    "ip": [
        "1##.%#.#.1##",
        "%#[.]1##[.]%#[.]#",
        "2001:~~~:~~~~::~~~:~~~~",
        ":".join(["~~~~"] * 8),
        "fe80::~~~~:~~",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "37## ###### #####",
        "34" + "#" * 13,
    ],
    "phone": [
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%# #######",
        ),
        *("+%# %## ### ###", "+1 (###) %##-####", "+1-###-%##-####"),
    ],
    "ssn": ["%#1-%#-%###", "%#1 %# %###"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "GB00^^^^" + "#" * 14,
        "ES00" + " ####" * 5,
        "FR00" + "#" * 23,
    ],
    "secret": [
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "AKIA" + "^" * 16,
        "ghp_#" + "?" * 35,
        "sk-#" + "?" * 31,
        "#" + "?" * 23,
    ],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "19##-20##",
        "20##-0%-1# 1#:%#:%#",
        "1#:%#:%#",
        "20##0%1#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%## ### ### ###",
        "#.#######",
        "%####.####",
        "#.##############",
    ),
    *(
        "## ## # ### ## #",
        "19## 19## 20## 20## 20##",
        "### #### ## ##### #",
        "1%########",
        "1%###########",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "%#####%",
        "%.%##.9##.#",
        "^^##^^^^####",
        "^^## #### #### ##",
    ),
    *(
        "*-*-*-20##",
        "*_*_*_v#",
        "*/*/20##/*",
        "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
        "*@#.#.##",
        "* @ #.##",
    ),
]
# Negatives that can only be distinguished from PII by the preceding keyword.
_AMBIGUOUS_TEMPLATES = [
    "#" * 16,
    "#" * 14,
    "#" * 18,
    "#" * 9,
    "####-####-####",
    "###-#######",
    "~" * 32,
    "~" * 40,
    "~" * 64,
]
_PREFIX_TEMPLATES = ["{} ", "{}: ", "{} is ", "{}=", "{} no. ", '{} = "']


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield labelled passages with one word replaced by one to three synthetic values, about half of them PII."""
    rng = random.Random(seed)
    prefilter = re.compile(PREFILTER_PATTERN)
    contexts = [
        " ".join(word for word in passage.split(" ") if not prefilter.search(word))
        for passage in passages
    ]
    for _ in range(count):
        context = rng.choice(contexts or [""])
        start, end = rng.choice(
            [word.span() for word in re.finditer(r"\w+", context)] or [(0, 0)]
        )
        text, spans = context[:start], []
        for separator in ("", " ", " ")[: rng.choice((1, 1, 1, 2, 3))]:
            kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.5 else None
            value, keyword = (
                _generate_pii_value(kind, rng) if kind else _generate_non_pii_value(rng)
            )
            prefix = separator + (
                rng.choice(_PREFIX_TEMPLATES).format(keyword) if keyword else ""
            )
            if rng.random() < 0.15:
                prefix, value = prefix.upper(), value.upper()
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + '"' * prefix.endswith('"')
        yield text + context[end:], spans


def _fill_template(template: str, rng: random.Random) -> str:
    expanded = re.sub(
        r"\*",
        lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        template,
    )
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in expanded)


def _generate_pii_value(kind: str, rng: random.Random) -> tuple[str, str | None]:
    template = rng.choice(_PII_TEMPLATES[kind])
    value = _fill_template(template, rng)
    # A mistyped card number is nearly as sensitive as a valid one, so only some get a valid Luhn check digit.
    if kind == "card" and rng.random() < 0.6:
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value)[:-1] + digit)
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value, (
        rng.choice(PII_KEYWORDS[kind])
        if set(template) == {"~"} or rng.random() < 0.4
        else None
    )


def _generate_non_pii_value(rng: random.Random) -> tuple[str, str | None]:
    is_ambiguous = rng.random() < 0.25
    value = _fill_template(
        rng.choice(_AMBIGUOUS_TEMPLATES if is_ambiguous else _NON_PII_TEMPLATES), rng
    )
    return value, (
        rng.choice(NON_PII_KEYWORDS) if is_ambiguous or rng.random() < 0.2 else None
    )
