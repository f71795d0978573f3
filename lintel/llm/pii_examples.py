"""Generate synthetic sentences with PII and hard negatives for training the default model.

All values are random. In format patterns, ``#`` is any digit, ``N`` is a non-zero digit and ``x``
is a hexadecimal digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

from lintel.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_KINDS,
    STREET_WORDS,
    Span,
    iban_remainder,
    is_card_number,
)

_PHONE_FORMATS = (
    *("+1 (###) ###-####", "+1-###-###-####", "+N# ## #### ####", "+N# # ## ## ## ##"),
    *(
        "+N# ### ######",
        "+N##########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
    ),
    *("0N ## ## ## ##", "0N# #### ####", "0N##/#######"),
)
_CARD_FORMATS = (
    "N##############",
    "###############",
    "N### #### #### ###",
    "N###-####-####-###",
)
_IPV6_FORMATS = (
    "2xxx:xxxx:xxx:xxxx:xxxx:xxxx:xx:xxxx",
    "2xxx:xxx::xxxx:xxxx",
    "fe80::xxxx:xxx:xxxx",
)
# These look like ordinary numbers, so they count as PII only after a context keyword.
_KEYWORD_REQUIRED_FORMATS = {
    "phone": ("N#########", "N##-####", "N## ### ###"),
    "national_id": ("N########",),
}
_HARD_NEGATIVE_FORMATS = (
    *(
        "################",
        "N###############",
        "N###########",
        "N#########",
        "N########",
        "N######",
    ),
    *(
        "978-#-###-#####-#",
        "N###-####-####-####",
        "N.#.##",
        "N#.#.#####.####",
        "N##.N##.9##.N##",
    ),
    *(
        "N ### ###",
        "N## ### ###",
        "N.###.###",
        "N#####.##",
        "0.########",
        "19##-20##",
        "N##-####",
    ),
    *(
        "N# N# N# N# N# N#",
        "N## N### N# N###",
        "20## 20## 20## 20##",
        "N#.## N#.## N#.##",
    ),
    *(
        "1#:3#:5#",
        "xx:xx:xx:xx:xx:xx",
        "DE## #### #### #### ####",
        "AB############### CD",
    ),
    *("lib@N.#.#", "pack@latest", "sale@N#.##", "meet at N.3#", "look at this.example"),
    *(
        "19## Wall Street",
        "20## Abbey Road",
        "N.# Hard Drive",
        "$N# Toll Road",
        "Radweg 20##",
    ),
)
_FILLER_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "in",
        "is",
        "for",
        "with",
        "on",
        "was",
        "my",
        "our",
        "please",
    ),
    *(
        "today",
        "report",
        "garden",
        "number",
        "und",
        "für",
        "avec",
        "été",
        "para",
        "año",
        "|",
    ),
)
_EMAIL_LOCAL_PARTS = (
    "ana",
    "li",
    "sam.lee",
    "j_doe",
    "kim42",
    "józef",
    "müller.77",
    "rené",
    "info",
    "a+b",
)
_STREET_NAMES = (
    "Oak",
    "Linden",
    "Mill",
    "Real",
    "Victor Hugo",
    "North Park",
    "San Juan",
)
_EMAIL_DOMAINS = (
    "example.com",
    "mail7.example.org",
    "example.net",
    "post.example.info",
)


def generate_synthetic_texts(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their labelled PII spans. Values may be adjacent."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            filler = rng.choices(_FILLER_WORDS, k=rng.choice([0, 2, 4, 5, 6, 8]))
            kind = rng.choice(PII_KINDS) if rng.random() < 0.55 else None
            value, keyword = (
                _generate_positive(kind, rng) if kind else _generate_hard_negative(rng)
            )
            if keyword:
                filler += [keyword + rng.choice(["", ":", " is", " number", " on"])]
            text += "".join(word + " " for word in filler)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n", "!! "])
        yield text, spans


def _generate_positive(kind: str, rng: Random) -> tuple[str, str]:
    """Return a PII value of the given kind and its preceding keyword, which may be empty."""
    keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    if kind == "birth_date":
        return _generate_date(rng), keyword
    if kind in _KEYWORD_REQUIRED_FORMATS and rng.random() < 0.25:
        return _fill(rng.choice(_KEYWORD_REQUIRED_FORMATS[kind]), rng), keyword
    return _value(kind, rng), keyword if rng.random() < 0.4 else ""


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    value = (
        _generate_date(rng)
        if rng.random() < 0.15
        else _fill(rng.choice(_HARD_NEGATIVE_FORMATS), rng)
    )
    return value, rng.choice(NEGATIVE_KEYWORDS) if rng.random() < 0.4 else ""


def _value(kind: str, rng: Random) -> str:
    match kind:
        case "email":
            obfuscations = [(" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot ")]
            at, dot = rng.choice([("@", ".")] * 3 + obfuscations)
            return (
                rng.choice(_EMAIL_LOCAL_PARTS)
                + at
                + rng.choice(_EMAIL_DOMAINS).replace(".", dot)
            )
        case "ip":
            ipv4 = ".".join(str(rng.randrange(256)) for _ in range(4))
            return ipv4 if rng.random() < 0.6 else _fill(rng.choice(_IPV6_FORMATS), rng)
        case "card":
            prefix = _fill(rng.choice([*_CARD_FORMATS, "3### ###### ####"]), rng)
            digits = "".join(filter(str.isdigit, prefix))
            return prefix + next(
                check_digit
                for check_digit in "0123456789"
                if is_card_number(digits + check_digit)
            )
        case "phone":
            return _fill(rng.choice(_PHONE_FORMATS), rng)
        case "national_id":
            return _fill("N##-##-####", rng)
        case "address":
            return _generate_address(rng)
    country, length = rng.choice([("DE", 18), ("FR", 23), ("ES", 20), ("BE", 12)])
    account_number = _fill("#" * length, rng)
    iban = f"{country}{98 - iban_remainder(f'{country}00{account_number}'):02}{account_number}"
    groups = [iban[start : start + 4] for start in range(0, len(iban), 4)]
    return rng.choice(["", " "]).join(groups)


def _generate_address(rng: Random) -> str:
    lang = rng.choice(list(STREET_WORDS))
    street_name = rng.choice(_STREET_NAMES)
    street_type = rng.choice(STREET_WORDS[lang])
    number = _fill(rng.choice(["N", "N#", "N#b", "N##", "N5##"]), rng)
    return {
        "en": f"{number} {street_name} {street_type}",
        "fr": f"{number}{rng.choice(['', ','])} {street_type} {rng.choice(['', 'de '])}{street_name}",
        "es": f"{street_type} {rng.choice(['', 'de la '])}{street_name}{rng.choice(['', ','])} {number}",
        "de": f"{street_name.split()[-1]}{street_type} {number}",
    }[lang]


def _generate_date(rng: Random) -> str:
    year = rng.randint(1930, 2025)
    month = rng.randint(1, 12)
    day = rng.randint(1, 28)
    formatted_dates = [
        f"{year}-{month:02}-{day:02}",
        f"{day:02}.{month:02}.{year}",
        f"{month}/{day}/{year}",
    ]
    return rng.choice(formatted_dates)


def _fill(pattern: str, rng: Random) -> str:
    charsets = {"#": "0123456789", "N": "123456789", "x": "0123456789abcdef"}
    return "".join(rng.choice(charsets.get(char, char)) for char in pattern)
