"""Rule-based PII detection, candidate generation and feature extraction for a single text."""

from __future__ import annotations

import ipaddress
import re
from collections import deque
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# Context keywords that indicate each PII kind, and negative ones that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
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
    "national_id": ("ssn", "security", "insurance", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "address": (
        "address",
        "lives",
        "ship",
        "adresse",
        "wohnt",
        "habite",
        "dirección",
        "vive",
    ),
}
NEGATIVE_KEYWORDS = (
    *("order", "invoice", "tracking", "serial", "isbn", "sku", "item", "part", "ref"),
    *("version", "build", "release", "total", "price", "page", "published", "updated"),
)

_CONTEXT_CHARS = 48
_MAX_DIGIT_GROUPS = 7
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_MATCH_RE = re.compile(_EMAIL_PATTERN)
# The negative lookbehind stops the search from restarting at every character of a long run.
_EMAIL_SEARCH_RE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN)
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS_RE = re.compile(r"[0-9]+")
_WORD_RE = re.compile(r"[^\W\d_]+")
_DIGIT_SEPARATOR_RE = re.compile(r"\)?[ ./-]?\(?| - ")
_LOOSE_EMAIL_RE = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+")
_OBFUSCATED_EMAIL_MARKERS = ("at]", "at)", "AT]", "AT)", " dot ", " DOT ")
_OBFUSCATED_EMAIL_RE = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
    r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    re.IGNORECASE,
)
_IPV6_CANDIDATE_RE = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?!\w)"
)
_IBAN_RE = re.compile(r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
_IBAN_GROUP_RE = re.compile(r"[A-Z0-9]+")

# Street types in English, French, Spanish and German.
STREET_WORDS = {
    "en": (
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Lane",
        "Boulevard",
        "Blvd",
        "Drive",
    ),
    "fr": ("rue", "avenue", "boulevard", "chemin", "impasse", "allée"),
    "es": ("Calle", "Avenida", "Plaza", "Paseo", "Camino"),
    "de": ("straße", "strasse", "str.", "weg", "gasse", "allee", "platz"),
}
_STREET_PATTERNS = {
    lang: f"(?:{'|'.join(map(re.escape, words))})"
    for lang, words in STREET_WORDS.items()
}
_PROPER_NOUN_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_STREET_NAME_PATTERN = (
    rf"(?: (?:de|du|des|del|la|las|los)){{0,2}}(?: {_PROPER_NOUN_PATTERN}){{1,3}}"
)
_HOUSE_NUMBER_RE = re.compile(r"[0-9](?<!\w\w)[0-9]{0,4}[a-dA-D]?(?!\w)")
_STREET_AFTER_NUMBER_RE = re.compile(
    rf"(?:(?: {_PROPER_NOUN_PATTERN}){{1,3}} {_STREET_PATTERNS['en']}|,? {_STREET_PATTERNS['fr']}{_STREET_NAME_PATTERN})(?!\w)"
)
_STREET_BEFORE_NUMBER_RE = re.compile(
    rf"(?<!\w)(?:{_STREET_PATTERNS['es']}{_STREET_NAME_PATTERN},?|{_PROPER_NOUN_PATTERN}{_STREET_PATTERNS['de']}) \Z"
)


def find_base_spans(text: str) -> list[Span]:
    """Return spans with an unambiguous PII format, leftmost and non-overlapping within each kind.

    Covers ASCII email addresses, IPv4 addresses, Luhn-valid card numbers of 12 to 19 digits, and
    international phone numbers of 9 to 15 digits. A match that fails validation is not retried.
    """
    matches = [("email", match) for match in _find_emails(text)] if "@" in text else []
    if _has_digit(text):
        matches += [
            ("ip", m)
            for m in _IPV4_RE.finditer(text)
            if _are_valid_octets(m[0].split("."))
        ]
        matches += [
            ("card", m)
            for m in _CARD_RE.finditer(text)
            if is_card_number(_extract_digits(m[0]))
        ]
        matches += [
            ("phone", m)
            for m in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(m[0])) <= 15
        ]
    return [(kind, *match.span()) for kind, match in matches]


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. They may overlap, and most are false positives."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _LOOSE_EMAIL_RE.finditer(text)
        )
    if any(marker in text for marker in _OBFUSCATED_EMAIL_MARKERS):
        yield from (
            ("email", *match.span()) for match in _OBFUSCATED_EMAIL_RE.finditer(text)
        )
    if not _has_digit(text):
        return
    yield from _find_numeric_candidates(text)
    yield from _find_street_addresses(text)
    if text.count(":") > 1:
        yield from (
            ("ip", *match.span()) for match in _IPV6_CANDIDATE_RE.finditer(text)
        )
    for match in _IBAN_RE.finditer(text):
        ends = [group.end() for group in _IBAN_GROUP_RE.finditer(text, *match.span(1))]
        yield from (
            ("iban", match.start(), end) for end in ends if end - match.start() >= 15
        )


def features(text: str, span: Span) -> list[int]:
    """Return a candidate's feature vector, covering its kind, format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    digit_groups = _DIGITS_RE.findall(value)
    group_lengths = [len(group) for group in digit_groups] or [0]
    preceding_words = _WORD_RE.findall(left_context.lower())[::-1]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        _passes_validation(kind, value, digit_groups),
        len(value) // 2,
        sum(group_lengths),
        len(digit_groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(char) for char in " -./:()[@"),
        *(value.startswith(char) for char in "+0"),
        _boundary_attachment_score(left_context[:-3:-1]),
        _boundary_attachment_score(text[end : end + 2]),
        len(_extract_digits(left_context[-12:])),
        _keyword_distance(preceding_words, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(preceding_words, NEGATIVE_KEYWORDS),
    ]


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL_MATCH_RE.match(text, end) or _EMAIL_SEARCH_RE.search(
        text, end
    ):
        yield match
        end = match.end()


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups once per PII kind that its digit count allows."""
    window: deque[re.Match] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for last_group in _DIGITS_RE.finditer(text):
        if window and not _DIGIT_SEPARATOR_RE.fullmatch(
            text, window[-1].end(), last_group.start()
        ):
            window.clear()
        window.append(last_group)
        num_digits = 0
        for num_groups, first_group in enumerate(reversed(window), start=1):
            start = first_group.start()
            end = last_group.end()
            num_digits = num_digits + len(first_group[0])
            if 7 <= num_digits <= 15:
                yield "phone", start - text.endswith(("+", "("), 0, start), end
            if 12 <= num_digits <= 19:
                yield "card", start, end
            if num_digits == 9:
                yield "national_id", start, end
            if num_groups == 3 and 6 <= num_digits <= 8:
                yield "birth_date", start, end
            if (
                num_groups == 4
                and num_digits <= 12
                and text.count(".", start, end) == 3
            ):
                yield "ip", start, end


def _find_street_addresses(text: str) -> Iterator[Span]:
    """Yield a span for each house number that is followed or preceded by a street name."""
    for number in _HOUSE_NUMBER_RE.finditer(text):
        start, end = number.span()
        if street := _STREET_AFTER_NUMBER_RE.match(text, end):
            yield "address", start, street.end()
        if street := _STREET_BEFORE_NUMBER_RE.search(
            text, max(start - _CONTEXT_CHARS, 0), start
        ):
            yield "address", street.start(), end


def _passes_validation(kind: str, value: str, digit_groups: list[str]) -> bool:
    """Return whether a value passes the checksum, range or format check for its kind."""
    match kind:
        case "email":
            tld = re.split(r"[. \])@]", value[-16:])[-1]
            return tld.isalpha() and tld.isascii() and 2 <= len(tld) <= 4
        case "ip":
            return _is_ipv6(value) if ":" in value else _are_valid_octets(digit_groups)
        case "card":
            return is_card_number("".join(digit_groups))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "birth_date":
            month, day, year = sorted(map(int, digit_groups))
            return 1 <= month <= 12 and day <= 31 and 1900 <= year <= 2100
        case "address":
            return not 1900 <= int(digit_groups[0]) <= 2100
    return value.count("(") == value.count(")")


def _boundary_attachment_score(adjacent_chars: str) -> int:
    """Score how strongly two adjacent characters, nearest first, suggest a span is a fragment."""
    if adjacent_chars[:1].isalnum():
        return 4
    if adjacent_chars[1:].isdigit():
        return 2 if adjacent_chars[0].isspace() else 3
    return int(adjacent_chars[:1] in ("+", "(", "$", "#", "/", "_", "-"))


def _keyword_distance(words: list[str], keywords: tuple[str, ...]) -> int:
    """Return the number of words between a span and the nearest keyword, capped at 4."""
    return next((index for index, word in enumerate(words[:4]) if word in keywords), 4)


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_RE.findall(value))


def _are_valid_octets(digit_groups: list[str]) -> bool:
    return all(
        len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255 for group in digit_groups
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
