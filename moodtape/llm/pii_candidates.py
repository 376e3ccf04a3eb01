"""Strict PII matching, candidate span generation, and feature extraction for scoring candidates.

Offsets are in code points, and end offsets are exclusive. Every pattern runs in linear time in the text length.
"""

import ipaddress
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import regex

STRICT_KINDS = ("email", "ip", "card", "phone")
# The first four are looser variants of the strict kinds: spelled out, IPv6, mistyped, national, or unseparated.
CANDIDATE_KINDS = ("mailbox", "host", "account", "telephone", "ssn", "iban", "secret")
KINDS = STRICT_KINDS + CANDIDATE_KINDS

# Publicly documented API key prefixes.
_API_KEY_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[opsu]_|glpat-|[ps]k[-_]|xox[abp]-"
# Text that does not match this pattern has no spans of any kind and can be skipped.
PII_PREFILTER_PATTERN = rf"[0-9@=:]|\b(?:{_API_KEY_PREFIX_PATTERN})|(?i:\bdot\b|[\[({{]at[\])}}]| at [^ .]+\.[^\s])"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def extract_digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(text: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    compact = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_dotted_quad(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


# A match that fails after its leading character run would fail from any position in that run, so (*SKIP) skips it.
_STRICT_MATCHERS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_dotted_quad),
    "card": (
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda text: 12 <= len(digits := extract_digits(text)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict format that pass its validator."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_MATCHERS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


_AT = r"(?:@| @ | at | ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| dot | ?[\[({]dot[\])}] ?)"
_SECRET_NAME_PATTERN = (
    r"""(?i)(?:pass(?:wor[dt]|wd)?|pwd|secret|token|key|bearer)["']? ?[=:] ?["'<]?"""
)
_CANDIDATE_GENERATORS = [
    (
        "mailbox",
        regex.compile(
            rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}})"
        ),
    ),
    (
        "host",
        regex.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4})(?!\w)"),
    ),
    (
        "secret",
        regex.compile(_SECRET_NAME_PATTERN + r"""([^\s"'<>,;=:]{6,}(?<![.!?])=*)"""),
    ),
    (
        "secret",
        regex.compile(
            rf"(?<![\w-])(?={_API_KEY_PREFIX_PATTERN}|[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{{16,}}+)"
        ),
    ),
]
_IBAN_PATTERN = regex.compile(r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{1,4}){3,8}")
_NUMBER_PATTERN = regex.compile(
    r"(?P<group>\+?(?:\([0-9]++\)|[0-9]++))(?:[ ./-]?(?P<group>\([0-9]++\)|[0-9]++))*+"
)
_DIGIT_COUNTS = {
    "telephone": range(7, 16),
    "account": range(12, 20),
    "ssn": range(9, 10),
}
_MAX_DIGIT_GROUPS = 7


def generate_candidate_spans(text: str) -> Iterator[Span]:
    """Yield possibly overlapping candidate spans, optimized for recall.

    In a run of digit groups, every contiguous subsequence with a plausible digit count is a candidate.
    """
    for kind, pattern in _CANDIDATE_GENERATORS:
        yield from (
            Span(kind, *match.span(1))
            for match in pattern.finditer(text, overlapped=True)
        )
    for match in _IBAN_PATTERN.finditer(text, overlapped=True):
        yield from (Span("iban", match.start(), end) for end in match.ends(1)[2:])
    for match in _NUMBER_PATTERN.finditer(text):
        groups = [
            (start, end, len(text[start:end].strip("+()")))
            for start, end in match.spans("group")
        ]
        for first_idx, (start, _, _) in enumerate(groups):
            n_digits = 0
            for n_groups, (_, end, group_size) in enumerate(
                groups[first_idx : first_idx + _MAX_DIGIT_GROUPS], 1
            ):
                n_digits += group_size
                yield from (
                    Span(kind, start, end)
                    for kind, counts in _DIGIT_COUNTS.items()
                    if n_digits in counts
                )
                if (
                    n_groups == 4
                    and n_digits <= 12
                    and text.count(".", start, end) == 3
                ):
                    yield Span("host", start, end)


# Keywords that indicate each PII kind, or a non-PII value ("harmless"), in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "mailbox": "contact correo courriel e-mail email mail reach write",
    "host": "address client host ip ipv6 server",
    "account": "amex card carte credit karte kreditkarte mastercard tarjeta visa",
    "telephone": "call cell fax handy mobile móvil phone portable tel telefon teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "secret": "bearer key pass passwd password passwort pwd secret token",
    "harmless": "build checksum commit ean invoice isbn item order price ref serial sha sku total tracking version",
}
_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words.split()
}
_CONTEXT_CHARS = 32
_VALIDATORS = {
    "mailbox": regex.compile(
        r"(?i)(?:\W|dot)(?:com|org|net|edu|gov|info|[a-z]{2})$"
    ).search,
    "host": _is_ip_address,
    "account": lambda text: passes_luhn(extract_digits(text)),
    "telephone": regex.compile(
        r"\+|\(?0[1-9]|(?:1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"
    ).match,
    "ssn": regex.compile(
        r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"
    ).fullmatch,
    "iban": lambda text: iban_remainder(text) == 1,
    "secret": regex.compile(_API_KEY_PREFIX_PATTERN).match,
}
_DATE_PATTERN = regex.compile(
    r"\b(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})\b"
)
_PARTS = regex.compile(r"[^\W_]+")
_LETTERS = regex.compile(r"e-mail|ipv6|[^\W\d_]+|\d+")


def span_features(text: str, span: Span) -> list[float]:
    """Return the format and context features of a candidate span."""
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    right_context = text[end : end + 2]
    part_lengths = [len(part) for part in _PARTS.findall(value)] or [0]
    digits = extract_digits(value)
    context_kinds = [
        _KIND_BY_KEYWORD.get(word)
        for word in reversed(_LETTERS.findall(left_context.lower()))
    ]
    return [
        *(kind == candidate_kind for candidate_kind in CANDIDATE_KINDS),
        bool(_VALIDATORS[kind](value)),
        bool(_DATE_PATTERN.search(value)),
        len(value),
        len(digits),
        int(digits[:1] or -1),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        sum(
            char.isdigit() != next_char.isdigit() for char, next_char in pairwise(value)
        ),
        len(part_lengths),
        min(part_lengths),
        max(part_lengths),
        part_lengths[0],
        part_lengths[-1],
        sum(separator in value for separator in " -./"),
        any(bracket in value for bracket in "([{"),
        *map(value.count, (" ", "-", ".", "+", "@")),
        _score_boundary_attachment(left_context[:-3:-1], value),
        _score_boundary_attachment(right_context, value),
        *(
            context_kinds.index(target) if target in context_kinds else _CONTEXT_CHARS
            for target in (kind, "harmless")
        ),
    ]


def _score_boundary_attachment(adjacent_chars: str, value: str) -> int:
    """Score from 0 to 4 how strongly two adjacent characters, nearest first, suggest a span is part of a longer value."""
    first_char, second_char = adjacent_chars.ljust(2)
    if first_char.isalnum():
        return 4
    if first_char in "./-:,_" and second_char.isalnum():
        return 3
    if first_char == " " and (second_char.isdigit() or second_char in "()"):
        return 1 + (" " in value)
    return 0
