"""PII patterns: strict ones for definite matches, and loose ones for candidate generation.

All patterns run in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# If this prefilter doesn't match a text, no other pattern in this module can find PII in it.
PII_PREFILTER_PATTERN = (
    r"(?i)[0-9@]|::|[a-f]:[a-f]|[\[({]at[\])}]| at [^\s.]+(\.\S| ?[\[({]| dot )"
)

_AT = re.compile(r"@ ?|[\[({]at[\])}] ?| at ", re.IGNORECASE)
_LOCAL_PART = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+(?= ?\Z)")
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_LOOSE_DOMAIN = re.compile(
    rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}", re.IGNORECASE
)
_NUMBERS = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+")
_MAX_DIGIT_GROUPS = 6
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_DEFANGED_IP = re.compile(
    rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}"
)


class Span(NamedTuple):
    """A PII type and its half-open range [`start`, `end`) in code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fits_a_byte(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield each PII type's leftmost non-overlapping matches, dropping any that fail validation."""
    offset = 0
    for domain in _DOMAIN.finditer(text):
        start = offset + len(text[offset : domain.start()].rstrip(_LOCAL_PART_CHARS))
        offset = domain.start()
        if start < domain.start():
            offset = domain.end()
            yield Span("email", start, offset)
    for match in _IP.finditer(text):
        if all(map(fits_a_byte, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for loosely formatted or obfuscated PII. Spans may overlap."""
    for at_match in _AT.finditer(text):
        domain = _LOOSE_DOMAIN.match(text, at_match.end())
        if local_part := domain and _LOCAL_PART.search(
            text, max(0, at_match.start() - 65), at_match.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    for pattern in (_IPV6, _DEFANGED_IP):
        yield from (Span("ip", *match.span()) for match in pattern.finditer(text))
    for number_match in _NUMBERS.finditer(text):
        groups = number_match[0].split(" ")
        start = number_match.start()
        for idx, start_group in enumerate(groups):
            end, digit_count = start - 1, 0
            for group in (
                groups[idx : idx + _MAX_DIGIT_GROUPS]
                if extract_digits(start_group)
                else ()
            ):
                end += 1 + len(group)
                digit_count += (group_digit_count := len(extract_digits(group)))
                if group_digit_count and 7 <= digit_count <= 15:
                    yield Span("phone", start, end)
                if group_digit_count and 13 <= digit_count <= 19:
                    yield Span("card", start, end)
            start += len(start_group) + 1
