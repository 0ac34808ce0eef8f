"""Extract format and context features from candidate spans for the PII classifier."""

from __future__ import annotations

import ipaddress
import re

from varve.llm.pii_patterns import PII_TYPES, Span, fits_a_byte, passes_luhn

# Keywords that typically precede each PII type, or non-PII numbers, in English, German, French
# and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach kontakt schreiben courriel écrire correo escriba",
    "ip": "ip ipv6 host server address client login adresse rechner serveur servidor dirección",
    "card": "card visa mastercard amex credit debit paid karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax dial telefon handy téléphone appelez teléfono llame",
    "harmless": "order invoice isbn version serial tracking ref sku total price id build part "
    "bestellung rechnung commande facture pedido factura",
}
# Common top-level domains.
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "de",
    "fr",
    "es",
    "uk",
)

_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 32
_DATE = re.compile(r"(19|20)\d\d([./-])\d\d?\2\d\d?\b|\d\d?([./-])\d\d?\3(19|20)\d\d\b")


def extract_span_features(text: str, span: Span) -> list[int]:
    value = text[span.start : span.end].lower()
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    right_context = text[span.end : span.end + 3]
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups]
    preceding_words = re.findall(r"\w+", left_context)
    return [
        *(span.kind == kind for kind in PII_TYPES),
        len(value),
        len(digits),
        len(digit_groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or 10),
        *(value.count(char) for char in " -./(:[@+"),
        value.count("dot"),
        passes_luhn(digits),
        all(map(fits_a_byte, digit_groups)),
        _is_ip_address(value),
        value.endswith(TOP_LEVEL_DOMAINS),
        _DATE.match(value) is not None,
        left_context[-1:].isalnum(),
        right_context[:1].isalnum(),
        any(map(str.isdigit, left_context[-3:])),
        any(map(str.isdigit, right_context)),
        *(
            not keywords.isdisjoint(preceding_words)
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
    ]


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
