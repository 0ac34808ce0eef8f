"""Generate synthetic training sentences for use when no labelled data is available.

Half contain PII in formats that the strict patterns miss; half contain hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from varve.llm.pii_features import CONTEXT_KEYWORDS, TOP_LEVEL_DOMAINS
from varve.llm.pii_patterns import Span, extract_digits, passes_luhn

# Placeholders: # is a digit, N a digit from 2 to 9, L a Luhn check digit, B a byte in decimal,
# X a hexadecimal digit, D a day or month, Y a year, W a word and T a top-level domain.
_PII_TEMPLATES = {
    "email": "W [at] W [dot] T|W(at)W(dot)T|W.W at W dot T|W @ W.T|W[at]W.T|W##@W[.]T|W {at} W.W.T",
    "ip": "B[.]B[.]B[.]B|B.B.B[.]B|B dot B dot B dot B|B(.)B(.)B(.)B|2001:XXX::XXXX:XX|2aXX:XXX::X|"
    "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX|fe80::XXXX:XXff:feXX:XXXX",
    "card": "4###.####.####.###L|5###/####/####/###L|4###########L|4### #### #### ###L|"
    "5###-####-####-###L|37## ###### ####L|4##############L|6011###########L",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|+1 (N##) N##-####|"
    "0N# #######|0N##/######|01## ########|0N ## ## ## ##|0N.##.##.##.##|020 N### ####|"
    "00N# N## #######|(0N#) ### ## ##|+N# N## ####",
}
_NON_PII_TEMPLATES = (
    "Y-D-D|D.D.Y|D/D/Y|Y-D-D D:D:D|D:D:D|Y-Y|Y Y Y|N ### ###|N.###.###|N## ### ### ###|N#.######|"
    "978-#-###-#####-#|97N##########|N######|N########|1#########|1############|N###############|"
    "N###-####|N## N# N### N#|N# N# N# N# N# N# N#|N### N### N### N###|N.N#.N###.N#|"
    "N##.N##.N##.N##|XXXXXXXX#######XXXXXXXXX|W#########|XX:XX:XX:XX:XX:XX|"
    "W at W.W|W at W.T|W @ N.##|W::XXX"
)
_GENERATORS = {
    "#": lambda rng: rng.randrange(10),
    "N": lambda rng: rng.randrange(2, 10),
    "B": lambda rng: rng.randrange(256),
    "X": lambda rng: f"{rng.randrange(16):x}",
    "D": lambda rng: f"{rng.randrange(1, 13):02}",
    "Y": lambda rng: rng.randrange(1950, 2030),
    "W": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9))
    ),
    "T": lambda rng: rng.choice(TOP_LEVEL_DOMAINS),
}


def generate_synthetic_examples(
    count: int = 4_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` synthetic sentences, each with its labelled PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.5 else "harmless"
        value = _fill_template(
            rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES).split("|")), rng
        )
        keyword = (
            rng.choice(CONTEXT_KEYWORDS[kind].split()) if rng.random() < 0.5 else "W"
        )
        prefix = _fill_template(
            rng.choice([f"W W {keyword} ", f"W {keyword}: ", f"{keyword} W ", ""]), rng
        )
        suffixes = [
            " W W",
            ". W",
            ", W W",
            "",
            *([" D/D W", " ### W"] if kind == "card" else []),
        ]
        spans = (
            [Span(kind, len(prefix), len(prefix) + len(value))]
            if kind in _PII_TEMPLATES
            else []
        )
        yield prefix + value + _fill_template(rng.choice(suffixes), rng), spans


def _fill_template(template: str, rng: random.Random) -> str:
    text = re.sub("[#NBXDYWT]", lambda match: str(_GENERATORS[match[0]](rng)), template)
    candidates = (text.replace("L", digit) for digit in string.digits)
    return next(
        (value for value in candidates if passes_luhn(extract_digits(value))), text
    )
