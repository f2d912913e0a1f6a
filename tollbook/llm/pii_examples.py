"""Synthetic labelled sentences for bootstrapping a PII detector until reviewed texts can be added.

All values are randomly generated. In a template, ``#`` is any digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal
digit, ``O`` an octet (0 to 255), ``W`` a word, and ``C`` a card's Luhn check digit.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tollbook.llm.pii_candidates import Span, passes_luhn

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W##@W#.example.org",
        "Wé@W.fr",
        "W @ W.net",
        "W [at] W [dot] com",
        "W(at)W.org",
        "W at W dot com",
    ],
    "ip": [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH:HHHH:H:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH",
        "fe80::HHH:HHHH:HHHH",
    ],
    "card": [
        "4##############C",
        "5##############C",
        "N##############C",
        "4### #### #### ###C",
        "5###-####-####-###C",
        "4###.####.####.###C",
        "37## ###### ####C",
    ],
    "phone": [
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "+44 ## #### ####",
        "+33 # ## ## ## ##",
        "+N#########",
        "+49 ## #######",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0# ## ## ## ##",
        "0## ### ####",
    ],
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ["N###############", "4### #### #### ####", "4###########C"],
    "phone": ["N##-####", "0#########", "N#########", "0##/#######", "N## ### ###"],
}
_NON_PII_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.19##",
    "1#/0N/20##",
    "20##-0N-2# 1#:3#:0#",
    "19##-20##",
    "1#:2#:3#",
    "HH:HH:HH:HH:HH:HH",
    "978-#-###-#####-#",
    "978##########",
    "N.#.N###.##",
    "N.##.#.#.#",
    "N.###.###.N##.###",
    "N ### ###",
    "N#####.##",
    "$N######",
    "N######",
    "1#########",
    "1############",
    "N###############",
    "N###############",
    "N#################",
    "## ## # ### ## # ## ###",
    "#### #### #### #### #### ####",
    "#.#### #.#### #.####",
    "#####-####",
    "HHHaN#######bHHHHHHHHHHHHHHHHHHH",
    '"N########aHHHHHHHHHHHHHH"',
    "HHHHf4##############Ce",
    "W @ N.##",
    "W::add",
]

_CUES = {
    "email": ["Email:", "write to", "contact", "courriel :"],
    "ip": ["IP", "from host", "client address", "login from"],
    "card": ["card number", "Visa", "credit card:", "Kreditkarte", "tarjeta"],
    "phone": ["Phone:", "call me on", "Tel.", "mobile", "fax", "téléphone", "Telefon"],
}
_NON_PII_CUES = [
    "order",
    "invoice no.",
    "ISBN",
    "serial",
    "version",
    "ref",
    "id",
    "total",
    "tracking",
    "section",
]
_UNITS = ["km", "bytes", "EUR", "people", "views"]

_PATTERN_GENERATORS: dict[str, Callable[[random.Random], object]] = {
    "#": lambda rng: rng.randint(0, 9),
    "N": lambda rng: rng.randint(2, 9),
    "H": lambda rng: rng.choice("0123456789abcdef"),
    "O": lambda rng: rng.randint(0, 255),
    "W": lambda rng: "".join(rng.choices("aeioubdgknrsvz", k=rng.randint(2, 8))),
}

_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def generate_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Deterministically generate ``count`` rows of ``text`` with labelled PII ``spans``."""
    sentences = [_generate_sentence(random.Random(seed)) for seed in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(sentences, _EXAMPLE_SCHEMA))


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, cue, value, unit = _generate_mention(rng)
        text += _fill_pattern(
            rng.choice(["", "W W ", "W W W, W W ", "W W W W W.\n"]), rng
        ) + (f"{cue} " if cue else "")
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += (
            value
            + (f" {unit}" if unit else "")
            + rng.choice([" ", " ", ". ", ", ", "! "])
        )
    return {"text": text, "spans": spans}


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Generate a random mention as (PII kind or None, preceding cue, value, trailing unit)."""

    def maybe_choose(choices: list[str]) -> str:
        return rng.choice(choices) if rng.random() < 0.3 else ""

    random_value = rng.random()
    if random_value < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        return (
            kind,
            maybe_choose(_CUES[kind]),
            _fill_pattern(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng),
            "",
        )
    kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    if random_value < 0.55:
        return (
            kind,
            rng.choice(_CUES[kind]),
            _fill_pattern(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
            "",
        )
    value = _fill_pattern(
        rng.choice(
            _AMBIGUOUS_TEMPLATES[kind] if random_value < 0.65 else _NON_PII_TEMPLATES
        ),
        rng,
    )
    digits = value.replace(" ", "")
    if len(digits) == 16 and digits.isdigit() and passes_luhn(digits):
        return "card", "", value, ""
    return None, maybe_choose(_NON_PII_CUES), value, maybe_choose(_UNITS)


def _fill_pattern(pattern: str, rng: random.Random) -> str:
    value = "".join(
        (
            str(_PATTERN_GENERATORS[symbol](rng))
            if symbol in _PATTERN_GENERATORS
            else symbol
        )
        for symbol in pattern
    )
    digits = "".join(filter(str.isdigit, value.partition("C")[0]))[-15:]
    return value.replace(
        "C",
        next(
            check_digit
            for check_digit in "0123456789"
            if passes_luhn(digits + check_digit)
        ),
    )
