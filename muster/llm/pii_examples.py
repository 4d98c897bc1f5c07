"""Synthetic PII training data for teams without annotated texts. All names and numbers are randomly generated.

PII values and hard negatives (non-PII look-alikes) are placed among filler words, with or without a preceding cue.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.llm.pii_candidates import PII_KINDS, iban_remainder, passes_luhn

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Template placeholders: # is a digit, N a digit from 2 to 8, O a number up to 255, H a hexadecimal group, Y a year,
# M a month or an hour, W a word and T a top-level domain. The None key holds the hard negatives.
_VALUE_TEMPLATES = {
    "email": (
        "W.W@W.T",
        "W##@W.W.T",
        "Wé@W.T",
        "W@Wü.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W[at]W.T",
        "W at W dot T",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "2001:H:H:H:H:H:H:H", "2001:H::H:H", "fe80::H:H:H:H"),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-N##-N##-####",
        "+1 (N##) N##-####",
        "+N# N# #### ####",
        "+N# N## #######",
        "+N##########",
        "0N# #### ####",
        "0N### ######",
        "0N#/#######",
        "0N ## ## ## ##",
        "(0N#) #### ####",
    ),
    "ssn": ("N##-N#-N###", "N##-N#-N###", "N## N# N###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "DE00##################",
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
    ),
    None: (
        "Y-M-M",
        "M.M.Y",
        "M/M/Y",
        "Y-M-M M:M:M",
        "M:M:M",
        "Y-Y",
        "Y Y Y",
        "(Y) ###-###",
        "N ### ###",
        "N#.###.###",
        "N## ### ###",
        "N####.##",
        "#.########",
        "N#.######",
        "N######",
        "N########",
        "1#########",
        "N###########",
        "978-#-###-#####-#",
        "N.#.#####.###",
        "N#.#.N###.##",
        "O O O O O O",
        "N## N## N## N##",
        "N###-####",
        "HHHHHHHH",
        "HH-H-H-H-HHH",
        "W::W",
        "W at W.W",
        "W at W.T",
        "AB## #### #### #### ####",
        "N/#/Y ##",
        "N####-####",
    ),
}

# Ambiguous templates, where only the preceding cue phrase determines whether the value is PII.
_CUE_DEPENDENT_TEMPLATES = {
    "phone": ("N##-####", "N#########", "N## ### ###"),
    "ssn": ("N##N#N###",),
    None: ("N##-N##-####", "N##-N#-N###", "N##-####", "0N########"),
}

_CUE_PHRASES = {
    "email": ("email", "E-Mail:", "contact", "write to", "reach me at"),
    "ip": ("IP", "from host", "server", "client address", "last login from"),
    "card": ("card", "Visa", "card number:", "pay with", "tarjeta"),
    "phone": (
        "phone:",
        "Tel.",
        "call",
        "call me on",
        "mobile",
        "fax",
        "Telefon",
        "my phone number is",
    ),
    "ssn": ("SSN", "SSN:", "social security number", "social security number is"),
    "iban": ("IBAN", "account", "transfer to", "Konto"),
    None: (
        "order",
        "order number",
        "invoice no.",
        "ISBN",
        "version",
        "serial",
        "tracking",
        "total",
        "part",
        "ref",
        "#",
    ),
}

_EXAMPLES_PER_TASK = 4000


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _random_value(rng: Random, kind: str | None, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.randint(2, 8),
        "O": lambda: rng.randint(1, 255),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "Y": lambda: rng.randint(1950, 2030),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(("com", "org", "net", "de", "fr")),
    }
    value = "".join(
        str(generators[symbol]()) if symbol in generators else symbol
        for symbol in template
    )
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def generate_example(seed: int) -> dict:
    """Generate a text containing one to three values, annotated with the spans of those that are PII."""
    rng = Random(seed)
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*PII_KINDS, "phone", "phone", *[None] * 6])
        templates = _VALUE_TEMPLATES[kind]
        text += "".join(f"{_random_word(rng)} " for _ in range(rng.randint(0, 6)))
        if rng.random() < 0.5:
            text += f"{rng.choice(_CUE_PHRASES[kind])} "
            templates += 2 * _CUE_DEPENDENT_TEMPLATES.get(kind, ())
        value = _random_value(rng, kind, rng.choice(templates))
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        expiry = (
            _random_value(rng, None, " M/M")
            if kind == "card" and rng.random() < 0.3
            else ""
        )
        text += (
            value
            + expiry
            + rng.choice((" ", " ", ", ", ". ", "\n"))
            + f"{_random_word(rng)} "
        )
    return {"text": text, "spans": spans}


def generate_examples(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``count`` annotated texts in the schema that ``train_pii_detector`` expects."""
    schema = to_arrow_schema(StructType.fromDDL(ANNOTATED_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_example(seed) for seed in batch["id"].to_pylist()], schema
            )

    seeds_df = spark.range(
        first_seed, first_seed + count, numPartitions=1 + count // _EXAMPLES_PER_TASK
    )
    return seeds_df.mapInArrow(generate_batches, ANNOTATED_SCHEMA)
