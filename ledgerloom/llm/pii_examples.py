"""Synthetic annotated sentences for bootstrapping a PII model until a team has its own labelled data.

All values are generated by randomly filling placeholders: ``#`` becomes a digit, ``^`` a digit from 2 to 9,
``%`` a hex digit and ``~`` a word. ``!`` becomes a card's Luhn check digit, and ``!!`` an IBAN's check digits.
"""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.frames import constant_table
from ledgerloom.llm.spans import SPANS_TYPE


class ExampleTemplate(NamedTuple):
    """Prefixes (``leads``) and value ``formats`` that combine into examples of ``kind``, or negatives if it is None."""

    kind: str | None
    leads: tuple[str, ...]
    formats: tuple[str, ...]


_NEUTRAL_PREFIXES = ("~ ~", "~, ~", "~.", "see", "it is", "and")
_BUSINESS_PREFIXES = (
    "order",
    "invoice no.",
    "serial:",
    "tracking number",
    "SKU",
    "part",
    "ref",
)
_PHONE_PREFIXES = ("call", "Phone:", "Tel.", "my mobile is", "fax", "Telefon")
_CARD_PREFIXES = ("card", "credit card number", "Visa:", "Karte", "tarjeta")
_DATE_FORMATS = ("1#/0^/19##", "2#.0^.19##", "19##-0^-1#", "^/1#/20##", "20##-0^-2#")
_TIME_FORMATS = ("20##-0^-1# 1#:3#:0#", "1#:2#:5#", "19##-20##")
_IPV6_FORMATS = (
    "2%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%",
    "2%%%:%%%::%%%%:%",
    "fe80::%%:%",
)
_PHONE_FORMATS = (
    "(^##) ^##-####",
    "^##-^##-####",
    "^##.^##.####",
    "1-^##-^##-####",
    "0^ ## ## ## ##",
    "0^# #### ####",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        (*_NEUTRAL_PREFIXES, "mail", "write to"),
        ("~.~@~.com", "~ [at] ~ [dot] org", "~(at)~.de", "~ @ ~.net"),
    ),
    ExampleTemplate(
        "email",
        ("email:", "contact", "reach me:", "~"),
        ("~ at ~ dot com", "~.~ at ~ dot ~ dot org"),
    ),
    ExampleTemplate(
        "ip",
        (*_NEUTRAL_PREFIXES, "IP", "client"),
        ("1##.^#.1#.^", "^#[.]1##[.]^[.]^#", "1##.^.^#[.]1##"),
    ),
    ExampleTemplate("ip", (*_NEUTRAL_PREFIXES, "host", "IPv6"), _IPV6_FORMATS),
    ExampleTemplate(
        "card",
        (*_NEUTRAL_PREFIXES, *_CARD_PREFIXES),
        ("4##############!", "5###.####.####.###!", "4###/####/####/###!"),
    ),
    ExampleTemplate(
        "card",
        (*_NEUTRAL_PREFIXES, *_CARD_PREFIXES, "^###############"),
        ("5##############!", "37## ###### ####!"),
    ),
    ExampleTemplate(
        "card",
        _CARD_PREFIXES,
        ("4### #### #### ####", "5###-####-####-####", "4###############"),
    ),
    ExampleTemplate("phone", (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES), _PHONE_FORMATS),
    ExampleTemplate(
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        (*_PHONE_FORMATS, "+^# ^# #### ####", "+^#/^##/######", "+^##########"),
    ),
    ExampleTemplate(
        "phone",
        _PHONE_PREFIXES,
        ("^#########", "^## ^## ####", "^##-####", "0^##/#######", "00^# ^## ### ###"),
    ),
    ExampleTemplate(
        "ssn",
        (*_NEUTRAL_PREFIXES, "SSN", "social security no."),
        ("^##-##-####", "0##-##-####", "1##-##-####"),
    ),
    ExampleTemplate(
        "ssn",
        ("SSN:", "social security number", "taxpayer id"),
        ("^########", "^## ## ####", "1########"),
    ),
    ExampleTemplate(
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN", "account"),
        ("DE!! #### #### #### #### ##", "GB!!BANK##############"),
    ),
    ExampleTemplate(
        "birth_date", ("born on", "DOB:", "date of birth", "geboren am"), _DATE_FORMATS
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "published", "due on", "since"),
        (*_DATE_FORMATS, *_TIME_FORMATS),
    ),
    ExampleTemplate(
        None,
        _BUSINESS_PREFIXES,
        (
            "^##-^##-####",
            "^##-##-####",
            "####-####-####-####",
            "^#########",
            "XK##############",
        ),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "timestamp"),
        ("################", "#############", "##########", "#########", "######"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "^###############"),
        ("################", "#### #### #### ####", "AB## #### #### ####"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "total", "price"),
        ("^ ### ###", "^#.###.###", "^###.##", "^# ^# ^# ^#", "#.##########"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "version", "build"),
        ("^.#.^###.^##", "1#.#.9##.^", "^.##.##", "^##.3##.##.7##"),
    ),
    ExampleTemplate(
        None,
        (*_NEUTRAL_PREFIXES, "ISBN"),
        ("978-#-###-#####-#", "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%", "~/######/~"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, per_recipe: int = 150
) -> DataFrame:
    """Generate ``per_recipe`` deterministic ``(text, spans)`` rows for each template."""
    rng = random.Random(0)
    sentences = [
        _generate_sentence(template, rng)
        for template in EXAMPLE_TEMPLATES
        for _ in range(per_recipe)
    ]
    return constant_table(spark, sentences, f"text string, spans {SPANS_TYPE}")


def _generate_sentence(template: ExampleTemplate, rng: random.Random) -> dict:
    prefix = _fill_template(f"~ {rng.choice(template.leads)} ", rng)
    value = _fill_template(rng.choice(template.formats), rng)
    spans = (
        [{"kind": template.kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if template.kind
        else []
    )
    return {
        "text": prefix
        + value
        + _fill_template(rng.choice(("", ".", ", ~", " ~ ~", "\n~")), rng),
        "spans": spans,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(
            {"#": string.digits, "^": string.digits[2:], "%": string.hexdigits[:16]}[
                match[0]
            ]
        )

    value = re.sub(r"[#^%~]", fill_placeholder, template)
    if "!!" in value:
        iban_digits = "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
        )
        return value.replace("!!", f"{98 - int(iban_digits) % 97:02d}")
    digits = map(int, reversed(re.findall("[0-9]", value)))
    luhn_sum = sum(
        sum(divmod(digit * (2 - index % 2), 10)) for index, digit in enumerate(digits)
    )
    return value.replace("!", str(-luhn_sum % 10))
