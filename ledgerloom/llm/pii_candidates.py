"""Candidate span generation and feature extraction for PII detection.

*Base* generators pair a strict pattern with a validator, and valid matches are always treated as PII. The other
generators favour recall over precision, so their spans overlap and include order numbers, dates and versions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.spans import find_matches
from ledgerloom.llm.text import let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date")


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII.

    ``sign`` names a pattern in ``PREFILTER_PATTERNS`` that every match contains, so texts without it are skipped.
    """

    kind: str
    sign: str
    pattern: str
    base_check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\[?\.\]?|\z)){4}\z"
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        return F.length(digits).between(12, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), is_valid)


def _passes_iban_check(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35 and expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.concat(F.substring(value, 5, 40), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


PREFILTER_PATTERNS = {
    "at": r"(?i)@|[\[(](?:at|dot)[\])]| dot ",
    "digit": "[0-9]",
    "colon": ":",
}

# A match may start only at the beginning of a run of its characters or at the end of the previous match, and
# quantifiers are possessive. This gives the same matches as the naive patterns, in linear time without deep recursion.
_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"{_LOCAL_PART_PATTERN}@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "at",
        rf"(?i){_LOCAL_PART_PATTERN}(?:(?: ?[\[(]at[\])] ?| @ ){_DOMAIN_LABEL_PATTERN}(?:(?:\.|{_OBFUSCATED_DOT_PATTERN}){_DOMAIN_LABEL_PATTERN})++"
        rf"|(?:@| at ){_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})++)",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        "colon",
        r"(?<![\w:])(?:[0-9a-fA-F]{1,4}+::?){2,7}[0-9a-fA-F]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4,6}){2,3})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])\+?(?:\([0-9]{2,5}\)|[0-9]{1,5})(?:[ ./-]?[0-9]{2,4}){2,5}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "digit", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z]{2}[0-9]{2}(?<!\w....)(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"(?<![0-9])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}(?:-[0-9]{2}){2})\b",
    ),
)

# Keywords that typically precede each kind of PII, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|host|client|login|logged",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|call|mobile|cell|fax",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren",
}
NON_PII_KEYWORDS = "order|invoice|serial|tracking|isbn|sku|part|ref|version|build|release|section|total|price|timestamp"


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate in ``texts`` (key, text): key, kind, start, end, ``is_base`` and all ``features``."""
    prefilter_flags = F.struct(
        *(
            F.col("text").rlike(pattern).alias(name)
            for name, pattern in PREFILTER_PATTERNS.items()
        )
    )
    flagged_texts = texts.select("key", "text", F.inline(F.array(prefilter_flags)))
    matches = find_matches(
        flagged_texts,
        [
            (generator.pattern, F.col(generator.sign))
            for generator in CANDIDATE_GENERATORS
        ],
    )

    is_base = F.lit(False)
    for pattern_no, generator in enumerate(CANDIDATE_GENERATORS):
        if generator.base_check:
            is_base = F.when(
                F.col("pattern_no") == pattern_no, generator.base_check(F.col("value"))
            ).otherwise(is_base)
    kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
        F.col("pattern_no")
    ]
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features().items()
    ]
    # The inline generator blocks predicate pushdown, so each feature is computed once however many trees use it.
    candidate_cols = F.inline(
        F.array(F.struct(is_base.alias("is_base"), *feature_cols))
    )
    return matches.withColumn("kind", kind).select(
        "key", "kind", "start", "end", candidate_cols
    )


def features() -> dict[str, Column]:
    """Return the named feature expressions for a candidate's kind, format and context."""
    kind, value, before, after = map(F.col, ("kind", "value", "before", "after"))

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b[^0-9\n]*\z")

    has_kind_keyword = F.coalesce(
        *(
            F.when(kind == name, is_preceded_by(keywords))
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    validators = {
        "card": _is_card_number,
        "iban": _passes_iban_check,
        "ip": _has_valid_octets,
    }
    return {
        **{f"is_{name}": kind == name for name in KINDS},
        "length": F.length(value),
        "digits": count_chars("0-9"),
        "letters": count_chars("A-Za-z"),
        "spaces": count_chars(" "),
        "dashes": count_chars("-"),
        "dots": count_chars("."),
        "colons": count_chars(":"),
        "brackets": count_chars(r"(\["),
        "first_character": F.ascii(value),
        "first_group": F.length(F.regexp_extract(value, r"\w+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), r"\w+", 0)),
        "passes_check": F.coalesce(
            *(
                F.when(kind == name, validate(value))
                for name, validate in validators.items()
            ),
            F.lit(False),
        ),
        "own_cue": has_kind_keyword,
        "other_cue": is_preceded_by(NON_PII_KEYWORDS),
        "continues_left": before.rlike(r"\w[./:-]?\z"),
        "continues_right": after.rlike(r"^[./:-]?\w"),
        "among_numbers": before.rlike(r"[0-9]\)? \z") | after.rlike("^ [0-9]"),
    }
