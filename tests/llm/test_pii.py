"""Test PII detection against a Python regex reference and on held-out sentences.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import pii_candidates, queries
from ledgerloom.llm.pii import (
    find_min_cost_threshold,
    find_pii,
    fit_pii_model,
    redact_pii,
)
from ledgerloom.llm.pii_examples import generate_synthetic_examples
from ledgerloom.llm.spans import find_matches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    sort_nulls_first,
    table,
)
from tests.support.tables import read_rows, collect_sorted_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_base_spans_match_regex_reference_and_are_always_retained(spark, model):
    rng = Random(0)
    alphabets = [
        ["a", "b.c", "@", "_", ".", "+1", " ", "\U0001f600"],
        ["1.", "255.", "256", "0007", ".", "25", " "],
        ["4242", "18", "0", " ", "-", "+", "(5)", "é"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(700)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.c_d@e.f"), *EDGE_CASE_ROWS]
    actual = find_pii(documents(spark, rows), model).collect()
    assert sort_nulls_first(row[:2] for row in actual) == sort_nulls_first(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )
    assert {span.kind for row in actual for span in row.base_spans} == set(
        REFERENCE_RULES
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in actual)


def test_model_detects_context_dependent_pii(spark, model):
    pii_by_template = {
        "You can call her on {} tonight.": "415-555-0134",
        "Her number, {}, is new.": "(415) 555-0134",
        "Patient SSN {} was admitted.": "219-09-9999",
        "Questions go to {} please": "jo.doe [at] example [dot] org",
        "Pay to {} by Friday.": "DE89 3704 0044 0532 0130 00",
        "She was born on {} in Graz.": "14/03/1984",
        "Seen from {} again": "2001:db8:85a3:0:0:8a2e:370:7334",
        "Both 9807915762804490 {} were tried.": "4242424242424242",
        "{}": "jo@example.org",
    }
    non_pii_texts = [
        "Your order 415-555-0134 has shipped.",
        "The report came out on 14/03/1984 at 12:30:45.",
        "Upgrade to version 10.2.4012.300 now.",
        "It cost 1 250 000 crowns in 1999.",
        "Row 9807915762804490 has the stamp 1700000000.",
    ]
    texts = [
        template.format(value) for template, value in pii_by_template.items()
    ] + non_pii_texts
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    redacted_df = redact_pii(docs, model, marker="{}")
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_nulls_first(
        [*enumerate([*pii_by_template, *non_pii_texts]), *EDGE_CASE_ROWS]
    )
    assert_columns_pass_through(redacted_df, docs)


def test_generators_find_same_spans_with_and_without_prefilter(spark):
    # Synthetic data. Each text holds one value, so it cannot pass a prefilter because of another value.
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " (At) "]
    dot_variants = [".", " dot ", " DOT ", " [dot] ", "(dot)", "[DOT] ", " (Dot]"]
    values = [f"jo{at}example{dot}org" for at in at_variants for dot in dot_variants]
    values += [
        "192.0.2.1",
        "192[.]0[.]2[.]1",
        "ab:cd::ef",
        "4242 4242 4242 4242",
        "+1 415 555 0134",
        "219-09-9999",
    ]
    values += ["DE89 3704 0044 0532 0130 00", "14/03/1984"]
    texts_df = table(spark, enumerate(values), "key bigint, text string")
    generators = pii_candidates.CANDIDATE_GENERATORS

    def find_spans(build_condition):
        matches_df = find_matches(
            texts_df,
            [
                (generator.pattern, build_condition(generator.sign))
                for generator in generators
            ],
        )
        return collect_sorted_tuples(matches_df, "pattern_no", "key", "start", "end")

    unfiltered_spans = find_spans(lambda prefilter: F.lit(True))
    assert {span[0] for span in unfiltered_spans} == set(range(len(generators)))
    assert (
        find_spans(
            lambda prefilter: F.col("text").rlike(
                pii_candidates.PREFILTER_PATTERNS[prefilter]
            )
        )
        == unfiltered_spans
    )


def test_redacts_obfuscated_email_with_plain_at_and_bracketed_dot(spark, model):
    # These email addresses are synthetic.
    texts = [
        "Write to john at example [dot] com today.",
        "Write to john at example(dot)com today.",
    ]
    redacted_df = redact_pii(documents(spark, enumerate(texts)), model, marker="#")
    assert collect_sorted_tuples(redacted_df, "text") == [("Write to # today.",)] * 2


def test_very_long_tokens_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "é jo@example.org" * 20_000,
    ]
    redacted_df = redact_pii(documents(spark, enumerate(texts)), model, marker="#")
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([*texts[:2], "#", "é #" * 20_000])
    )


def test_threshold_decreases_with_false_negative_cost():
    scores = np.array([0.1, 0.3, 0.4, 0.5, 0.9])
    labels = np.array([0.0, 1, 0, 0, 1])
    assert [
        find_min_cost_threshold(scores, labels, cost) for cost in (1, 5)
    ] == pytest.approx([0.7, 0.2], abs=0.01)


def test_empty_training_data_and_input(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, per_recipe=0))
    assert find_pii(documents(spark, []), untrained_model).isEmpty()
    assert collect_sorted_tuples(
        find_pii(documents(spark, [(1, "a@b.c 415-555-0134")]), untrained_model),
        "spans",
    ) == [([("email", 0, 5)],)]


def test_sample_report_counts_and_hashes_base_spans_without_flagging_clean_documents(
    spark, sample_dir
):
    report_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for document in read_rows(sample_dir, "documents"):
        serialized_spans, row = (
            ",".join("%s:%d:%d" % span for span in base_spans(document["text"])),
            report_by_id[document["doc_id"]],
        )
        assert row[1:6] == (
            *map(serialized_spans.count, REFERENCE_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert serialized_spans or not row.spans
