"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.pii import find_pii, fit_pii_model
from shelfrank.llm.pii_candidates import LOOSE_GENERATORS, find_candidate_spans
from shelfrank.llm.pii_examples import generate_annotated_examples
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_docs,
    prose,
    with_clashing_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_well_formed_spans(text):
    """Return the expected base PII spans using reference regexes and validators."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_annotated_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ ()19😀\n",
        "x@y.z",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "0000000000256",
        "+1 (555) 010-9999",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ] + ["a@b.c_d@e.f"]
    for row in find_pii(make_docs(spark, enumerate(texts)), model).collect():
        assert [span[:3] for span in row.pii if span.is_base] == find_well_formed_spans(
            row.text
        )
        pii_offsets = {i for span in row.pii for i in range(span.start, span.end)}
        assert re.sub(r"\[[A-Z]+\]", "", row.redacted) == "".join(
            c for i, c in enumerate(row.text) if i not in pii_offsets
        )


def test_detects_additional_pii_from_format_and_context(spark, model):
    redactions = {
        "Ring me on (415) 555-0132 tonight": "Ring me on [PHONE] tonight",
        "Phone: 4155550132.": "Phone: [PHONE].",
        "Her SSN is 123-45-6789, he said": "Her SSN is [SSN], he said",
        "jo [at] example [dot] org": "[EMAIL]",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" now': 'set token = "[SECRET]" now',
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "She was born 12/03/1984 in town": "She was born [BIRTHDATE] in town",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "at +1 (826) 555-4081 192.168.100.204 now": "at [PHONE] [IP] now",
    }
    non_pii_texts = [
        "Your order 4155550132 has shipped",
        "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 for more",
        "It opened on 12/03/1984 at 10:30:15",
        "Licensed under the Apache License, Version 2.0.",
        "not valid: 4111111111111112 at all",
        prose(random.Random(0), 500),
    ]
    redactions |= {text: text for text in non_pii_texts}
    result = find_pii(
        table(spark, "text string", [(text,) for text in redactions]), model
    )
    assert dict(result.select("text", "redacted").collect()) == redactions


def test_generates_candidates_for_all_obfuscated_email_variants(spark):
    at_variants = [" at ", "[at]", " [at] ", "(at)", " (at) ", "[at)"]
    dot_variants = [".", " dot ", "[dot]", " [dot] ", "(dot)", " (dot) ", "(dot]"]
    texts = [f"jo{at}example{dot}org" for at in at_variants for dot in dot_variants]
    df = table(spark, "text string", [(text,) for text in texts])
    candidates = df.select(
        "text", find_candidate_spans(F.col("text"), LOOSE_GENERATORS)["value"]
    )
    assert dict(candidates.collect()) == {text: [text] for text in texts}


def test_redacts_emails_with_bracketed_dots_but_not_domain_names(spark, model):
    redactions = {
        "jo at example [dot] org": "[EMAIL]",
        "jo at example(dot)org": "[EMAIL]",
        "have a look at example.org": "have a look at example.org",
    }
    result = find_pii(
        table(spark, "text string", [(text,) for text in redactions]), model
    )
    assert dict(result.select("text", "redacted").collect()) == redactions


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    rows = find_pii(generate_annotated_examples(spark, 10_000), model).collect()[8000:]
    predicted, expected = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[name]}
        for name in ("pii", "spans")
    )
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


def test_handles_edge_case_rows_with_native_plan_and_no_shuffle(spark, model, tmp_path):
    pii_counts = {"1" * 300_000: 0, "a" * 300_000 + " @": 0, "x@y" + ".z" * 100_000: 1}
    pii_counts["mail a@b.cd or 10.0.0.1 " * 10_000] = 20_000
    rows = [*enumerate([*EDGE_CASE_TEXTS, *pii_counts]), (None, None), (0, None)]
    with_clashing_columns(
        make_docs(spark, rows), "spans", "base", "span", "pii"
    ).write.parquet(f"{tmp_path}/docs")
    result = find_pii(spark.read.parquet(f"{tmp_path}/docs"), model)
    assert_same_rows(
        result.selectExpr(
            "doc_id", "size(pii)", "redacted = coalesce(text, '')", "spans"
        ),
        [
            (doc_id, pii_counts.get(text, 0), not pii_counts.get(text), "mine")
            for doc_id, text in rows
        ],
    )
    assert_native_plan(result)
    assert "Exchange" not in get_physical_plan(result)
    assert find_pii(make_docs(spark, []), model).collect() == []


def test_untrained_model_redacts_only_base_spans(spark):
    untrained = fit_pii_model(generate_annotated_examples(spark, 0))
    result = find_pii(
        make_docs(spark, [(1, "call (415) 555-0132 or a@b.cd")]), untrained
    )
    assert result.first().redacted == "call (415) 555-0132 or [EMAIL]"
