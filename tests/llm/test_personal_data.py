"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from footfall.llm.personal_data import Recognizer, find_personal_data, redact
from footfall.llm.queries import CORE_PII_KINDS, personal_data_report
from footfall.runtime import create_local_dataframe
from tests.llm.support import collect_by_doc_id, make_documents

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts, **options):
    rows = collect_by_doc_id(
        find_personal_data(make_documents(spark, texts), **options)
    )
    return [rows[i].spans for i in range(len(texts))]


def test_core_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"0129@.+- ()_\né😀", "a", "a@b.c", "1.2.3.4", "256", "000000000001"]
    fragments += [CARD_NUMBER, "+1 (555) 555-0100", " order "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        f"1 {CARD_NUMBER}",
        "version 1.2.3.4",
    ]
    for text, spans in zip(texts, found(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in CORE_PII_KINDS
        ] == find_reference_spans(text), text


def test_non_core_pii_is_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay DE89370400440532013000.": ["iban"],
        "pay DE89370400440532013001.": [],
        "card 3782 822463 10005": ["amex"],
        "card 3782 822463 10006": [],
        "lot 378282246310005": [],
        "Phone: (555) 555-0100": ["tel"],
        "part 555-555-0100": [],
        "call about order 555-555-0100": [],
        "SSN 123-45-6789": ["ssn"],
        "SSN 000-45-6789": [],
        'API_KEY = "0123456789abcdef0123456789abcdef"': ["secret"],
        "monkey 0123456789abcdef0123456789abcdef": [],
        "token" + " " * 50 + "0123456789abcdef0123456789abcdef": [],
    }
    assert {
        text: [span.kind for span in spans]
        for text, spans in zip(cases, found(spark, list(cases)))
    } == cases


def test_context_words_adjust_score(spark):
    texts = [f"sample {CARD_NUMBER}", CARD_NUMBER, f"{CARD_NUMBER} is my Visa"]
    assert [span.score for (span,) in found(spark, texts)] == [0.6, 0.8, 1.0]
    assert list(map(len, found(spark, texts, threshold=0.9))) == [0, 0, 1]


def test_supports_custom_recognizers(spark):
    badge_recognizer = Recognizer("badge", "#[a-z]{3}", score=1, needs="#")
    assert [
        span[:3]
        for span in found(spark, ["é #abc a@b.c"], recognizers=[badge_recognizer])[0]
    ] == [("badge", 2, 6)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "﻿😀 a@b.c﻿ and 10.0.0.1.": "﻿😀 [EMAIL]﻿ and [IP].",
        "root@10.0.0.1 x": "[EMAIL] x",
        f"{CARD_NUMBER}+44 20 7946 0000": "[CARD][PHONE]",
        "nothing 12": "nothing 12",
        "": "",
        None: None,
    }
    rows = collect_by_doc_id(redact(make_documents(spark, cases)))
    assert [rows[i].text for i in range(len(cases))] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 100_000 + "c",
    ]
    texts.append("é x@y.z, " * 20_000)
    rows = collect_by_doc_id(redact(make_documents(spark, texts)))
    assert [len(rows[i].spans) for i in range(5)] == [1, 0, 0, 1, 20_000]
    assert rows[4].text == "é [EMAIL], " * 20_000


def test_handles_edge_case_inputs(spark):
    schema = "doc_id long, text string, SPANS int, value int, rule int"
    docs = create_local_dataframe(spark, [(None, "a@b.c", 1, 2, 3)] * 2, schema)
    result = redact(docs)
    assert result.columns == ["doc_id", "text", "value", "rule", "spans"]
    assert [row[:4] for row in result.collect()] == [(None, "[EMAIL]", 2, 3)] * 2
    assert redact(docs.limit(0)).collect() == []


def test_report_matches_reference_spans(spark, small_dir):
    rows = collect_by_doc_id(personal_data_report(spark, small_dir))
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans, row = find_reference_spans(doc["text"]), rows[doc["doc_id"]]
        serialized_spans = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in CORE_PII_KINDS] == [
            serialized_spans.count(f"{kind}:") for kind in CORE_PII_KINDS
        ]
