"""Detect and redact personal data (PII) using built-in Spark functions, in one pass and without a shuffle.

A regex finds candidate spans, a validator such as a checksum filters them, and nearby context words
raise or lower their score. A span is reported if its score meets the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.functions.literals import Sql, literal
from footfall.llm.expressions import let, prefix_scan
from footfall.llm.frames import repartition_if_small, with_struct_fields
from footfall.operators.relational import with_columns

SCORE_THRESHOLD = 0.5
CONTEXT_WINDOW_CHARS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words indicating that a nearby number is probably not PII.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# UTF-32 is fixed-width, so substrings can be located by offset without scanning from the start of the text.
_UTF32_TEXT = "encode(text, 'UTF-32')"


def passes_luhn(digits: Sql) -> Sql:
    """Build the Luhn check for cards: with every second digit from the right doubled, the digit sum is 0 modulo 10."""
    doubled = "int(digit) * 2 - if(digit > '4', 9, 0)"
    terms = f"transform(split(reverse({digits}), ''), (digit, i) -> if(i % 2 = 0, int(digit), {doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def passes_mod97(iban: Sql) -> Sql:
    """Build the IBAN check: with the first four characters moved to the end and A-Z as 10-35, the value is 1 modulo 97."""
    rotated = f"split(concat(substring({iban}, 5), left({iban}, 4)), '')"
    next_remainder = "if(symbol <= '9', rest * 10 + int(symbol), rest * 100 + ascii(symbol) - ascii('A') + 10) % 97"
    return f"aggregate({rotated}, 0, (rest, symbol) -> {next_remainder}) = 1"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    Candidates are the leftmost non-overlapping matches of the Java regex ``pattern``. Those that fail
    ``validator``, a SQL predicate on ``value``, are dropped without retrying a shorter match. The rest get
    the base ``score``, boosted if a ``context`` word is nearby. ``needs`` is a prefilter: every valid match
    contains a character in the class ``[needs]``, so texts without one can be skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Sql = "true"
    needs: str = "0-9"


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long character runs.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=0.9,
    context=("contact", "correo", "courriel", "email", "mail"),
    needs="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    score=0.75,
    context=("address", "client", "host", "ip", "server"),
    validator="forall(split(value, '[.]'), part -> coalesce(try_cast(part as int) <= 255, false))",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    score=0.8,
    context=_CARD_CONTEXT_WORDS,
    validator=f"length({_DIGITS}) between 16 and 19 and {passes_luhn(_DIGITS)}",
)
INTERNATIONAL_PHONE = Recognizer(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    score=0.75,
    context=_PHONE_CONTEXT_WORDS,
    validator=f"length({_DIGITS}) between 8 and 15",
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|\x20[A-Z0-9]{4}(?:\x20(?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
    score=0.65,
    context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    validator=passes_mod97("replace(value, ' ', '')"),
)
# The patterns below are prone to false positives, so they need a context word to meet the threshold.
AMEX_CARD = Recognizer(
    "amex",
    r"\b3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}\b",
    score=0.45,
    context=_CARD_CONTEXT_WORDS,
    validator=passes_luhn(_DIGITS),
)
NATIONAL_PHONE = Recognizer(
    "tel",
    r"(?=[(0-9])(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
    score=0.3,
    context=_PHONE_CONTEXT_WORDS,
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    score=0.3,
    context=("social security", "ssn", "taxpayer"),
    validator="not value rlike '^(000|666|9)|-00-|-0000'",
)
SECRET = Recognizer(
    "secret",
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
    score=0.3,
    context=("apikey", "bearer", "key", "password", "secret", "token"),
    validator="value rlike '[0-9]' and value rlike '[A-Za-z]'",
)
RECOGNIZERS = (
    EMAIL,
    IP_ADDRESS,
    CARD,
    INTERNATIONAL_PHONE,
    IBAN,
    AMEX_CARD,
    NATIONAL_PHONE,
    SOCIAL_SECURITY_NUMBER,
    SECRET,
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``stop`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code points, and ``stop`` is exclusive. Spans are ordered by recognizer, then
    by start; spans of different kinds may overlap. Null or empty text yields no spans. Each row is
    scanned independently and in full, regardless of its length, id or duplicates.
    """

    def case_by_recognizer(build_expr: Callable[[Recognizer], Sql]) -> Sql:
        return (
            "case rule "
            + " ".join(
                f"when {i} then {build_expr(rec)}" for i, rec in enumerate(recognizers)
            )
            + " end"
        )

    score = let(
        f"round(least(1d, {case_by_recognizer(_score_in_context)} - if({_has_context_word(NEGATIVE_CONTEXT_WORDS)}, {NEGATIVE_CONTEXT_PENALTY}d, 0d)), 6)",
        nearby=f"concat_ws(' ', {_part(f'greatest(0, start - {CONTEXT_WINDOW_CHARS})', 'start')},"
        f" {_part('stops[i + 1]', f'stops[i + 1] + {CONTEXT_WINDOW_CHARS}')})",
    )
    span = let(
        f"named_struct('kind', {case_by_recognizer(lambda rec: literal(rec.kind))},"
        f" 'start', start, 'stop', stops[i + 1], 'score', {score})",
        start="stops[i + 1] - length(value)",
    )
    validated_spans = let(
        f"transform(found, (value, i) -> if({case_by_recognizer(lambda rec: rec.validator)}, {span}, null))",
        wide=_UTF32_TEXT,
        gaps=case_by_recognizer(lambda rec: f"split(text, {literal(rec.pattern)})"),
        stops=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        ),
    )
    recognizer_spans = let(
        f"if(size(found) = 0, array(), filter({validated_spans}, span -> span.score >= {literal(float(threshold))}))",
        found=case_by_recognizer(
            lambda rec: f"regexp_extract_all(text, {literal(rec.pattern)}, 0)"
        ),
    )
    prefilter_pattern = literal(
        "[" + "".join(dict.fromkeys(rec.needs for rec in recognizers)) + "]"
    )
    spans = f"flatten(transform(sequence(0, {len(recognizers) - 1}), rule -> {recognizer_spans}))"
    return with_struct_fields(
        repartition_if_small(docs),
        f"struct(if(text rlike {prefilter_pattern}, {spans}, array()))",
        ["spans"],
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Run :func:`find_personal_data` and replace each span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labelled with the first span's kind. Offsets in
    ``spans`` still refer to the original text. Text without spans, including null, is returned unchanged.
    """
    segment = f"concat({_part('reach[i]', 'span.start')}, '[', upper(span.kind), ']')"
    segments = (
        f"transform(ordered, (span, i) -> if(span.start < reach[i], '', {segment}))"
    )
    redacted = let(
        f"concat(concat_ws('', {segments}), {_part('element_at(reach, -1)', 'int(length(wide) div 4)')})",
        wide=_UTF32_TEXT,
        ordered="array_sort(spans, (one, other) -> one.start - other.start)",
        reach=prefix_scan("transform(ordered, span -> span.stop)", "greatest({}, {})"),
    )
    return with_columns(
        find_personal_data(docs, recognizers, threshold),
        text=f"if(size(spans) = 0, text, {redacted})",
    )


def _score_in_context(recognizer: Recognizer) -> Sql:
    return f"{recognizer.score}d + if({_has_context_word(recognizer.context)}, {CONTEXT_BOOST}d, 0d)"


def _has_context_word(words: Sequence[str]) -> Sql:
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    return f"nearby rlike {literal(pattern)}" if words else "false"


def _part(start: Sql, stop: Sql) -> Sql:
    """Slice the UTF-32 text ``wide`` by code point. A BOM is prepended because the decoder strips a leading one."""
    return f"decode(concat(x'0000FEFF', substring(wide, 4 * ({start}) + 1, 4 * (({stop}) - ({start})))), 'UTF-32')"
