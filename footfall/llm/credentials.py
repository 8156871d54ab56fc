"""Detect secrets by linking the parts of a credential: an identifier, a secret and an endpoint.

Regex patterns generate candidates. A strong candidate, such as a long value assigned to ``password``, is always
reported. A weak one, such as a user name, a host or a high-entropy string, is reported only if a complementary part
is within the maximum distance and in the same scope: a paragraph or a config file section. Pairing uses a range join
with bins as wide as that distance, so candidates are compared only with nearby ones, however many a text contains.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import is_in, struct_of
from footfall.llm.batches import add_columns, map_chunks
from footfall.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    select_with_key,
    columns_except,
)
from footfall.operators.joins import hint_lookup_join, estimate_row_equivalents
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize, scratch_tables

# Maximum number of characters between two parts of the same credential.
MAX_PAIR_DISTANCE = 200

# Credential roles. A blob is a random-looking string that is not labelled as a secret, so it could be a checksum.
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BLOB = "blob"
COMPLEMENTARY_ROLES = ((IDENTIFIER, SECRET), (ENDPOINT, SECRET), (IDENTIFIER, BLOB))

# A blank line, section header, horizontal rule or code fence starts a new scope.
_SCOPE_BREAK_PATTERN = re.compile(
    r"\n[ \t]*(?=\r?\n|\[[\w .:/-]+\][ \t]*\r?\n|---|```)"
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)[$%<{]|(?:x+|\*+|\.+|changeme|example|false|none|null|password|true)\Z"
)
_CANDIDATE_SCHEMA = "id long, variant long, detector int, kind string, role string, strong boolean, scope int, start int, stop int"
_SPAN_FIELDS = "kind: string, start: int, stop: int"


@dataclass(frozen=True)
class Detector:
    """A regex rule that finds candidates of one ``kind`` and assigns them a ``role``.

    Candidates are the leftmost non-overlapping matches of ``pattern``, which must be valid in both Python and RE2
    and uses ASCII character classes and case folding. The ``span`` group is reported and ``accepts`` validates the
    ``value`` group; both default to the whole match. A rejected match is not retried with a shorter one.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pattern = re.compile(self.pattern, re.ASCII)
        span_group, value_group = (
            pattern.groupindex.get(name, 0) for name in ("span", "value")
        )
        return (
            match.span(span_group)
            for match in pattern.finditer(text)
            if self.accepts(match[value_group])
        )


def looks_random(value: str) -> bool:
    """Return whether a string has digits, both letter cases and at least four bits of entropy per character."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= 4 and all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )


def is_real_value(value: str) -> bool:
    return not _PLACEHOLDER_PATTERN.match(value)


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        strong=True,
        accepts=lambda value: len(value) >= 12,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", BLOB, "[0-9a-f]{16,}", strong=True),
    Detector(
        "pem",
        SECRET,
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*",
        strong=True,
    ),
    Detector("temporary", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|uid|account(?:_?name)?|client_?id){_ASSIGNMENT_PATTERN}(?P<span>[A-Za-z0-9_][\w.@+-]*)",
    ),
    Detector("login", IDENTIFIER, r"://(?P<span>[^\s:/@]+):[^\s/@]+@"),
    Detector(
        "password",
        SECRET,
        rf"""(?i:{_SECRET_NAME_PATTERN}|pwd|passphrase|(?:\b|_)pass){_ASSIGNMENT_PATTERN}(?P<span>(?P<value>[^\s"',;&]{{4,}}))""",
        accepts=is_real_value,
    ),
    Detector(
        "userinfo",
        SECRET,
        r"://[^\s:/@]*:(?P<span>(?P<value>[^\s/@]+))@",
        accepts=is_real_value,
    ),
    Detector("bearer", SECRET, r"\b(?:Bearer|Basic)\x20+(?P<span>[\w.~+/-]{16,}=*)"),
    Detector("opaque", BLOB, "[A-Za-z0-9+/_-]{30,}={0,2}", accepts=looks_random),
    Detector("url", ENDPOINT, rf"://(?:[^\s/@]*@)?(?P<span>{_HOST_PATTERN})"),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?P<span>{_HOST_PATTERN})(?:[^\w:.-]|$)",
    ),
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``stop``, ``role`` and ``partners`` of each finding in ``text``.

    Offsets are zero-based code points, and ``stop`` is exclusive. Spans are sorted by start, then by detector
    order. A span's partners are the nearest complementary part of each role, with ties going to the earlier one;
    overlapping parts are never partners. A weak candidate that overlaps a strong one is redundant and is dropped.

    Each text is scanned in full, and null or empty texts have no spans. All rows are preserved. Rows with a
    duplicate or null doc_id are evaluated on their own text, and parts are never linked across documents.
    """
    if max_distance < 1:
        raise ValueError("the reach must be at least one character")
    with scratch_tables(docs.sparkSession) as store:
        texts = with_columns(
            select_with_key(docs, "text"), text="make_valid_utf8(text)"
        )
        candidates = store(
            map_chunks(
                texts,
                partial(_find_candidates, detectors),
                _CANDIDATE_SCHEMA,
                chunk_bytes=8 << 20,
            ).distinct()
        )
        sorted_spans = "sort_array(collect_list(struct(start, detector, struct(kind, start, stop, role, partners) as span)))"
        spans_by_doc = materialize(
            aggregate_by(
                _link_candidates(candidates, max_distance),
                DOC_KEY_COLUMNS,
                spans=f"{sorted_spans}.span",
            )
        )
    rows = docs.select(
        *key_columns(docs), F.struct(*columns_except(docs, ["spans"])).alias("row")
    )
    empty_spans = f"cast(array() as array<struct<{_SPAN_FIELDS}, role: string, partners: array<struct<{_SPAN_FIELDS}>>>>)"
    rows = rows.join(
        hint_lookup_join(spans_by_doc, estimate_row_equivalents(spans_by_doc)),
        list(DOC_KEY_COLUMNS),
        "left",
    )
    return rows.selectExpr("row.*", f"coalesce(spans, {empty_spans}) as spans")


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Run :func:`find_secrets` and replace each span in ``text`` with a role placeholder, such as ``[SECRET]``.

    Overlapping spans are merged into one placeholder with the first span's role. Offsets in ``spans`` still refer
    to the original text. Null texts and valid UTF-8 texts without spans are returned unchanged.
    """
    annotated = find_secrets(docs, detectors, max_distance)
    return add_columns(
        annotated,
        _redact_batch,
        "text string",
        text=F.make_valid_utf8("text"),
        spans=F.col("spans"),
    )


def _redact_batch(batch: pa.RecordBatch) -> Sequence:
    return [
        list(map(_redact_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()))
    ]


def _redact_spans(text: str | None, spans: Sequence[dict]) -> str | None:
    segments, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            segments += text[offset : span["start"]], f"[{span['role'].upper()}]"
        offset = max(offset, span["stop"])
    return "".join([*segments, text[offset:]]) if spans else text


def _link_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Pair nearby candidates and return those to report, with their ``partners``."""
    join_keys = [*DOC_KEY_COLUMNS, "scope", "bin"]
    columns = candidates.columns
    # Index each candidate under every bin it overlaps, then probe every bin within max_distance of it.
    indexed = candidates.selectExpr(
        *DOC_KEY_COLUMNS,
        "scope",
        f"explode(sequence(start div {max_distance}, stop div {max_distance})) as bin",
        "struct(kind, start, stop, role, strong) as other",
    )
    probes = with_columns(
        candidates,
        bin=f"explode(sequence(start div {max_distance} - 1, stop div {max_distance} + 1))",
    )
    pairs = with_columns(
        probes.join(indexed.hint("merge"), join_keys),
        gap="greatest(other.start - stop, start - other.stop)",
    )

    role_pairs = [
        " ".join(roles) for pair in COMPLEMENTARY_ROLES for roles in (pair, pair[::-1])
    ]
    is_partner = (
        is_in("concat_ws(' ', role, other.role)", role_pairs)
        + f" and gap between 0 and {max_distance}"
    )
    by_role = aggregate_by(
        with_columns(pairs, other_role="other.role"),
        [*columns, "other_role"],
        is_covered="any(gap < 0 and other.strong)",
        nearest=f"min(if({is_partner}, struct(gap, other.start, other.stop, other.kind), null))",
    )
    partner = struct_of(kind="one.kind", start="one.start", stop="one.stop")
    partners = f"transform(sort_array(collect_list(nearest)), one -> {partner})"
    by_candidate = aggregate_by(
        by_role, columns, is_covered="any(is_covered)", partners=partners
    )
    return by_candidate.where("strong or (size(partners) > 0 and not is_covered)")


def _find_candidates(detectors: Sequence[Detector], batch: pa.RecordBatch) -> Sequence:
    """Prefilter texts with RE2 in linear time, then extract candidate offsets from the matching texts only."""
    batch = batch.filter(
        pc.match_substring_regex(batch["text"], _combine_patterns(detectors))
    )
    rows = batch.to_pylist()
    scope_breaks = {}
    candidates = []
    for detector_index, detector in enumerate(detectors):
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], detector.pattern)
        ).to_pylist():
            row = rows[row_index]
            if row_index not in scope_breaks:
                scope_breaks[row_index] = [
                    match.start()
                    for match in _SCOPE_BREAK_PATTERN.finditer(row["text"])
                ]
            metadata = (
                row["id"],
                row["variant"],
                detector_index,
                detector.kind,
                detector.role,
                detector.strong,
            )
            candidates += (
                (*metadata, bisect(scope_breaks[row_index], start), start, stop)
                for start, stop in detector.spans(row["text"])
            )
    return list(zip(*candidates)) or [[]] * len(_CANDIDATE_SCHEMA.split(","))


def _combine_patterns(detectors: Sequence[Detector]) -> str:
    return re.sub(
        r"\?P<\w+>", "?:", "|".join(f"(?:{detector.pattern})" for detector in detectors)
    )
