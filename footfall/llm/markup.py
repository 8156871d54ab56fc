"""Tokenize HTML into a stream of tags and text. Accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

# Block-level elements, which a browser renders separately from the surrounding text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TAG_SUFFIX_PATTERN = rf"(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}"
_TOKEN_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_NON_CONTENT_TAGS)}){_TAG_SUFFIX_PATTERN}(?:(?<=/)>|>?(.*?)(?:</\1{_TAG_SUFFIX_PATTERN}>?|\Z))"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INCOMPLETE_MARKUP_RE = re.compile(r"(?:<|&#?\w*)\Z")
_UNCLOSED_QUOTE_RE = re.compile(r"""=\s*(?:"[^"]*|'[^']*)\Z""")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each lowercased tag (``/p`` for an end tag), its raw attributes, and the raw text that follows it.

    Comments and the start of the page have an empty tag. A non-content element such as a script or the title
    is a single token, with its content in place of its attributes.
    """
    parts = iter(_TOKEN_RE.split(html))
    yield "", "", next(parts)
    for non_content_tag, content, tag, attributes, text in zip(
        parts, parts, parts, parts, parts
    ):
        yield (tag or non_content_tag or "").lower(), attributes or content or "", text


def realign_chunks(chunks: Iterable[str]) -> Iterator[str]:
    """Shift a page's chunk boundaries so that none falls inside a tag, script or character reference."""
    buffer = ""
    for chunk in chunks:
        if prefix_length := _stable_prefix_length(buffer):
            yield buffer[:prefix_length]
        buffer = buffer[prefix_length:] + chunk
    yield buffer


def parse_attributes(raw: str) -> dict[str, str]:
    """Return decoded attribute values keyed by lowercase name. Duplicate attributes keep their first value."""
    return {
        name.lower(): decode_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE_RE.findall(raw))
    }


def normalize_text(raw: str) -> str:
    """Decode character references, collapse each run of whitespace to one space, and trim."""
    return collapse_whitespace(decode_entities(raw))


def collapse_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def decode_entities(raw: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight significant digits, which is already beyond the Unicode range,
    because Python refuses to parse integers with thousands of digits.
    """
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw)) if "&" in raw else raw


def _stable_prefix_length(html: str) -> int:
    """Return the length of the prefix that parses the same regardless of any input that follows."""
    unclosed_quote = _UNCLOSED_QUOTE_RE.search(html)
    stop = 0
    for token in _TOKEN_RE.finditer(html):
        start, stop = token.span()
        if unclosed_quote and unclosed_quote.start() < start:
            unclosed_quote = _UNCLOSED_QUOTE_RE.search(html, start)
        if stop == len(html) or (unclosed_quote and unclosed_quote.start() < stop):
            return start
    incomplete_markup = _INCOMPLETE_MARKUP_RE.search(html, stop)
    return incomplete_markup.start() if incomplete_markup else len(html)
