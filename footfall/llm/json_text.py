"""SQL expressions over raw JSON text, for input that Spark's parser would reject or round."""

from __future__ import annotations

from footfall.functions.literals import Sql, literal
from footfall.llm.expressions import let, prefix_scan

# Spark parses a number losslessly unless it has an exponent or exceeds the maximum decimal precision.
NONCANONICAL_NUMBER_PATTERN = "[0-9][eE][+-]?[0-9]|[0-9.]{39}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_ARRAY_PATTERN = r"(?s)\A\s*\[(.*)]\s*\z"
_TOKEN_PATTERN = literal(rf"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}|.")


def split_json_array(text: Sql) -> Sql:
    """Split a JSON array into the raw text of its items, valid or not. Return null if not enclosed in brackets."""
    depth_delta = "case when token in ('[', '{') then 1 when token in (']', '}') then -1 else 0 end"
    # JSON cannot contain a raw NUL, so it is a safe delimiter to substitute for top-level commas.
    delimited = "concat_ws('', transform(tokens, (token, i) -> if(token = ',' and depths[i] = 0, char(0), token)))"
    return let(
        f"if(size(tokens) = 0, null, split({delimited}, char(0)))",
        tokens=f"regexp_extract_all(regexp_extract({text}, {literal(_ARRAY_PATTERN)}), {_TOKEN_PATTERN}, 0)",
        depths=prefix_scan(f"transform(tokens, token -> {depth_delta})", "{} + {}"),
    )


def normalize_numbers(text: Sql) -> Sql:
    """Rewrite the numbers in JSON text to a canonical form and return a struct of ``text`` and ``is_exact``.

    ``is_exact`` is false if any number cannot be represented losslessly. Such numbers are quoted as strings.
    """
    decimal_string = "string(try_cast(token as decimal(38, 18)))"
    canonical_number = let(
        f"case when {_has_same_significant_digits('plain')} then if(plain rlike '[1-9]', plain, '0')"
        f" when {_has_same_significant_digits('to_json(try_parse_json(token))')} then token end",
        plain=decimal_string,
    )
    is_noncanonical = f"not startswith(token, '\"') and token rlike {literal(NONCANONICAL_NUMBER_PATTERN)}"
    normalized_text = "concat_ws('', transform(spelled, (token, i) -> coalesce(token, concat('\"', tokens[i], '\"'))))"
    normalized_struct = let(
        f"named_struct('text', {normalized_text}, 'is_exact', forall(spelled, token -> token is not null))",
        tokens=f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 0)",
        spelled=f"transform(tokens, token -> if({is_noncanonical}, {canonical_number}, token))",
    )
    return f"if({text} rlike {literal(NONCANONICAL_NUMBER_PATTERN)}, {normalized_struct}, named_struct('text', {text}, 'is_exact', true))"


def _has_same_significant_digits(number: Sql) -> Sql:
    """Check whether ``number`` has the same significant digits as the SQL variable ``token``."""
    digits_template = "trim(both '0' from regexp_replace({}, '[eE].*|[.-]', ''))"
    return f"{digits_template.format(number)} = {digits_template.format('token')}"
