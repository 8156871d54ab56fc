"""JSON Schema validation, implemented as SQL expressions over Spark's variant type."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import getitem
from typing import Any, NamedTuple

from footfall.functions.literals import Sql, array_of, is_in, literal
from footfall.llm.expressions import let
from footfall.llm.json_text import NONCANONICAL_NUMBER_PATTERN, normalize_numbers

Schema = Mapping[str, Any]

_NODE_AS_NUMBER = "try_cast(node as double)"
_NODE_AS_STRING = "cast(node as string)"
_NODE_AS_ARRAY = "cast(node as array<variant>)"
_DISTINCT_ITEMS = f"array_distinct(transform({_NODE_AS_ARRAY}, item -> to_json(item)))"
_IS_NUMBER = "kind rlike '^(BIGINT|DECIMAL|DOUBLE)'"
_TYPE_CHECKS = {
    "null": "kind = 'VOID'",
    "boolean": "kind = 'BOOLEAN'",
    "integer": f"({_IS_NUMBER} and {_NODE_AS_NUMBER} = rint({_NODE_AS_NUMBER}))",
    "number": _IS_NUMBER,
    "string": "kind = 'STRING'",
    "array": "startswith(kind, 'ARRAY')",
    "object": "startswith(kind, 'OBJECT')",
}
# Maps each constraint keyword to the JSON type it applies to and a template for its violation condition.
_LIMIT_CHECKS = {
    "minimum": ("number", f"{_NODE_AS_NUMBER} < {{}}"),
    "maximum": ("number", f"{_NODE_AS_NUMBER} > {{}}"),
    "exclusiveMinimum": ("number", f"{_NODE_AS_NUMBER} <= {{}}"),
    "exclusiveMaximum": ("number", f"{_NODE_AS_NUMBER} >= {{}}"),
    "minLength": ("string", f"length({_NODE_AS_STRING}) < {{}}"),
    "maxLength": ("string", f"length({_NODE_AS_STRING}) > {{}}"),
    "pattern": ("string", f"not {_NODE_AS_STRING} rlike {{}}"),
    "minItems": ("array", f"size({_NODE_AS_ARRAY}) < {{}}"),
    "maxItems": ("array", f"size({_NODE_AS_ARRAY}) > {{}}"),
    "uniqueItems": (
        "array",
        f"{{}} and size({_DISTINCT_ITEMS}) < size({_NODE_AS_ARRAY})",
    ),
}
_STRUCTURE_KEYWORDS = (
    "type",
    "enum",
    "const",
    "items",
    "properties",
    "required",
    "additionalProperties",
)
_COMPOSITION_KEYWORDS = (
    "$ref",
    "$defs",
    "definitions",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
)
_ANNOTATION_KEYWORDS = (
    "$comment",
    "$schema",
    "default",
    "deprecated",
    "description",
    "examples",
    "format",
    "title",
)
NO_ERRORS = "cast(array() as array<string>)"


class _ValidationContext(NamedTuple):
    """Validation state: the ``root`` schema, the current JSON ``path``, and the references ``followed`` so far.

    A node that satisfies ``exempt`` is treated as an unknown value. It passes when checking whether a value
    may match, and fails when ``must_match`` is set.
    """

    root: Schema
    exempt: Sql
    path: str = "$"
    followed: tuple[str, ...] = ()
    must_match: bool = False

    def below(self, segment: str) -> _ValidationContext:
        return self._replace(path=self.path + segment)


def validate_json(value: Sql, schema: Schema, exempt: Sql = "false") -> Sql:
    """Validate a variant against a JSON Schema and return an array of errors such as ``$.limit: maximum``.

    A missing value produces no errors, nor does any node that satisfies ``exempt``, a SQL condition on the
    ``node`` and its ``kind`` (its ``schema_of_variant``). A ``$ref`` may point to a definition within the
    schema. Recursive or external references and unsupported keywords raise ``ValueError``, so that no
    constraint is silently skipped.
    """
    return _validate_node(value, schema, _ValidationContext(schema, exempt))


def error_if(condition: Sql, message: str) -> Sql:
    """Return an array containing ``message`` if ``condition`` is true, and an empty array otherwise."""
    return f"if({condition}, array({literal(message)}), {NO_ERRORS})"


def _validate_node(value: Sql, schema: Schema, context: _ValidationContext) -> Sql:
    exempt_errors = "array('unknown')" if context.must_match else NO_ERRORS
    errors = f"if({context.exempt}, {exempt_errors}, {_concat_errors(_build_checks(schema, context))})"
    return let(
        f"if(node is null, {NO_ERRORS}, {errors})",
        node=value,
        kind="schema_of_variant(node)",
    )


def _build_checks(schema: Schema, context: _ValidationContext) -> Iterator[Sql]:
    path = context.path
    if unsupported := schema.keys() - {
        *_LIMIT_CHECKS,
        *_STRUCTURE_KEYWORDS,
        *_COMPOSITION_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(
            f"unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield error_if(
            f"not ({' or '.join(_TYPE_CHECKS[name] for name in types)})",
            f"{path}: type",
        )
    if "enum" in schema:
        yield error_if(f"not {_matches_enum(schema['enum'])}", f"{path}: enum")
    if "const" in schema:
        yield error_if(f"not {_matches_enum([schema['const']])}", f"{path}: const")
    for keyword, (json_type, violation_template) in _LIMIT_CHECKS.items():
        if keyword in schema:
            condition = f"{_TYPE_CHECKS[json_type]} and {violation_template.format(literal(schema[keyword]))}"
            yield error_if(condition, f"{path}: {keyword}")
    if "items" in schema:
        item_errors = f"transform({_NODE_AS_ARRAY}, item -> {_validate_node('item', schema['items'], context.below('[]'))})"
        yield f"if({_TYPE_CHECKS['array']}, array_distinct(flatten({item_errors})), {NO_ERRORS})"
    if member_checks := list(_build_member_checks(schema, context)):
        member_errors = let(
            _concat_errors(member_checks), members="cast(node as map<string, variant>)"
        )
        yield f"if({_TYPE_CHECKS['object']}, {member_errors}, {NO_ERRORS})"
    yield from _build_composition_checks(schema, context)


def _build_member_checks(schema: Schema, context: _ValidationContext) -> Iterator[Sql]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield error_if(
            f"not array_contains(map_keys(members), {literal(name)})",
            f"{context.path}.{name}: required",
        )
    for name, subschema in properties.items():
        yield _validate_node(
            f"members[{literal(name)}]", subschema, context.below(f".{name}")
        )
    extra_keys = (
        f"filter(map_keys(members), member -> not {is_in('member', properties)})"
    )
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        yield error_if(
            f"size({extra_keys}) > 0", f"{context.path}: additionalProperties"
        )
    elif additional_schema is not True:
        yield f"flatten(transform({extra_keys}, member -> {_validate_node('members[member]', additional_schema, context.below('.*'))}))"


def _build_composition_checks(
    schema: Schema, context: _ValidationContext
) -> Iterator[Sql]:
    """Yield the checks for ``$ref``, ``allOf``, ``anyOf``, ``oneOf`` and ``not``."""

    def count_matches(
        subschemas: Iterable[Schema], match_context: _ValidationContext
    ) -> Sql:
        error_arrays = array_of(
            _concat_errors(_build_checks(subschema, match_context))
            for subschema in subschemas
        )
        return f"size(filter({error_arrays}, found -> size(found) = 0))"

    negated_context = context._replace(must_match=not context.must_match)
    if "$ref" in schema:
        yield from _build_checks(
            _resolve_ref(schema["$ref"], context),
            context._replace(followed=(*context.followed, schema["$ref"])),
        )
    for subschema in schema.get("allOf", ()):
        yield from _build_checks(subschema, context)
    if "anyOf" in schema:
        yield error_if(
            f"{count_matches(schema['anyOf'], context)} = 0", f"{context.path}: anyOf"
        )
    if "oneOf" in schema:
        is_invalid = f"{count_matches(schema['oneOf'], context)} = 0 or {count_matches(schema['oneOf'], negated_context)} > 1"
        yield error_if(is_invalid, f"{context.path}: oneOf")
    if "not" in schema:
        yield error_if(
            f"{count_matches([schema['not']], negated_context)} = 1",
            f"{context.path}: not",
        )


def _resolve_ref(reference: str, context: _ValidationContext) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/Point`` against the root schema."""
    if reference in context.followed:
        raise ValueError(f"recursive schema reference at {context.path}: {reference}")
    segments = (
        segment.replace("~1", "/").replace("~0", "~")
        for segment in reference.split("/")
    )
    try:
        return reduce(getitem, segments, {"#": context.root})
    except (KeyError, TypeError):
        raise ValueError(
            f"unresolved schema reference at {context.path}: {reference}"
        ) from None


def _matches_enum(values: Sequence[Any]) -> Sql:
    """Check whether the node equals one of ``values``. Numbers in exponent notation are compared numerically."""
    numbers = [float(value) for value in values if type(value) in (int, float)]
    numeric_match = f"if(kind = 'DOUBLE', {is_in(_NODE_AS_NUMBER, numbers)}, false)"
    return f"(to_json(node) in ({', '.join(map(_to_canonical_json, values))}) or {numeric_match})"


def _to_canonical_json(value: Any) -> Sql:
    text = json.dumps(value)
    normalized = (
        f"{normalize_numbers(literal(text))}.text"
        if re.search(NONCANONICAL_NUMBER_PATTERN, text)
        else literal(text)
    )
    return f"to_json(parse_json({normalized}))"


def _concat_errors(error_arrays: Iterable[Sql]) -> Sql:
    return f"concat({', '.join([NO_ERRORS, *error_arrays])})"
