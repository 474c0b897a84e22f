"""Validate JSON values against a JSON Schema using built-in column expressions."""

import json
from collections.abc import Iterator, Mapping
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    char_length,
    coalesce,
    concat,
    flatten,
    get,
    json_object_keys,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    substring,
    to_json,
    transform,
    when,
)

from keyrelay.llm.expressions import let

Schema = Mapping | bool

# Maximum-precision decimal type: 21 integer digits and 17 fractional digits.
PLAIN_NUMBER = "decimal(38, 17)"

# Annotation keywords, which do not affect validation.
_ANNOTATIONS = {
    "$comment",
    "$defs",
    "$id",
    "$schema",
    "default",
    "definitions",
    "deprecated",
    "description",
    "discriminator",
    "examples",
    "format",
    "readOnly",
    "title",
    "writeOnly",
}

# Keywords that take a single subschema, and keywords that take a list of subschemas.
_SUBSCHEMA_KEYWORDS = {"additionalProperties", "else", "if", "items", "not", "then"}
_SUBSCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}

# Possible first characters of a serialized JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return the schema violations of a variant ``value`` as an array of 'path: keyword' strings.

    A missing value (SQL NULL) has no violations.

    Supports type, enum, const, allOf, anyOf, oneOf, not, if, then, else, required, properties,
    additionalProperties, items, prefixItems, uniqueItems, pattern, multipleOf, the min/max bounds
    on numbers, lengths, items and properties, and local $ref. Unsupported constraints and
    recursive schemas raise ValueError instead of being silently ignored.
    """
    return _find_violations(value, _resolve_refs(schema, schema), path)


def _resolve_refs(
    schema: Schema, root: Schema, ref_stack: tuple[str, ...] = ()
) -> Schema:
    """Return the schema with each $ref pointer replaced by the subschema it references."""
    if isinstance(schema, bool):
        return schema
    resolved = dict(schema)
    for keyword, rule in schema.items():
        if keyword == "$ref":
            if rule in ref_stack:
                raise ValueError(f"the recursive $ref {rule!r} is not supported")
            resolved[keyword] = _resolve_refs(
                _lookup_ref(rule, root), root, (*ref_stack, rule)
            )
        elif keyword == "properties":
            resolved[keyword] = {
                name: _resolve_refs(subschema, root, ref_stack)
                for name, subschema in rule.items()
            }
        elif keyword in _SUBSCHEMA_LIST_KEYWORDS:
            resolved[keyword] = [
                _resolve_refs(subschema, root, ref_stack) for subschema in rule
            ]
        elif keyword in _SUBSCHEMA_KEYWORDS:
            resolved[keyword] = _resolve_refs(rule, root, ref_stack)
    return resolved


def _lookup_ref(ref: str, root: Schema) -> Schema:
    node = {"#": root}
    try:
        for token in unquote(ref).split("/"):
            key = token.replace("~1", "/").replace("~0", "~")
            node = node[int(key) if isinstance(node, list) else key]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"the $ref {ref!r} names nothing within the schema") from None
    return node


def _find_violations(value: Column, schema: Schema, path: str) -> Column:
    def validate(bound_value: Column) -> Column:
        violations = concat(_no_violations(), *_build_checks(bound_value, schema, path))
        return when(bound_value.isNull(), _no_violations()).otherwise(
            array_distinct(violations)
        )

    return let(value, validate)


def _build_checks(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    if isinstance(schema, bool):
        yield _violation_unless(lit(schema), f"{path}: not allowed")
        return
    properties = when(_is_type(value, "object"), value.try_cast("map<string, variant>"))
    items = when(_is_type(value, "array"), value.try_cast("array<variant>"))
    for keyword, rule in schema.items():
        if keyword == "properties":
            for name, subschema in rule.items():
                yield _find_violations(properties[name], subschema, f"{path}.{name}")
        elif keyword == "required":
            for name in rule:
                yield _violation_unless(
                    map_contains_key(properties, name), f"{path}.{name}: required"
                )
        elif keyword == "additionalProperties":
            additional_properties = map_filter(
                properties, lambda name, _: ~name.isin(*schema.get("properties", ()))
            )
            yield _element_violations(
                map_values(additional_properties), rule, f"{path}.*"
            )
        elif keyword == "prefixItems":
            for index, subschema in enumerate(rule):
                yield _find_violations(get(items, index), subschema, f"{path}[{index}]")
        elif keyword == "items":
            remaining_items = F.filter(
                items, lambda _, index: index >= len(schema.get("prefixItems", ()))
            )
            yield _element_violations(remaining_items, rule, f"{path}[]")
        elif keyword == "$ref":
            yield from _build_checks(value, rule, path)
        elif keyword == "allOf":
            for subschema in rule:
                yield from _build_checks(value, subschema, path)
        elif keyword == "if":
            then_violations, else_violations = (
                _find_violations(value, schema.get(b, True), path)
                for b in ("then", "else")
            )
            yield when(_satisfies(value, rule), then_violations).otherwise(
                else_violations
            )
        elif keyword not in {*_ANNOTATIONS, "then", "else"}:
            yield _violation_unless(
                _check_keyword(keyword, rule, value, items), f"{path}: {keyword}"
            )


def _check_keyword(keyword: str, rule, value: Column, items: Column) -> Column:
    """Return whether ``value`` satisfies the keyword, or null if it does not apply to that type."""
    text = when(_is_type(value, "string"), value.try_cast("string"))
    match keyword:
        case "type":
            type_names = [rule] if isinstance(rule, str) else rule
            return array_contains(
                array(*(_is_type(value, name) for name in type_names)), True
            )
        case "enum":
            allowed = (to_json(parse_json(lit(json.dumps(choice)))) for choice in rule)
            return to_json(value).isin(*allowed)
        case "const":
            return _check_keyword("enum", [rule], value, items)
        case "anyOf":
            return _count_satisfied(value, rule) > 0
        case "oneOf":
            return _count_satisfied(value, rule) == 1
        case "not":
            return ~_satisfies(value, rule)
        case "minProperties":
            return array_size(json_object_keys(to_json(value))) >= rule
        case "maxProperties":
            return array_size(json_object_keys(to_json(value))) <= rule
        case "uniqueItems":
            distinct = array_distinct(transform(items, lambda item: to_json(item)))
            return when(lit(rule), array_size(distinct) == array_size(items))
        case "minItems":
            return array_size(items) >= rule
        case "maxItems":
            return array_size(items) <= rule
        case "minLength":
            return char_length(text) >= rule
        case "maxLength":
            return char_length(text) <= rule
        case "pattern":
            return text.rlike(rule)
        case "minimum":
            return _as_number(value) >= rule
        case "maximum":
            return _as_number(value) <= rule
        case "exclusiveMinimum":
            return _as_number(value) > rule
        case "exclusiveMaximum":
            return _as_number(value) < rule
        case "multipleOf":
            # Use decimal when the number fits: 0.3 is not a multiple of 0.1 in floating point.
            decimal_value = to_json(value).try_cast(PLAIN_NUMBER)
            decimal_check = when(
                decimal_value == _as_number(value),
                decimal_value % lit(Decimal(str(rule))) == 0,
            )
            return coalesce(decimal_check, _as_number(value) % rule == 0)
    raise ValueError(f"the JSON Schema keyword {keyword!r} is not supported")


def _satisfies(value: Column, schema: Schema) -> Column:
    return size(_find_violations(value, schema, "$")) == 0


def _count_satisfied(value: Column, schemas: list[Schema]) -> Column:
    return sum((_satisfies(value, schema).cast("int") for schema in schemas), lit(0))


def _is_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return (_as_number(value) % 1).eqNullSafe(0)
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[type_name])


def _as_number(value: Column) -> Column:
    return when(_is_type(value, "number"), value.try_cast("double"))


def _element_violations(values: Column, schema: Schema, path: str) -> Column:
    violations = flatten(
        transform(values, lambda item: _find_violations(item, schema, path))
    )
    return coalesce(violations, _no_violations())


def _violation_unless(condition: Column, message: str) -> Column:
    return when(~condition, array(lit(message))).otherwise(_no_violations())


def _no_violations() -> Column:
    return array().cast("array<string>")
