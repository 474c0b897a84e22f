"""Rewrite valid JSON that Spark's parser cannot handle into a form that it can.

The parser rejects duplicate keys, very long keys and numbers, and deep nesting, even in unused
fields. It also replaces unpaired surrogates with question marks.
"""

import json
import re
from collections.abc import Collection

# Values nested deeper than this are validated and then discarded.
_MAX_DEPTH = 32
_MAX_NUMBER_LENGTH = 100
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
_SURROGATE = re.compile("[\ud800-\udfff]")


def prune_json(text: str, field_names: Collection[str]) -> str | None:
    """Prune JSON to ``field_names``, keeping the last duplicate key; return ``None`` if invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_number(literal: str) -> float:
        # An oversized number only needs a placeholder that also does not fit in a long.
        is_within_limits = (
            len(literal) <= _MAX_NUMBER_LENGTH and abs(float(literal)) < 1e300
        )
        return json.loads(literal) if is_within_limits else 1e300

    parse = json.JSONDecoder(
        object_pairs_hook=lambda pairs: {
            name: value for name, value in pairs if name in field_names
        },
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=reject_constant,
    ).decode
    try:
        stack = [[]]
        for token in _TOKEN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                container = "".join(stack.pop())
                is_within_depth = len(stack) <= _MAX_DEPTH
                stack[-1].append(
                    container
                    if is_within_depth
                    else json.dumps(type(parse(container))())
                )
        value = parse(
            "".join(token for level in stack[: _MAX_DEPTH + 1] for token in level)
        )
    except ValueError:
        return None
    return _SURROGATE.sub("�", json.dumps(value, ensure_ascii=False))
