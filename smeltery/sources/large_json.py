"""Fallback parser for JSON that exceeds the limits of Spark's parser.

Spark limits nesting depth and the length of strings, keys and numbers. This parser has no such
limits, but it is slow, so it only runs on pages that look complete yet failed to parse in Spark.
"""

import json
import re
from collections.abc import Iterator, Sequence

_TOKEN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?'
    r"|true|false|null|[\[\]{}:,]|\Z)"
)
_LITERAL_TYPES = {"true": "boolean", "false": "boolean", "null": "null"}


class Literal(str):
    """The raw source text of a JSON number, ``true``, ``false`` or ``null``."""


def read_array(text: str) -> list | None:
    """Parse a complete, valid JSON array. Return None for any other input."""
    try:
        value = _read(_tokenize(text))
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def get_scalar_at_path(element: object, path: Sequence[str]) -> tuple[str | None, bool]:
    """Return ``(text, is_string)`` for the string, number or boolean at ``path``."""
    for key in path:
        element = element.get(key) if isinstance(element, dict) else None
    type_name = json_type(element)
    return (
        element if type_name in ("string", "number", "boolean") else None
    ), type_name == "string"


def collect_field_types(element: object) -> set[tuple[str, str]]:
    """Collect the dotted path and JSON type of each field in an object and its nested objects."""
    field_types, stack = set(), [("", element)]
    while stack:
        prefix, value = stack.pop()
        if isinstance(value, dict):
            field_types.update(
                (prefix + key, json_type(member)) for key, member in value.items()
            )
            stack += [(f"{prefix}{key}.", member) for key, member in value.items()]
    return field_types


def json_type(value: object) -> str | None:
    if isinstance(value, Literal):
        return _LITERAL_TYPES.get(value, "number")
    return {str: "string", dict: "object", list: "array"}.get(type(value))


def _tokenize(text: str) -> Iterator[str]:
    """Yield JSON tokens, then empty strings indefinitely once the input is exhausted."""
    pos = 0
    while match := _TOKEN.match(text, pos):
        yield match[1]
        pos = match.end()
    raise ValueError(f"no JSON at {pos}")


def _read(tokens: Iterator[str]) -> object:
    """Parse one JSON value, tracking open arrays and objects on a stack to avoid recursion."""
    root = []
    stack, token = [root], next(tokens)
    while True:
        if isinstance(stack[-1], dict):
            key = _token_to_value(token)
            colon = next(tokens)
            token = next(tokens)
            _require_valid_json(type(key) is str and colon == ":")
            stack[-1][key] = value = _token_to_value(token)
        else:
            stack[-1].append(value := _token_to_value(token))

        token = next(tokens)
        if not isinstance(value, str):
            stack.append(value)
            if token != _closing_token(value):
                continue
        while len(stack) > 1 and token == _closing_token(stack[-1]):
            stack.pop()
            token = next(tokens)
        if len(stack) == 1:
            _require_valid_json(token == "")
            return root[0]
        _require_valid_json(token == ",")
        token = next(tokens)


def _token_to_value(token: str) -> object:
    _require_valid_json(token not in ("", "]", "}", ":", ","))
    if token.startswith('"'):
        # Replace unpaired surrogates with a question mark to match Spark.
        return json.loads(token).encode(errors="replace").decode()
    return [] if token == "[" else {} if token == "{" else Literal(token)


def _closing_token(container: list | dict) -> str:
    return "]" if isinstance(container, list) else "}"


def _require_valid_json(is_valid: bool) -> None:
    if not is_valid:
        raise ValueError("not valid JSON")
