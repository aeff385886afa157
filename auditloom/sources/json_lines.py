"""A fallback parser for JSON lines that Spark's parser would alter or reject.

It has no limit on nesting depth or number length, and preserves each value as written.
"""

import json
import re

import pyarrow as pa

_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# Matches a member name (n), a scalar value (v) or a structural character.
_TOKEN_PATTERN = re.compile(
    rf"[{_WHITESPACE}]*+(?:(?P<n>{_STRING_PATTERN})[{_WHITESPACE}]*+:|(?P<v>{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null)"
    r"|[\[\]{},])"
)
_VALUE_START_TOKENS = "v[{"
_EVENT_TYPE = pa.struct(
    {
        "event_id": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "body": pa.string(),
    }
)


def parse_events(lines: pa.Array) -> pa.Array:
    """Parse each line into an event struct, returning null for null or malformed lines."""
    not_null_mask = lines.is_valid().to_numpy(zero_copy_only=False)
    events = pa.array(
        [_parse_event(line) for line in lines.drop_null().to_pylist()], _EVENT_TYPE
    )
    return events.take(pa.array(not_null_mask.cumsum() - 1, mask=~not_null_mask))


def _parse_event(line: str) -> dict | None:
    members = _parse_object_members(line) or {}
    raw_id = members.get("event_id", "")
    raw_headers = members.get("headers", "null")
    if not (re.fullmatch("-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63):
        return None
    if (
        header_members := (
            {} if raw_headers == "null" else _parse_object_members(raw_headers)
        )
    ) is None:
        return None
    headers = [(name, _as_text(value)) for name, value in header_members.items()]
    body = _as_text(members.get("body", "null"))
    return {"event_id": int(raw_id), "headers": headers, "body": body}


def _parse_object_members(text: str) -> dict[str, str] | None:
    """Map each top-level key to its raw JSON text, keeping the last value for duplicate keys.

    Return ``None`` unless ``text`` is exactly one JSON object.
    """
    members = {}
    bracket_stack = []
    expected_tokens = "{"
    end = 0
    while expected_tokens:
        token = _TOKEN_PATTERN.match(text, end)
        if (
            not token
            or (kind := token.lastgroup or token[0][-1]) not in expected_tokens
        ):
            return None
        end = token.end()
        if kind in "{[":
            bracket_stack.append("}" if kind == "{" else "]")
            expected_tokens = "n}" if kind == "{" else f"{_VALUE_START_TOKENS}]"
        elif kind == ",":
            expected_tokens = "n" if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
        elif kind == "n":
            expected_tokens = _VALUE_START_TOKENS
            if len(bracket_stack) == 1:
                name, start = _as_text(token["n"]), end
        else:
            if kind != "v":
                bracket_stack.pop()
            if len(bracket_stack) == 1:
                members[name] = text[start:end].lstrip(_WHITESPACE)
            expected_tokens = f",{bracket_stack[-1]}" if bracket_stack else ""
    return None if text[end:].strip(_WHITESPACE) else members


def _as_text(value: str) -> str | None:
    if value.startswith('"'):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
