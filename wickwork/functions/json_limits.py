"""Sanitize valid JSON that exceeds the limits of Spark's parser."""

import hashlib
import json
import math
import re

from wickwork.session import register_module_by_value

register_module_by_value(__name__)

MAX_DEPTH = 100
MAX_NUMBER_CHARS = 500
MAX_KEY_CHARS = 10_000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(
        "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        |-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        |true|false|null|[][{}:,]|\Z
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def sanitize_json(text: str) -> str | None:
    """Rewrite JSON so Spark can parse it; return None unless the text is exactly one JSON value.

    Duplicate keys keep their last value. Containers nested deeper than ``MAX_DEPTH`` are emptied,
    oversized numbers are rounded to the nearest double, and oversized keys are hashed with SHA-256.
    """
    scanner = _TOKEN_PATTERN.scanner(text)

    def next_token(*expected_chars: str) -> str:
        match = scanner.match()
        if not match or expected_chars and match[1][:1] not in expected_chars:
            raise ValueError("malformed JSON")
        return match[1]

    def next_member(closing: str, token: str) -> tuple[str | None, str]:
        """Return the key and first value token of the member that starts with ``token``."""
        if closing == "]":
            return None, token
        next_token(":")
        return _shorten_key(token), next_token()

    # Open containers, outermost first: (closing bracket, parsed members, key in the parent).
    stack: list[tuple[str, dict, str | None]] = []
    try:
        key, token = None, next_token()
        while True:
            if closing := _CLOSING_BRACKETS.get(token):
                if (first_token := next_token()) != closing:
                    stack.append((closing, {}, key))
                    key, token = next_member(closing, first_token)
                    continue
            value = token + closing if closing else _normalize_scalar(token)
            while stack:
                closing, members, container_key = stack[-1]
                members[key or len(members)] = f"{key}:{value}" if key else value
                if next_token(",", closing) == ",":
                    break
                stack.pop()
                contents = ",".join(members.values()) if len(stack) < MAX_DEPTH else ""
                key, value = (
                    container_key,
                    f"{'[' if closing == ']' else '{'}{contents}{closing}",
                )
            else:
                return value + next_token("")
            key, token = next_member(closing, next_token())
    except ValueError:
        return None


def _shorten_key(token: str) -> str:
    if not token.startswith('"'):
        raise ValueError("a key must be a string")
    key = json.dumps(json.loads(token))
    return (
        key
        if len(key) <= MAX_KEY_CHARS
        else f'"{hashlib.sha256(key.encode()).hexdigest()}"'
    )


def _normalize_scalar(token: str) -> str:
    if token in ("", "]", "}", ":", ","):
        raise ValueError("a value is missing")
    if token.startswith('"') or len(token) <= MAX_NUMBER_CHARS:
        return token
    number = float(token)
    return (
        f"{number:.17e}" if math.isfinite(number) else f"{math.copysign(1, number)}e999"
    )
