"""Canonicalize a JSON line of any schema and nesting depth using a flat list of tokens."""

import json
import re
from json.encoder import encode_basestring

from firmbook.frames import register_module_by_value

register_module_by_value(__name__)

# The envelope field that export jobs wrap each document in.
WRAPPER_KEY = "json_output"

# Unicode whitespace, excluding the four ASCII separator controls that Python also counts.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

# Matches RFC 8259 tokens. Invalid input yields an empty token and consumes the rest of the line.
_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:(
        "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        | [][{}:,] | true | false | null
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
    )|.++)""",
    re.VERBOSE | re.DOTALL,
)

_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def _is_single_object(tokens: list[str]) -> bool:
    expected = "value"
    bracket_stack = []
    previous = ""
    for token in tokens:
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "comma" or previous in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = "comma"
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "name" if token == "{" else "value"
        elif expected == "value" and token not in ("", "}", "]", ":", ","):
            expected = "comma"
        elif expected == "name" and token.startswith('"'):
            expected = "colon"
        elif expected == "colon" and token == ":":
            expected = "value"
        elif expected == "comma" and token == "," and bracket_stack:
            expected = "name" if bracket_stack[-1] == "}" else "value"
        else:
            return False
        previous = token
    return previous == "}" and not bracket_stack


def _get_member_tokens(tokens: list[str], name: str) -> list[str]:
    """Return the value tokens of the last member called `name`; [] if absent or not an object."""
    value_tokens, depth, start = [], 0, 0
    for index, token in enumerate(tokens):
        if depth == 1 and token == ":":
            start = index + 1
        elif (
            depth == 1
            and start
            and token in (",", "}")
            and json.loads(tokens[start - 2]) == name
        ):
            value_tokens = tokens[start:index]
        depth += (token in _CLOSING_BRACKETS) - (token in ("}", "]"))
    return value_tokens


def _canonicalize_token(token: str, following: str) -> str:
    if not token.startswith('"'):
        return token
    text = json.loads(token) if "\\" in token else token[1:-1]
    return encode_basestring(
        text if following == ":" else _WHITE_SPACE.sub(" ", text).strip(" ")
    )


def rewrite(line: bytes) -> tuple[str, bytes | None, bytes | None]:
    """Return a non-blank line's status, plus its key and canonical JSON if the status is `ok`."""
    try:
        tokens = _TOKEN.findall(line.decode().rstrip(" \t\n\r"))
    except UnicodeDecodeError:
        return "invalid", None, None
    if not _is_single_object(tokens):
        return "invalid", None, None
    document_tokens = _get_member_tokens(tokens, WRAPPER_KEY) or tokens
    key, *_ = _get_member_tokens(document_tokens, "cnpj") or ["null"]
    if not key.startswith('"') or key == '""':
        return "no_key", None, None
    text = "".join(
        map(_canonicalize_token, document_tokens, [*document_tokens[1:], ""])
    )
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return "ok", *(
        part.encode(errors="backslashreplace") for part in (json.loads(key), text)
    )
