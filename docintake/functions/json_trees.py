"""Parse valid JSON into Python values, with an iterative fallback for rare documents that hit the recursion limit."""

from __future__ import annotations

import json
import re
from functools import partial

_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[^\s,:\[\]{}]+')
_MAX_INTEGER_CHARS = len(str(-(2**63)))
_json_loads = partial(
    json.loads,
    parse_int=lambda digits: (int if len(digits) <= _MAX_INTEGER_CHARS else float)(
        digits
    ),
)


def parse_json_tree(text: str) -> object:
    """Parse ``text``, which must be valid JSON. Integers far outside the 64-bit range become floats."""
    try:
        return _json_loads(text)
    except RecursionError:
        stack: list[list] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items if token == "]" else dict(zip(items[::2], items[1::2]))
            )
        else:
            stack[-1].append(_json_loads(token))
    return stack[0][-1]
