"""Plain-Python statements of message semantics, used as a second reference."""

from __future__ import annotations

import json


def _reject_constant(name):
    raise ValueError(name)


def parse(raw):
    """The JSON value of ``raw``, or a sentinel when it is not one JSON text."""
    if raw is None:
        return MALFORMED
    try:
        return json.loads(raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MALFORMED


MALFORMED = object()


def kind(raw):
    v = parse(raw)
    if v is MALFORMED:
        return "malformed"
    if not isinstance(v, dict) or not v:
        return "non_record"
    if "delete" in v:
        return "delete"
    return "record"


def text_of(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value)
    return None


def id_of(value):
    if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63:
        return value
    return None
