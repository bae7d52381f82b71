"""Column expressions that read one feed message.

A message is the JSON text exactly as it was received. It is parsed once per
row, and only the members that a job asks for are built. Where a key is
repeated, its last value counts. Numbers keep the text they were written in.

Kinds, in the order a message is tested:

* ``malformed``  - the text is not one JSON text (white space around it allowed);
* ``non_record`` - valid JSON that is not an object with at least one key
  (bare strings, numbers, ``null``, arrays, ``{}``);
* ``delete``     - an object with a top-level ``delete`` key, whatever it holds;
* ``record``     - everything else: a post.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED = "malformed"
NON_RECORD = "non_record"
DELETE = "delete"
RECORD = "record"

# JSON white space: space, tab, line feed, carriage return.
_JSON_WS = " \t\n\r"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key of an entry put after a message, to see that the message ended before it. No message can name it.
_END = uuid.uuid4().hex

# A string (group 1) or a number (group 2) of a JSON text.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def _then_end(opening: str, raw: Column, closing: str, members: Iterable[str]) -> Column:
    """Entries of ``[opening raw closing, {end}]``, with the given members."""
    schema = ", ".join([*members, f"`{_END}` boolean"])
    text = F.concat(F.lit(f"[{opening}"), raw, F.lit(f'{closing},{{"{_END}":true}}]'))
    return F.from_json(text, f"array<struct<{schema}>>", _STRICT)


def _ended(entries: Column) -> Column:
    """Whether the message was one entry, followed by the end."""
    return F.coalesce((F.size(entries) == 2) & F.get(entries, F.lit(1))[_END], F.lit(False))


def is_json_text(raw: Column) -> Column:
    """True when ``raw`` is exactly one JSON text of any kind, else false."""
    one = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    return F.coalesce(one & _ended(_then_end('{"value":', raw, "}", [])), F.lit(False))


def parse_json_text(raw: Column) -> Column:
    """VARIANT of ``raw`` when it is exactly one JSON text, else NULL.

    For small documents whose structure isn't known. Objects with repeated keys give NULL.
    """
    return F.when(is_json_text(raw), F.try_parse_json(raw))


def parse_members(raw: Column, members: Iterable[str]) -> Column:
    """``raw`` as a parsed JSON object, for the functions below.

    ``members`` are declared as in a schema, with ``variant`` for values whose
    type matters: ``"user struct<screen_name: variant>"``.
    """
    return _then_end("", raw, "", members)


def is_json_object(raw: Column, parsed: Column) -> Column:
    """True when the message is a JSON object (``{}`` included)."""
    opened = F.ltrim(raw, F.lit(_JSON_WS)).startswith("{")
    return F.coalesce(opened & (_ended(parsed) | is_json_text(raw)), F.lit(False))


def has_top_level_key(raw: Column, key: str) -> Column:
    """Key presence in a valid object; a JSON null value still counts.

    Keys are only listed where the text has the word, or an escape that may hide it.
    """
    possible = raw.contains(key) | raw.contains("\\u00")
    return F.coalesce(possible & F.array_contains(F.json_object_keys(raw), key), F.lit(False))


def message_kind(raw: Column, is_object: Column) -> Column:
    """The kind of a message; ``is_object``, read more than once, should be a computed column."""
    empty = raw.rlike(r"^[ \t\n\r]*\{[ \t\n\r]*\}")
    return (
        F.when(is_object & empty, F.lit(NON_RECORD))
        .when(is_object & has_top_level_key(raw, "delete"), F.lit(DELETE))
        .when(is_object, F.lit(RECORD))
        .when(is_json_text(raw), F.lit(NON_RECORD))
        .otherwise(F.lit(MALFORMED))
    )


def _member(parsed: Column, path: str) -> Column:
    value = F.get(parsed, F.lit(0))
    for key in path.split("."):
        value = value[key]
    return value


def numbers_as_strings(json_text: Column) -> Column:
    """A valid JSON text with its numbers in quotes, as they were written.

    A control character, which no JSON text holds, marks both ends of a number.
    """
    marked = F.regexp_replace(json_text, _STRING_OR_NUMBER, "$1\u0001$2\u0001")
    return F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')


def is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def scalar_text(raw: Column, parsed: Column, key: str) -> Column:
    """A top-level member as text: a string as is, a number or boolean as its JSON text.

    NULL when the member is missing, JSON null, an object or an array.
    """
    value = _member(parsed, key)
    as_written = F.from_json(numbers_as_strings(raw), f"`{key}` string")[key]
    return F.when(F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "string")).when(is_number(value), as_written)


def string_member(parsed: Column, path: str) -> Column:
    """A member only when it is a JSON string."""
    value = _member(parsed, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_member(parsed: Column, path: str) -> Column:
    """A member only when it is a JSON integer within the BIGINT range."""
    value = _member(parsed, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def hashtag_texts(parsed: Column) -> Column:
    """The ``text`` strings of the objects in ``entities.hashtags``; NULL when that isn't an array."""
    text = lambda tag: F.when(F.schema_of_variant(F.try_variant_get(tag, "$.text", "variant")) == "STRING", F.try_variant_get(tag, "$.text", "string"))
    tags = F.try_variant_get(_member(parsed, "entities.hashtags"), "$", "array<variant>")
    return F.array_compact(F.transform(tags, text))


def post_time(timestamp_ms: Column) -> Column:
    """The time in a post's ``timestamp_ms`` text; NULL when it is missing, unreadable or after the year 9999."""
    ms = F.when(timestamp_ms.rlike("^[0-9]+$"), timestamp_ms.try_cast("bigint"))
    return F.when(ms <= LAST_MS, F.timestamp_millis(F.least(ms, F.lit(LAST_MS))))


LAST_MS = 253_402_300_799_999  # the end of year 9999


def ascii_json_text(json_text: Column) -> Column:
    """Rewrite a valid JSON text so it holds only ASCII, with the same value.

    Non-ASCII characters can only stand inside JSON strings, so each is
    replaced in place by its ``\\uXXXX`` escape (surrogate pairs beyond the
    BMP); key order, number spelling and duplicate keys are kept.

    Done with ``to_json`` on a one-field struct, which escapes the whole text
    as a JSON string; raw tab/CR/LF (legal only between tokens) are first
    turned into spaces so that the only escapes left besides the Unicode ones
    are ``\\"`` and ``\\\\``, which are then undone left to right.
    """
    flat = F.translate(json_text, "\t\n\r", "   ")
    quoted = F.to_json(
        F.struct(flat.alias("t")),
        {"writeNonAsciiCharacterAsCodePoint": "true"},
    )
    # strip the wrapper {"t":" ... "}
    inner = quoted.substr(F.lit(7), F.length(quoted) - F.lit(8))
    return F.regexp_replace(inner, r'\\(["\\])', "$1")
