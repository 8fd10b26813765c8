"""Strict, type-aware JSON parsing with a single ``from_json`` call.

``from_json`` has two limitations. It stops reading after the first value, so it accepts
``{"a":1} junk``. Also, a field read as a string looks the same whether it was sent as ``5`` or as
``"5"``, while a field read as a number incurs an exception for every quoted value.

Both are solved before parsing by inserting a space after every quote that delimits a string. After
a closing quote it is insignificant whitespace. After an opening quote it marks the string. Fields
are then read as *tokens*: a string is its content prefixed with one space, JSON null is null, and
anything else is its compact JSON text. The marked text is wrapped in an envelope with unmarked
keys, which no input can forge, so the envelope only parses if it wraps exactly one complete value.

Unmarked strings also handle two edge cases. The parser normalizes numbers, so numbers whose
original text is needed are quoted. It also rejects very long field names, so each such name is
moved into the value of a placeholder field, immediately before the field holding its real value.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = " "
_END_SENTINEL = '{"end":""}'
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}
_QUOTED_NUMBER = r"^ -?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_ANY_STRING = r'(") ((?:[^"\\]++|\\.)*+")|"([^"]*+)"'
_NEXT_NUMBER = r'\G((?:"[^"]*+"|[^"\d-])*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'
# Matches, after a field name, the start of a value that is a number or may contain one.
_CONTAINS_NUMBER = r'"\s*+:\s*+(?:[-\d{]|\[(?:"[^"]*+"|[^"\[\]{\d])*+[\[{\d])'

# The parser only accepts field names shorter than 50,000 characters.
_LONG_NAME_CHARS = 10_000
_LONG_NAME, _ITS_VALUE = "long name", "its value"
_NEXT_LONG_NAME = (
    rf'\G((?:[^"]++|"[^"]{{0,{_LONG_NAME_CHARS}}}+"|"[^"]*+"(?!\s*+:))*+)("[^"]*+")'
)
_MOVED_NAME = rf'"{_LONG_NAME}":("(?:[^"\\]++|\\.)*+"),"{_ITS_VALUE}"'


def parse_object(
    text: Column, fields: Iterable[str], verbatim: Collection[str] = ()
) -> Column:
    """Parses text that should be one JSON object. :func:`extract_object` unpacks the envelope.

    Numbers in the ``verbatim`` fields keep their original text.
    """
    return _parse(_add_markers(text, verbatim), _object_type(fields), _END_SENTINEL)


def extract_object(envelope: Column) -> Column:
    """Returns the object's tokens, or null unless the text was one complete JSON object."""
    return _extract_content(envelope, _extract_trailer(envelope)["end"])


def parse_object_array(
    text: Column, fields: Iterable[str], verbatim: Collection[str] = ()
) -> Column:
    """Parses text that should be a JSON array of objects. See :func:`extract_object_array`."""
    return _parse(
        _add_markers(text, verbatim),
        f"array<{_object_type(fields)}>",
        f"[{_END_SENTINEL}]",
    )


def extract_object_array(envelope: Column) -> Column:
    """Returns the objects' tokens, or null unless the text was one complete array of objects."""
    objects = _extract_content(envelope, F.get(_extract_trailer(envelope), 0)["end"])
    return F.when(F.forall(objects, F.isnotnull), objects)


def parse_any_object(text: Column) -> Column:
    """Like :func:`parse_object`, but parses all fields into a map whose keys are also tokens."""
    return _parse(_add_markers(text), "map<string, string>", _END_SENTINEL)


def field_names(fields: Column) -> Column:
    """Returns the field name of each entry in a token map, or null for a long-name placeholder."""

    def resolve_name(key: Column, index: Column) -> Column:
        long_name = F.when(key == _ITS_VALUE, F.get(F.map_values(fields), index - 1))
        return F.when(is_string(key), key).otherwise(long_name)

    return F.transform(F.map_keys(fields), resolve_name)


def deduplicate_fields(names: Column, values: Column) -> Column:
    """Returns an object's fields as (name, value) structs, keeping the last one for each name."""

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), field["name"]
        )

    fields = F.zip_with(
        names, values, lambda k, v: F.struct(k.alias("name"), v.alias("value"))
    )
    all_distinct = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(all_distinct, fields).otherwise(F.filter(fields, is_last_occurrence))


def token(tokens: Column, field: str) -> Column:
    """Returns the token for one field of a parsed object."""
    return tokens[_STRING_MARKER + field]


def member(value: Column, field: str) -> Column:
    """Returns a nested field's token from an object token, or null for any other token."""
    parsed = F.from_json(value, _object_type([field]), _STRICT_JSON_OPTIONS)
    return F.when(F.startswith(value, F.lit("{")), token(parsed, field))


def is_string(value: Column) -> Column:
    return F.startswith(value, F.lit(_STRING_MARKER))


def json_type(value: Column) -> Column:
    """Returns the token's type: 'null', 'string', 'array', 'object', 'boolean' or 'number'."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(F.isnull(value), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Returns the content of a string, or null for any other token."""
    return F.when(is_string(value), F.substr(value, F.lit(2)))


def as_text(value: Column) -> Column:
    """Returns the content of a string, or the compact JSON text of any other token."""
    # The parser escapes characters above U+FFFF. A round trip through a variant unescapes them.
    unescaped = F.when(
        F.like(value, F.lit(r"[%\\uD%")), F.to_json(F.try_parse_json(value))
    )
    return F.coalesce(as_string(value), _remove_markers(F.coalesce(unescaped, value)))


def as_number(value: Column, sql_type: str = "double") -> Column:
    """Returns the value of an unquoted number, or null for any other token."""
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    return F.when(~is_string(value), F.replace(value, F.lit('"')).try_cast(sql_type))


def as_lenient_number(value: Column) -> Column:
    """Casts a number or numeric string to double. Returns null for any other token."""
    return F.when(
        ~is_string(value) | value.rlike(_QUOTED_NUMBER), value.try_cast("double")
    )


def as_text_array(value: Column) -> Column:
    """Applies :func:`as_text` to each element of an array. Returns null for any other token."""
    items = F.transform(
        F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS), as_text
    )
    return F.when(value == "[]", F.array()).when(F.startswith(value, F.lit("[")), items)


def _add_markers(text: Column, verbatim: Collection[str] = ()) -> Column:
    marked = text
    # Convert escaped backslashes and quotes to Unicode escapes first, leaving only delimiter quotes.
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + _STRING_MARKER),
    ):
        marked = F.replace(marked, F.lit(old), F.lit(new))
    rewritten = F.regexp_replace(
        F.regexp_replace(marked, _NEXT_NUMBER, '$1"$2"'),
        _NEXT_LONG_NAME,
        f'$1"{_LONG_NAME}":$2,"{_ITS_VALUE}"',
    )
    needs_rewrite = F.octet_length(text) > _LONG_NAME_CHARS
    if verbatim:
        # An escape sequence could hide a field name from the regex, so check for backslashes too.
        names = "|".join(map(re.escape, sorted(verbatim)))
        needs_rewrite |= F.contains(text, F.lit("\\")) | text.rlike(
            f'"(?:{names}){_CONTAINS_NUMBER}'
        )
    return F.when(needs_rewrite, rewritten).otherwise(marked)


def _remove_markers(compact_json: Column) -> Column:
    with_restored_names = F.regexp_replace(compact_json, _MOVED_NAME, "$1")
    return F.regexp_replace(with_restored_names, _ANY_STRING, "$1$2$3")


def _object_type(fields: Iterable[str]) -> str:
    field_ddl = "".join(
        f"`{_STRING_MARKER}{name.replace('`', '``')}`: string, " for name in fields
    )
    return f"struct<{field_ddl}end: string>"


def _parse(marked: Column, value_type: str, trailer: str) -> Column:
    envelope = F.concat(F.lit('{"items":['), marked, F.lit(f",{trailer}]}}"))
    return F.from_json(
        envelope, f"items array<{value_type}>, damage string", _STRICT_JSON_OPTIONS
    )


def _extract_trailer(envelope: Column) -> Column:
    return F.get(envelope["items"], 1)


def _extract_content(envelope: Column, sentinel: Column) -> Column:
    return F.when(
        F.isnull(envelope["damage"]) & F.isnotnull(sentinel),
        F.get(envelope["items"], 0),
    )
