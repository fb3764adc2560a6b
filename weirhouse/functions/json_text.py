"""Strict parsing of strings that may not be valid JSON, and ASCII-only JSON serialisation.

``from_json`` alone is too permissive: it ignores trailing content and coerces any value into a string field. The
input is therefore wrapped in an envelope whose last key is parsed only if there is no trailing content, and every
string in the input, including keys, is prefixed with a tag that no other JSON type can start with.
"""

import json
import re
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from weirhouse.functions.binding import let

_STRING_TAG = "s"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_BRACKET_OR_TEXT = re.compile(
    r'[][{}]|(?:[^][{}"]++|"(?:[^"\\]++|\\.)*+"?)++', re.DOTALL
)
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def _parse_tagged(text: Column, tagged_schema: str) -> Column:
    tagged_json = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    document = concat(lit('{"envelope":{"value":'), tagged_json, lit(',"end":null}}'))

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            map_keys(parsed["envelope"]) == lit(["value", "end"])
        )
        return when(is_valid, parsed["envelope"]["value"])

    return let(
        from_json(
            document,
            f"envelope map<string,{tagged_schema}>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def _is_string(value: Column) -> Column:
    return value.isNotNull() & value.startswith(_STRING_TAG)


def _strip_tag(value: Column) -> Column:
    return when(_is_string(value), substr(value, lit(len(_STRING_TAG) + 1)))


def extract_string_fields(text: Column, *field_names: str) -> Column:
    """Return a struct of the given fields, or null unless the entire ``text`` is a valid JSON object.

    Missing and non-string fields are null. For duplicate keys, the last value is used.
    """
    fields_ddl = ",".join(f"`{_STRING_TAG}{name}`:string" for name in field_names)
    return let(
        _parse_tagged(text, f"struct<{fields_ddl}>"),
        lambda parsed: when(
            parsed.isNotNull(),
            struct(
                *(
                    _strip_tag(parsed[_STRING_TAG + name]).alias(name)
                    for name in field_names
                )
            ),
        ),
    )


def parse_labelled_lists(text: Column, label_key: str, items_key: str) -> Column:
    """Parse ``[{label_key: string, items_key: [string]}]`` into an array of structs; return null for other input."""

    def is_valid_entry(entry: Column) -> Column:
        return _is_string(entry[_STRING_TAG + label_key]) & forall(
            entry[_STRING_TAG + items_key], _is_string
        )

    def strip_entry_tags(entry: Column) -> Column:
        return struct(
            _strip_tag(entry[_STRING_TAG + label_key]).alias(label_key),
            transform(entry[_STRING_TAG + items_key], _strip_tag).alias(items_key),
        )

    return let(
        _parse_tagged(
            text,
            f"array<struct<`{_STRING_TAG}{label_key}`:string,`{_STRING_TAG}{items_key}`:array<string>>>",
        ),
        lambda entries: when(
            forall(entries, is_valid_entry), transform(entries, strip_entry_tags)
        ),
    )


def to_json_literal(text: Column) -> Column:
    """Serialise ``text`` as a JSON string in printable ASCII with lowercase hex escapes, or as JSON ``null``."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    literal = replace(btrim(json_array, lit("[]")), lit("\x7f"), lit(r"\u007f"))
    tokens = regexp_extract_all(literal, lit(r"\\u....|(?:[^\\]++|\\[^u])++"), 0)
    normalised_tokens = transform(
        tokens,
        lambda token: when(token.startswith("\\u"), _lower_hex(token)).otherwise(token),
    )
    return array_join(normalised_tokens, "")


def _lower_hex(escape: Column) -> Column:
    return translate(escape, "ABCDEF", "abcdef")


def _parse_json(text: str, replacements: list) -> Any:
    """Parse JSON, substituting the next of ``replacements`` for each ``NaN``; raise ``ValueError`` if none remain."""
    remaining = replacements[::-1]

    def resolve_placeholder(name: str) -> Any:
        if not remaining:
            raise ValueError(f"{name} is not JSON")
        return remaining.pop()

    return json.loads(text, parse_int=float, parse_constant=resolve_placeholder)


def _parse_json_iteratively(text: str) -> Any:
    """Parse JSON of any depth by parsing each object or array separately, with placeholders for nested ones."""
    stack = [([], [])]
    for token in _BRACKET_OR_TEXT.findall(text):
        if token in ("{", "["):
            stack[-1][0].append("NaN")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("}", "]") and len(stack) > 1:
            tokens, children = stack.pop()
            stack[-1][1].append(_parse_json("".join(tokens), children))
    tokens, children = stack[-1]
    return _parse_json("".join(tokens), children)


def _parse_json_any_depth(text: str) -> Any:
    try:
        return _parse_json(text, [])
    except RecursionError:
        return _parse_json_iteratively(text)


def parse_json_object(text: str | None) -> dict[str, Any] | None:
    """Parse the entire ``text`` as a JSON object of any depth; return None if it is invalid or not an object."""
    try:
        value = _parse_json_any_depth(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, as Spark's parser does. They are valid JSON escapes but cannot be encoded as UTF-8."""
    return text if text.isascii() else text.encode(errors="replace").decode()
