"""Flatten nested schemas into lists of fields, and diff two flattened schemas.

A task flattens a schema in Spark's JSON format to an array of ``FIELD_TYPE`` structs. Spark can then treat it as
ordinary data: explode it into catalogs, or match two arrays by field name to compare them.
"""

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    from_json,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.functions.binding import let
from weirhouse.functions.json_text import replace_lone_surrogates, parse_json_object

FIELD_TYPE = pa.struct(
    [
        # The quoted field names, starting at the root. Unlike field_path, it distinguishes "a.b" from b nested in a.
        # Null for a field shadowed by a later one of the same name, and for all its descendants.
        ("address", pa.string()),
        ("parent_address", pa.string()),
        ("field_path", pa.string()),
        ("depth", pa.int32()),
        # The full type for a leaf; "struct" or "array<struct>" for a field whose children are listed.
        ("type_text", pa.string()),
        # The type name as written in the schema, or "struct", "array" or "map" for complex types.
        ("type_name", pa.string()),
        ("is_leaf", pa.bool_()),
        ("is_nullable", pa.bool_()),
        # One letter for each enclosing field: "s" for a struct, "a" for an array of structs.
        ("nesting", pa.string()),
    ]
)
FIELD_LIST_TYPE = pa.list_(FIELD_TYPE)

# Required members of each kind of node in the schema JSON, with their Python types.
_FIELD_MEMBERS = {"name": str, "type": (str, dict), "nullable": bool, "metadata": dict}
_TYPE_MEMBERS = {
    "struct": {"fields": list},
    "array": {"elementType": (str, dict), "containsNull": bool},
    "map": {
        "keyType": (str, dict),
        "valueType": (str, dict),
        "valueContainsNull": bool,
    },
}


def _validate_members(node: Any, required_members: dict | None) -> dict:
    if not required_members or not isinstance(node, dict):
        raise ValueError("Not a well-formed schema")
    for name, python_type in required_members.items():
        if not isinstance(node.get(name), python_type):
            raise ValueError(f"Not a well-formed schema: no {name}")
    return node


def _get_type_kind(data_type: str | dict) -> str | None:
    if isinstance(data_type, str):
        return None
    return _validate_members(data_type, _TYPE_MEMBERS.get(str(data_type.get("type"))))[
        "type"
    ]


def _fields(struct: dict) -> list[dict]:
    return [_validate_members(field, _FIELD_MEMBERS) for field in struct["fields"]]


def _quote_identifier(name: str) -> str:
    return name if name.isidentifier() else "`" + name.replace("`", "``") + "`"


def _get_type_tokens(data_type: dict) -> list[str | dict]:
    """Return the string tokens and nested types that make up a complex type's string form."""
    match _get_type_kind(data_type):
        case "array":
            return ["array<", data_type["elementType"], ">"]
        case "map":
            return ["map<", data_type["keyType"], ",", data_type["valueType"], ">"]
    tokens = [
        token
        for field in _fields(data_type)
        for token in (",", f"{_quote_identifier(field['name'])}:", field["type"])
    ]
    return ["struct<", *tokens[1:], ">"]


def _format_type(data_type: str | dict) -> str:
    parts, stack = [], [data_type]
    while stack:
        token = stack.pop()
        if isinstance(token, str):
            parts.append(token)
        else:
            stack += reversed(_get_type_tokens(token))
    return "".join(parts)


def flatten_schema(schema: dict) -> list[tuple]:
    """Return a schema's fields as ``FIELD_TYPE`` tuples, descending only into structs and arrays of structs.

    Raises ValueError if ``schema`` is not a well-formed struct.
    """
    if _get_type_kind(schema) != "struct":
        raise ValueError("Not a struct schema")
    flat_fields, stack = [], [(schema, "", "", "")]
    while stack:
        struct, parent_address, prefix, nesting = stack.pop()
        fields = _fields(struct)
        fields_by_name = (
            {field["name"]: field for field in fields}
            if parent_address is not None
            else {}
        )
        for field in fields:
            name, data_type = field["name"], field["type"]
            address = (
                parent_address + json.dumps(name)
                if fields_by_name.get(name) is field
                else None
            )
            path = prefix + replace_lone_surrogates(name)
            kind = _get_type_kind(data_type)
            inner_type = data_type["elementType"] if kind == "array" else data_type
            is_leaf = _get_type_kind(inner_type) != "struct"
            if is_leaf:
                type_text = replace_lone_surrogates(_format_type(data_type))
            else:
                type_text = "struct" if kind == "struct" else "array<struct>"
                stack.append((inner_type, address, f"{path}.", nesting + kind[0]))
            location = (address, parent_address, path, len(nesting) + 1)
            flat_fields.append(
                (
                    *location,
                    type_text,
                    kind or type_text,
                    is_leaf,
                    field["nullable"],
                    nesting,
                )
            )
    return flat_fields


def _flatten_schema_json(schema_json: str | None) -> list[tuple] | None:
    try:
        return flatten_schema(parse_json_object(schema_json) or {})
    except ValueError:
        return None


def parse_schema_fields(schema_json: Column) -> Column:
    """Return the fields of a schema stored as JSON, or null if the text is not a well-formed struct schema."""

    def flatten_batch(json_strings: pa.Array) -> pa.Array:
        encoded = json_strings.dictionary_encode()
        flattened = [
            _flatten_schema_json(text) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(flattened, FIELD_LIST_TYPE).take(encoded.indices)

    return arrow_udf(flatten_batch, from_arrow_type(FIELD_LIST_TYPE))(schema_json)


def fields_literal(fields: list[tuple]) -> Column:
    """Return the result of ``flatten_schema`` as a literal column."""
    fields_json = json.dumps([dict(zip(FIELD_TYPE.names, field)) for field in fields])
    return from_json(lit(fields_json), from_arrow_type(FIELD_LIST_TYPE))


def schema_signature(fields: list[tuple]) -> set[tuple]:
    """Return a schema's ``(address, type_text)`` pairs. Signatures are equal if ``diff_schemas`` finds no changes."""
    return {
        (address, type_text)
        for address, _, _, _, type_text, *_ in fields
        if address is not None
    }


def diff_schemas(
    expected: Column, actual: Column, lost: str = "missing", gained: str = "unexpected"
) -> Column:
    """Return ``array<struct<field_path, change>>`` for the fields that differ between two flattened schemas.

    Fields are matched by exact name; order and nullability are ignored. ``change`` is ``lost``, ``gained`` or
    ``retyped``. A changed struct is reported once, without its descendants. Matching is a full outer join within
    each row, so it needs no shuffle.
    """

    def index_by_address(fields: Column) -> Column:
        unshadowed = F.filter(fields, lambda field: field["address"].isNotNull())
        return map_from_entries(
            transform(unshadowed, lambda field: F.struct(field["address"], field))
        )

    def compare_fields(address: Column, old: Column, new: Column) -> Column:
        field = coalesce(old, new)
        is_retyped = (old["type_text"] != new["type_text"]) | (
            old["nesting"] != new["nesting"]
        )
        change = (
            when(new.isNull(), lost)
            .when(old.isNull(), gained)
            .when(is_retyped, "retyped")
        )
        diff = F.struct(field["field_path"].alias("field_path"), change.alias("change"))
        return when(
            change.isNotNull(),
            F.struct(field["parent_address"].alias("parent"), diff.alias("found")),
        )

    def drop_nested_diffs(diffs: Column) -> Column:
        outermost_diffs = F.filter(
            map_values(diffs),
            lambda diff: (diff["parent"] == "")
            | try_element_at(diffs, diff["parent"]).isNull(),
        )
        return outermost_diffs["found"]

    diffs_by_address = map_zip_with(
        index_by_address(expected), index_by_address(actual), compare_fields
    )
    return let(
        map_filter(diffs_by_address, lambda address, diff: diff.isNotNull()),
        drop_nested_diffs,
    )
