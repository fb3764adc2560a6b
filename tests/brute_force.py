"""Brute-force reference implementations for logic that SQL cannot express. They share no code with the library."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import read_records
from tests.lakes import REQUIRED_COLUMNS

_SQL_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "date32[day]": "date",
    "large_string": "string",
}
_SQL_NAMES |= {"timestamp[us]": "timestamp_ntz"}

# A primitive type name, ("struct", [(name, type, nullable)]), ("array", element) or ("map", key, value).
Type = str | tuple


def arrow_to_sql_type(arrow_type: pa.DataType) -> Type:
    if pa.types.is_dictionary(arrow_type):
        return arrow_to_sql_type(arrow_type.value_type)
    if pa.types.is_struct(arrow_type):
        return "struct", [
            (field.name, arrow_to_sql_type(field.type), field.nullable)
            for field in arrow_type
        ]
    if pa.types.is_map(arrow_type):
        return (
            "map",
            arrow_to_sql_type(arrow_type.key_type),
            arrow_to_sql_type(arrow_type.item_type),
        )
    if pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type):
        return "array", arrow_to_sql_type(arrow_type.value_type)
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    return _SQL_NAMES.get(str(arrow_type), str(arrow_type))


def parse_schema_json(schema_json: str | None) -> Type | None:
    def parse_type(node: dict | str) -> Type:
        if isinstance(node, str):
            return node
        if node["type"] == "struct":
            return "struct", [
                (field["name"], parse_type(field["type"]), field["nullable"])
                for field in node["fields"]
            ]
        if node["type"] == "array":
            return "array", parse_type(node["elementType"])
        return "map", parse_type(node["keyType"]), parse_type(node["valueType"])

    try:
        parsed_type = parse_type(json.loads(schema_json))
    except (ValueError, TypeError, KeyError):
        return None
    return parsed_type if parsed_type[0] == "struct" else None


def spelled(data_type: Type) -> str:
    if isinstance(data_type, str):
        return data_type
    if data_type[0] == "struct":
        return (
            "struct<"
            + ",".join(
                f"{name}:{spelled(field_type)}" for name, field_type, _ in data_type[1]
            )
            + ">"
        )
    return f"{data_type[0]}<{','.join(map(spelled, data_type[1:]))}>"


def children(data_type: Type) -> list[tuple] | None:
    inner_type = data_type[1] if data_type[0] == "array" else data_type
    return inner_type[1] if inner_type[0] == "struct" else None


def iter_fields(
    parent: Type, path: tuple = (), in_array: bool = False
) -> Iterator[tuple]:
    """Recursively yield ``(path, type, nullable, in_array)`` for every field."""
    for name, data_type, nullable in children(parent) or []:
        yield (*path, name), data_type, nullable, in_array
        yield from iter_fields(
            data_type, (*path, name), in_array or data_type[0] == "array"
        )


def diff_schemas(
    old: Type, new: Type, lost: str = "missing", gained: str = "unexpected"
) -> list[tuple[str, str]]:
    old_fields, new_fields = (
        {name: field_type for name, field_type, _ in children(schema)}
        for schema in (old, new)
    )
    changes = [(name, lost) for name in old_fields if name not in new_fields]
    changes += [(name, gained) for name in new_fields if name not in old_fields]
    for name in old_fields.keys() & new_fields.keys():
        old_type, new_type = old_fields[name], new_fields[name]
        if (
            old_type[0] == new_type[0]
            and children(old_type) is not None
            and children(new_type) is not None
        ):
            changes += [
                (f"{name}.{path}", change)
                for path, change in diff_schemas(old_type, new_type, lost, gained)
            ]
        elif spelled(old_type) != spelled(new_type):
            changes.append((name, "retyped"))
    return changes


@dataclass
class ParquetFileRecord:
    """One row of ``parquet_files``."""

    file_path: str
    updated_at: datetime
    file_bytes: bytes | None

    def opened(self) -> pq.ParquetFile | None:
        if not self.file_path.endswith(".parquet"):
            return None
        try:
            return pq.ParquetFile(pa.BufferReader(self.file_bytes or b""))
        except (pa.ArrowException, OSError):
            return None

    def schema(self) -> Type:
        return arrow_to_sql_type(pa.struct(self.opened().schema_arrow))

    def drift(self) -> list[tuple[str, str]]:
        return (
            diff_schemas(arrow_to_sql_type(pa.struct(REQUIRED_COLUMNS)), self.schema())
            if self.opened()
            else []
        )

    def rows(self, columns: list[str] | None = None) -> list[dict] | None:
        try:
            return self.opened().read(columns).to_pylist()
        except (pa.ArrowException, OSError, UnicodeDecodeError):
            return None

    def verdict(self) -> str | None:
        if not self.opened():
            return "They are not Parquet files"
        if self.drift():
            return "schema does not match in the columns: " + ", ".join(
                sorted(path for path, _ in self.drift())
            )
        return "Unknown error" if self.rows() is None else None


def read_parquet_file_records(lake: str) -> list[ParquetFileRecord]:
    files = (
        ParquetFileRecord(**record) for record in read_records(lake, "parquet_files")
    )
    return [file for file in files if not file.file_path.endswith(("/", "/_SUCCESS"))]
