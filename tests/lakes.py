"""Small test data lakes. All data is synthetic, including the deliberately corrupt files and malformed strings.

The edge-case lake has nulls in every nullable column, duplicate rows, ties, cycles and boundary-case strings for every
rule. Each table is skewed so that one hot key holds about a third of the rows.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq

Value = TypeVar("Value")

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
_MESSAGE_COLUMNS = dict.fromkeys(
    ["comunicacion_id", "user_id", "fecha", "estado"], TEXT
)
_FILE_COLUMNS = {"file_path": TEXT, "updated_at": TIME, "file_bytes": pa.binary()}
_ROW_COUNT_TABLES = ["customer", "supplier", "part", "orders", "lineitem", "events"]
COLUMNS = {
    "messages": {
        "record_id": LONG,
        **_MESSAGE_COLUMNS,
        "canal": TEXT,
        "detalle": TEXT,
        "received_at": TIME,
    },
    "trusted_messages": {**_MESSAGE_COLUMNS, "received_at": TIME},
    "csv_files": _FILE_COLUMNS,
    "parquet_files": _FILE_COLUMNS,
    "flows": {
        "entity": TEXT,
        "table_id": LONG,
        "file_format": TEXT,
        "is_stream": pa.bool_(),
        "raw_path": TEXT,
    }
    | {
        "trusted_path": TEXT,
        "error_path": TEXT,
        "days_back": pa.int32(),
        "required_schema": TEXT,
    },
    "object_listing": {
        "object_name": TEXT,
        "bucket_name": TEXT,
        "revision": LONG,
        "size_bytes": LONG,
    }
    | {"updated_at": TIME, "checksum": TEXT},
    "table_history": {
        "table_id": LONG,
        "commit_version": LONG,
        "committed_at": TIME,
        "operation": TEXT,
    }
    | {"operation_metrics": pa.map_(TEXT, TEXT)},
    "table_rows": {"table_id": LONG, "loaded_at": TIME, "row_json": TEXT},
    "table_schemas": {"table_id": LONG, "commit_version": LONG, "schema_json": TEXT},
    "run_log": {
        "run_id": LONG,
        "entity": TEXT,
        "operation_metrics": pa.map_(TEXT, LONG),
    }
    | {
        "errors": pa.map_(TEXT, TEXT),
        "batch_id": LONG,
        "duration_s": pa.float64(),
        "finished_at": TIME,
    },
    "raised_errors": {
        "error_id": LONG,
        "cause_id": LONG,
        "entity": TEXT,
        "raised_at": TIME,
    }
    | {
        "is_captured": pa.bool_(),
        "error_source": TEXT,
        "error_text": TEXT,
        "triage": TEXT,
    },
    **dict.fromkeys(_ROW_COUNT_TABLES, {"id": LONG}),
}

# Time boundaries used by the jobs, a time in New York's DST gap, and the microsecond before each.
_TIME_BOUNDARIES = [
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 5, 10),
    datetime(2024, 5, 25),
]
_TIME_BOUNDARIES += [
    datetime(2024, 5, 25, 5),
    datetime(2024, 6, 2),
    datetime(2024, 3, 10, 2, 30),
]
TIMES = [
    *_TIME_BOUNDARIES,
    *(boundary - timedelta(microseconds=1) for boundary in _TIME_BOUNDARIES),
]

NUMBERS = [
    "7",
    "007",
    " 8 ",
    "\t8",
    "8\n",
    "",
    "+5",
    "-5",
    "٣",
    "1e3",
    "1.0",
    "9" * 18,
    "9" * 19,
    "0" * 20 + "1",
    None,
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
    " 2024-05-01",
    "2024-5-1",
]
DATES += ["2024-05-01\n", "2024-05-01 00:00:00", "", None]
STATUSES = ["Leído", "Lei\u0301do", "leído", " Leído", "", None]
JSON_TEXTS = [
    '{"message": "m", "source": "s", "error": "e"}',
    ' \n{"message": "a\\u00f1o \\"q\\" \\ud83d\\ude00 \\\\", "source": null, "error": 5}\t',
    '{"message": "first", "message": 1, "source": 2, "source": "last", "Error": "x"}',
    '{"m\\u0065ssage": "", "error": {"message": "inner"}, "source": ["s"]}',
    "{}",
    "{'message': 'single'}",
    '{"message": "cut',
    '{"message": "m"} trailing',
    '{"message": "m"}{"message": "n"}',
    '{"message": "m"}}',
    '{"message": "m"},"end":true',
    '{"message": "m"},"end":null}}',
    '{"message": "m",}',
    '{"message": NaN}',
    '{"message": 01}',
    '{"message": "raw\nbreak"}',
    '{"other": "bad \\x escape"}',
    '[{"message": "m"}]',
    '"text"',
    "null",
    "",
]

CSV_HEADER = b"comunicacion_id,user_id,fecha,estado,nota"
VALID_CSV_LINES = [
    "1,2,2024-02-29,Leído,nota",
    ",,,,",
    '"","","","",""',
    '"+1","-2","0001-01-01","a,b","say ""hi"""',
]
VALID_CSV_LINES += [
    "9223372036854775807,-9223372036854775808,,\\, x ",
    "0" * 25 + "1,2,,a\rb,😀",
]
VALID_CSV_LINES += ['1,2,,"""","\\"', "1,2,,\x00,"]
INVALID_CSV_LINES = [
    "1,2,2024-02-29,a",
    "1,2,,a,b,c",
    "1;2;;a;b",
    '1,2,,"open,b',
    '1,2,,a"b,c',
    '1,2,,"a"b,c',
    '1,2,, "a",c',
]
INVALID_CSV_LINES += [
    " 1,2,,a,b",
    "9223372036854775808,x,x,a,b",
    "1,+,,a,b",
    "1,٣,,a,b",
    "1,2,2023-02-29,a,b",
]
INVALID_CSV_LINES += [
    " ",
    "1.0,2,,a,b",
    "1,2,0000-01-01,a,b",
    "1,2,2024-5-1,a,b",
    CSV_HEADER.decode(),
]

ENVIO_TYPE = pa.struct([("via", TEXT), ("costo", pa.decimal128(10, 2))])
INTENTO_TYPE = pa.struct([("numero", pa.int32()), ("codigo", TEXT)])
REQUIRED_COLUMNS = {
    **_MESSAGE_COLUMNS,
    "envio": ENVIO_TYPE,
    "intentos": pa.list_(INTENTO_TYPE),
}


def append_rows(lake: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet part file."""
    table_dir = lake / f"{name}.parquet"
    columns = COLUMNS[name]
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_lake(lake: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as two part files. Tables missing from ``tables`` are written empty."""
    for name in COLUMNS:
        rows = tables.get(name, [])
        append_rows(lake, name, rows[::2])
        append_rows(lake, name, rows[1::2])
    return str(lake)


def parquet_bytes(
    schema: Mapping[str, pa.DataType] | pa.Schema,
    rows: Sequence[dict],
    **options: object,
) -> bytes:
    """Serialise ``rows`` to Parquet bytes with the given schema, filling missing fields with null."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(schema)), buffer, **options
    )
    return buffer.getvalue().to_pybytes()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of the edge-case lake, keyed by table name."""
    rng = Random(seed)
    return {
        "messages": _shuffle_with_duplicates(rng, _generate_messages(rng)),
        "trusted_messages": [
            (key, *_generate_message(rng)[1:], rng.choice(TIMES))
            for key in ["", "007", *"1234567a"]
        ],
        "csv_files": _generate_file_rows(rng, "csv", _generate_csv_contents(rng)),
        "parquet_files": _generate_file_rows(
            rng, "parquet", _generate_parquet_contents(rng)
        ),
        "flows": _generate_flows(rng),
        "object_listing": _shuffle_with_duplicates(rng, _generate_objects(rng)),
        "table_history": _shuffle_with_duplicates(rng, _generate_commits(rng)),
        "table_rows": [
            (_skewed_choice(rng, range(9)), rng.choice([*TIMES, None]), "{}")
            for _ in range(60)
        ],
        "table_schemas": [
            (_skewed_choice(rng, range(12)), version, _generate_schema_json(rng))
            for version in range(90)
        ],
        "run_log": _shuffle_with_duplicates(rng, _generate_run_entries(rng)),
        "raised_errors": _shuffle_with_duplicates(rng, _generate_errors(rng)),
        **{name: [(None,)] * n_rows for n_rows, name in enumerate(_ROW_COUNT_TABLES)},
    }


def _skewed_choice(rng: Random, values: Sequence[Value]) -> Value:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _default_or_random(
    rng: Random, default: Value, alternatives: Sequence[Value]
) -> Value:
    return default if rng.random() < 0.7 else rng.choice(alternatives)


def _random_subset(rng: Random, values: Mapping[str, object]) -> dict | None:
    subset = {name: value for name, value in values.items() if rng.random() < 0.85}
    return _default_or_random(rng, subset, [None, {}, values])


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_message(rng: Random) -> tuple:
    message_id = _default_or_random(
        rng, str(_skewed_choice(rng, range(1, 60))), NUMBERS
    )
    message_date = _default_or_random(rng, f"2024-05-0{rng.randint(1, 3)}", DATES)
    return (
        message_id,
        _default_or_random(rng, "1", NUMBERS),
        message_date,
        _skewed_choice(rng, STATUSES),
    )


def _generate_messages(rng: Random) -> list[tuple]:
    channels = ["sms", "correo", "push", "SMS", " push", "", None]
    rows = [
        (
            record_id,
            *_generate_message(rng),
            rng.choice(channels),
            _default_or_random(rng, None, ["", "😀é"]),
            rng.choice(TIMES),
        )
        for record_id in range(-5, 400)
    ]
    return [*rows, (2**63 - 1, "1", "1", "2024-01-01", "old", "sms", None, min(TIMES))]


def _generate_file_rows(
    rng: Random, extension: str, contents: Sequence[bytes | None]
) -> list[tuple]:
    prefixes = ["", "a/", "a/b c/", "año/_oculto/", "a/.x/%20#?*/"]
    files = {
        f"{rng.choice(prefixes)}f{index}.{extension}": content
        for index, content in enumerate(contents)
    }
    edge_case_paths = [
        "a/",
        "empty/",
        "a/_SUCCESS",
        "_SUCCESS",
        "a/x_SUCCESS",
        "a",
        "notes.txt",
        "/",
        "empty//",
        "a/..",
    ]
    edge_case_paths += [
        f"{name}.{extension}"
        for name in ("", "a//x", "/x", "./x", "a/../x", "_x", "x:y", "line\nbreak")
    ]
    edge_case_paths += [
        f"X.{extension.upper()}",
        f"x.{extension}.gz",
        f"x.{extension} ",
        f"x.{extension}/",
    ]
    files |= dict.fromkeys(edge_case_paths, contents[0])
    return [
        (path, _default_or_random(rng, TIMES[3], TIMES), content)
        for path, content in files.items()
    ]


def _generate_csv_contents(rng: Random) -> list[bytes | None]:
    def build_csv(lines: Sequence[str]) -> bytes:
        line_ending = rng.choice([b"\n", b"\r\n", b"\n\n", b"\r\n\r\n"])
        return line_ending.join(
            [CSV_HEADER, *(line.encode() for line in lines)]
        ) + rng.choice([line_ending, b""])

    valid_line = VALID_CSV_LINES[0].encode()
    return [
        *(build_csv([line]) for line in VALID_CSV_LINES + INVALID_CSV_LINES),
        *(
            build_csv(rng.choices(VALID_CSV_LINES * 12 + INVALID_CSV_LINES, k=6))
            for _ in range(25)
        ),
        *(
            None,
            b"",
            b"\n",
            CSV_HEADER,
            b"\xff",
            b"\n" + valid_line,
            b"\xef\xbb\xbfh\n" + valid_line,
        ),
        *(b"h\n\r", b"h\n\r\r\n" + valid_line, b"h\n" + valid_line + b"\r"),
        *(
            b"h\n" + valid_line + b"\n\xff",
            b"h\n" + valid_line + b"\xe9\n",
            b"\xe9\n" + valid_line,
            b"h\n\xed\xa0\x80",
        ),
    ]


def _generate_parquet_contents(rng: Random) -> list[bytes | None]:
    def generate_rows(n_rows: int = 4) -> list[dict]:
        deliveries = [
            None,
            {"via": None, "costo": None},
            {"via": "sms", "costo": Decimal("-1.50")},
        ]
        attempts = [
            None,
            [],
            [None],
            [{"numero": 2, "codigo": None}, {"numero": None, "codigo": "x"}],
        ]
        return [
            dict(
                zip(
                    REQUIRED_COLUMNS,
                    [
                        *_generate_message(rng),
                        rng.choice(deliveries),
                        rng.choice(attempts),
                    ],
                )
            )
            for _ in range(n_rows)
        ]

    def build_corrupt_file(column_index: int) -> bytes:
        content = parquet_bytes(
            REQUIRED_COLUMNS, generate_rows(8), row_group_size=4, use_dictionary=False
        )
        page_offset = (
            pq.read_metadata(pa.BufferReader(content))
            .row_group(1)
            .column(column_index)
            .data_page_offset
        )
        return content[:page_offset] + b"\xff" * 12 + content[page_offset + 12 :]

    reordered_structs = {
        "envio": pa.struct(list(ENVIO_TYPE)[::-1]),
        "intentos": pa.list_(pa.struct(list(INTENTO_TYPE)[::-1])),
    }
    equivalent_types = {
        "estado": pa.dictionary(pa.int32(), TEXT),
        "fecha": pa.large_string(),
    }
    schema_drifts = [
        {
            "extra": pa.list_(TEXT),
            "pairs": pa.map_(TEXT, TEXT),
            "day": pa.date32(),
            "at": TIME,
            "ok": pa.bool_(),
        },
        {
            "envio": pa.struct(
                [("via", TEXT), ("costo", pa.decimal128(12, 2)), ("zona", INTENTO_TYPE)]
            ),
            "envio.zona": TEXT,
        },
        {"envio": TEXT, "intentos": INTENTO_TYPE},
        {"envio": pa.list_(ENVIO_TYPE), "intentos": pa.list_(pa.list_(INTENTO_TYPE))},
        {
            "intentos": pa.list_(
                pa.struct([("numero", LONG), ("más", pa.list_(ENVIO_TYPE))])
            )
        },
        {"Estado": TEXT, "😀": TEXT, "\uffee": TEXT},
        {"user_id": LONG},
        {"fecha": pa.binary()},
    ]
    valid_file = parquet_bytes(REQUIRED_COLUMNS, generate_rows())
    uncompressed_file = parquet_bytes(
        REQUIRED_COLUMNS,
        [{"estado": "marked"}],
        compression="none",
        write_statistics=False,
    )
    return [
        *(
            parquet_bytes(REQUIRED_COLUMNS, generate_rows(9), row_group_size=4)
            for _ in range(10)
        ),
        parquet_bytes(
            dict(reversed((REQUIRED_COLUMNS | reordered_structs).items())),
            generate_rows(9),
        ),
        parquet_bytes(
            REQUIRED_COLUMNS
            | equivalent_types
            | {"intentos": pa.large_list(INTENTO_TYPE)},
            generate_rows(),
        ),
        parquet_bytes(
            pa.schema(REQUIRED_COLUMNS).set(
                3, pa.field("estado", TEXT, nullable=False)
            ),
            [{"estado": "x"}],
        ),
        parquet_bytes(REQUIRED_COLUMNS, []),
        *(
            parquet_bytes(REQUIRED_COLUMNS | drift, [{"estado": "x"}, {}])
            for drift in schema_drifts
        ),
        parquet_bytes({"ESTADO": TEXT, "other": LONG}, [{"ESTADO": "x"}]),
        parquet_bytes({"other": LONG}, [{}, {}, {}]),
        *(
            None,
            b"",
            b"PAR1",
            b"just text, and long enough",
            valid_file[:-9],
            valid_file[:200],
        ),
        *(
            build_corrupt_file(1),
            build_corrupt_file(4),
            uncompressed_file.replace(b"marked", b"ma\xffked"),
        ),
    ]


def _generate_flows(rng: Random) -> list[tuple]:
    valid_paths = [
        "gs://b/a",
        "gs://b/a/b",
        "gs://b/a/",
        "gs://b/ab",
        "gs://b-2.x/a",
        "gs://b/ñ \n",
        "gs://b//",
    ]
    invalid_paths = [None, "", "gs://b", "gs://b/", "gs://B/a", " gs://b/a", "s3://b/a"]
    edges = [
        (
            _skewed_choice(rng, valid_paths + invalid_paths),
            rng.choice([None, "t0", "u0"]),
        )
        for _ in range(30)
    ]
    edges += [(f"t{step}", f"t{step + 1}") for step in range(25)]
    edges += [(f"u{rng.randrange(14)}", f"u{rng.randrange(14)}") for _ in range(18)]
    edges += [("loop1", "loop2"), ("loop2", "loop1")]
    return [
        (
            *(
                f"flow{index}",
                _skewed_choice(rng, range(14)),
                rng.choice(["csv", "parquet"]),
                index % 3 == 0,
                *edge,
            ),
            *(
                _skewed_choice(rng, valid_paths + invalid_paths),
                rng.choice([None, 0, 6, -3, 2**31 - 1]),
            ),
            _default_or_random(rng, _generate_schema_json(rng), [None]),
        )
        for index, edge in enumerate(edges)
    ]


def _generate_objects(rng: Random) -> list[tuple]:
    prefixes = ["a/", "", "/", "//", "a//", "a/b/", "a/b/c/", "ab/", "A/", "ñ \n/"]
    names = [
        "",
        "_SUCCESS",
        "x_SUCCESS",
        "_success",
        "x.csv",
        "x.CSV",
        "x.csv ",
        "a",
        "😀",
        "\uffee",
    ]
    return [
        (
            _skewed_choice(rng, prefixes)
            + rng.choice([rng.choice(names), f"{rng.randrange(40)}.parquet"]),
            *(
                _default_or_random(rng, "b", ["b-2.x", "b/a", "B"]),
                revision,
                _default_or_random(rng, 5, [0, -1, 2**40]),
            ),
            *(
                rng.choice(TIMES),
                _skewed_choice(rng, ["aa", "AA", "", None, str(revision)]),
            ),
        )
        for revision in range(400)
    ]


def _generate_commits(rng: Random) -> list[tuple]:
    operations = [
        "WRITE",
        "MERGE",
        "merge",
        "DELETE",
        "UPDATE",
        "OPTIMIZE",
        "VACUUM START",
        "VACUUM END",
        "optimize",
    ]
    metric_names = ["numOutputRows", "numUpdatedRows", "numDeletedRows"]
    metric_names += [
        "numTargetRowsUpdated",
        "numTargetRowsInserted",
        "numTargetRowsDeleted",
    ]
    edge_case_counts = [text for text in NUMBERS if text != "9" * 18]

    def generate_metrics() -> dict | None:
        return _random_subset(
            rng,
            {
                name: _default_or_random(rng, str(rng.randrange(4)), edge_case_counts)
                for name in metric_names
            },
        )

    commits = [
        (
            _skewed_choice(rng, range(40)),
            version,
            rng.choice(TIMES),
            rng.choice(operations),
            generate_metrics(),
        )
        for version in range(-3, 300)
    ]
    single_commit_histories = [
        (table_id, 0, rng.choice(TIMES), rng.choice(operations), None)
        for table_id in range(100, 260)
    ]
    return commits + single_commit_histories


def _generate_schema_json(rng: Random) -> str:
    def generate_struct(depth: int) -> dict:
        names = rng.choices(
            ["a", "b", "A", "a.b", "ñ", ""], [5, 5, 1, 1, 1, 1], k=rng.randrange(5)
        )
        fields = [
            {
                "name": name,
                "type": generate_type(depth),
                "nullable": rng.random() < 0.5,
                "metadata": {},
            }
            for name in names
        ]
        return {"type": "struct", "fields": fields}

    def generate_type(depth: int) -> dict | str:
        kind = rng.choice(
            ["name", "struct", "struct", "array", "array", "map"] if depth else ["name"]
        )
        if kind == "array":
            return {
                "type": "array",
                "elementType": generate_type(depth - 1),
                "containsNull": rng.random() < 0.5,
            }
        if kind == "map":
            return {
                "type": "map",
                "keyType": "string",
                "valueType": generate_type(depth - 1),
                "valueContainsNull": True,
            }
        return (
            generate_struct(depth - 1)
            if kind == "struct"
            else _default_or_random(rng, "long", ["string", "decimal(10,2)"])
        )

    schema_json = json.dumps(generate_struct(3))
    malformed_schemas = [
        schema_json[:-1],
        schema_json + "}",
        '"long"',
        "",
        '{"type":"struct"}',
        '{"type":"struct","fields":[{"name":"a"}]}',
    ]
    return schema_json if rng.random() < 0.85 else rng.choice(malformed_schemas)


def _generate_run_entries(rng: Random) -> list[tuple]:
    def generate_pipeline_error() -> str:
        message_suffixes = [
            "Error during load stage",
            "Error during extract stage ",
            "Error while starting the data write",
        ]
        error = rng.choice(
            [
                "root ñ",
                None,
                5,
                {"error": "inner"},
                {"error": "e", "original_error": None},
            ]
        )
        for _ in range(rng.choice([1, 2, 40])):
            error = {
                "message": f"Error at 'x': {rng.choice(message_suffixes)}",
                "source": "x",
                "original_error": error,
            }
        return _default_or_random(rng, json.dumps(error), ["no errors", *JSON_TEXTS])

    def generate_error_report() -> str | None:
        valid_entry = {
            "message": rng.choice(["bad", "ñ\n"]),
            "files": rng.choices(["a", "b", 'q"', ""], k=3),
        }
        invalid_entries = [
            {"message": 1, "files": ["a"]},
            {"message": "m", "files": [1]},
            {"message": "m", "files": [None]},
        ]
        invalid_entries += [
            {"message": "m"},
            {"message": "m", "files": "a"},
            {"message": "m", "files": [["a"]]},
            None,
            7,
        ]
        valid_report = json.dumps(
            [valid_entry, {"message": "none", "files": [], "more": 1}, valid_entry]
        )
        edge_case_reports = [
            json.dumps([valid_entry, entry]) for entry in invalid_entries
        ] + [valid_report + "x", valid_report[:-1], json.dumps(valid_entry), "[]"]
        return rng.choice(
            [None, "No errors", valid_report, rng.choice(edge_case_reports)]
        )

    keys = {
        (
            _skewed_choice(rng, range(200)),
            f"flow{_skewed_choice(rng, [*range(31), 99])}",
        )
        for _ in range(500)
    }
    keys |= {(0, f"retired{index}") for index in range(100)}
    return [
        (
            *key,
            _random_subset(
                rng,
                {
                    "rowsRead": rng.choice([0, 9, -1, None]),
                    "rowsWritten": rng.choice([0, 2, None]),
                },
            ),
            _random_subset(
                rng,
                {
                    "DataProcessing": generate_error_report(),
                    "dataProcessing": generate_error_report(),
                }
                | {
                    "PipelineExecution": rng.choice(
                        [
                            "No errors",
                            None,
                            generate_pipeline_error(),
                            generate_pipeline_error(),
                            generate_pipeline_error(),
                        ]
                    )
                },
            ),
            rng.choice([0, 1, 2, None]),
            _default_or_random(
                rng,
                rng.randrange(1, 800) / 8,
                [None, 0.0, -1.0, float("nan"), float("inf"), -float("inf")],
            ),
            rng.choice(TIMES),
        )
        for key in sorted(keys)
    ]


def _generate_errors(rng: Random) -> list[tuple]:
    error_texts = [
        None,
        "x IS NOT A PARQUET FILE",
        "is not a  parquet file",
        "CANNOT BE CAST TO",
        "y cannot be cast to z",
    ]
    error_texts += [
        "Unable to infer schema for Parquet. It must be specified manually.",
        "İSTANBUL ΟΔΟΣ ÑÉ",
        "[x]",
        "%s",
    ]
    error_texts += [
        'tab\t "q" \\ / \b\f\r\n\x00\x1f\x7f é \u2028 😀 \\uABCD \\\\u00E9 \uabcdABCD',
        *JSON_TEXTS,
    ]
    triage_labels = [None, "code", "access", ""]
    cause_ids = [
        None,
        *(
            _skewed_choice(rng, [0, None, 999, *range(error_id)])
            for error_id in range(1, 120)
        ),
    ]
    cause_ids += [*range(119, 190), 191, 193, 194, 192, 192, 195]
    return [
        (
            error_id,
            cause_id,
            "flow0",
            rng.choice(TIMES),
            error_id > 119 or rng.random() < 0.4,
        )
        + (
            rng.choice([None, "Stage", "é'"]),
            error_texts[error_id % len(error_texts)],
            rng.choice(triage_labels),
        )
        for error_id, cause_id in enumerate(cause_ids)
    ]
