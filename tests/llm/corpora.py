"""Small test corpora and assertions shared by the operator tests. All text is synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.llm.tables import SCHEMAS
from weirhouse.sources.storage import as_struct

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "_work0",
    "_WORK1",
    "_salt",
    "key",
    "id",
    "doc",
    "row",
    "rank",
    "digest",
    "words",
    "start",
    "label",
    "a.b",
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), as_struct(schema))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, all set to the same sentinel value."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged, then return the rows as dicts without those columns."""
    assert len(set(df.columns)) == len(df.columns)
    records = [row.asDict(recursive=True) for row in df.collect()]
    assert all(
        [record.pop(name) for name in CONFLICTING_COLUMNS]
        == ["mine"] * len(CONFLICTING_COLUMNS)
        for record in records
    )
    return records


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = Random(seed)
    return " ".join("".join(rng.choices("ghiklmnoprstu", k=6)) for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word replacements or deletions."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "the", generate_text(rng.getrandbits(40), 1)]
        )
    return " ".join(filter(None, words))


def write_corpus(corpus_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write a corpus as Parquet and return its directory. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a corpus with nulls, blank strings, special characters, ties and a very long document.

    The data is skewed, with about a third of the rows in one duplicate group and in one source.
    """
    base_text = generate_text(1, 120)
    benchmark_text = generate_text(2, 20)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "123 ...",
        "one",
        "One",
        "ÉTÉ K",
        "été k",
        "a b",
        "a  b",
        "ab",
        "😀 x\x00y",
    ]
    texts += [base_text] * 30 + [
        base_text.upper(),
        base_text.replace(" ", "\n"),
        base_text + " ",
    ]
    texts += [apply_random_edits(base_text, seed, seed % 5) for seed in range(25)]
    texts += [
        benchmark_text,
        f"{generate_text(3, 380)} {benchmark_text}",
        f"{generate_text(4, 381)} {benchmark_text}",
    ]
    texts += [benchmark_text.upper().replace(" ", ", "), "Short, item!"]
    texts += [
        " ".join(benchmark_text.split()[:12]),
        " ".join(benchmark_text.split()[7:]),
        f"{generate_text(5, 20_000)} {benchmark_text} bob@mail.example",
    ]
    docs = [
        (
            7 * index - 20,
            text,
            None if index % 9 == 0 else "xx",
            [None, "hot", "hot", "Z", "é"][index % 5],
            None,
        )
        for index, text in enumerate(texts)
    ]
    benchmark_items = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, benchmark_text),
        (2, "short ITEM"),
        (3, "ÉTÉ"),
        (4, None),
        (5, "?!"),
        (None, "one"),
    ]
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://www.example.com/en/", "<p>Just this paragraph."),
    ]
    return {"documents": docs, "benchmark": benchmark_items, "pages": pages}


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(map(tuple, rows), pa.struct(to_arrow_schema(as_struct(schema))))
    )
