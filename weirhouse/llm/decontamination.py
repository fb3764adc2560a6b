"""Detect benchmark passages in training texts, and remove those passages or the documents that contain them.

Every n-gram of a text is hashed and looked up in a broadcast set of the benchmark's n-gram hashes during the scan.
Only the hits are shuffled; they are then compared word for word to rule out hash collisions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from weirhouse.functions.binding import let, with_column_evaluated_once
from weirhouse.llm.tables import (
    join_column,
    row_key,
    broadcast_if_small,
    get_temp_column_names,
)
from weirhouse.llm.text import (
    WORD_PATTERN,
    SEPARATOR_PATTERN,
    indices,
    tokenize,
    shingles,
    text_or_empty,
)
from weirhouse.sources.workspace import store


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, as a DataFrame of ``item_id`` and ``text``, and the settings for detecting contamination.

    Matching ignores ASCII punctuation and case. Each item yields all its n-grams of ``window`` words; a shorter item
    yields a single n-gram, and one with no words or null text yields none. An item with a null id is matched but left
    out of ``item_ids``. A document is contaminated if at least ``percent`` percent of its words match. Each broadcast
    is limited to roughly ``hashes_per_scan`` hashes: a larger benchmark is split into blocks, with one scan per block.
    """

    items: DataFrame
    window: int = 13
    percent: int = 5
    hashes_per_scan: int = 8_000_000


def mark_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based indices), the sorted matching ``item_ids``, and ``contaminated``.

    A null or empty text has no words and is not contaminated; long texts are scanned in full. Each row is evaluated on
    its own text, even if its id is null or duplicated. Empty input returns no rows, and an empty benchmark produces no
    hits. Existing columns with these names are overwritten.
    """
    marked, overlap_col = _with_overlap(docs, benchmark, id_col, text_col)
    overlap = col(overlap_col)
    columns = {
        "n_words": regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast(
            "long"
        ),
        "hit_words": coalesce(overlap["hit_words"], array()),
        "item_ids": coalesce(overlap["item_ids"], array()),
        "contaminated": coalesce(overlap["contaminated"], lit(False)),
    }
    return marked.withColumns(columns).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags as contaminated, leaving the rest unchanged."""
    marked, overlap_col = _with_overlap(docs, benchmark, id_col, text_col)
    return marked.where(~col(overlap_col)["contaminated"].eqNullSafe(True)).drop(
        overlap_col
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every matched word and its trailing punctuation. Other texts and columns are unchanged."""
    marked, overlap_col = _with_overlap(docs, benchmark, id_col, text_col)
    text = col(text_col)
    hit_words = col(overlap_col)["hit_words"]
    return marked.withColumn(
        text_col, when(hit_words.isNull(), text).otherwise(_cut(text, hit_words))
    ).drop(overlap_col)


def _cut(text: Column, hit_words: Column) -> Column:
    def concat_unmatched(tokens: Column) -> Column:
        return array_join(
            transform(
                array_except(indices(size(tokens)), hit_words), lambda i: tokens[i]
            ),
            "",
        )

    prefix = regexp_extract(text, f"^{SEPARATOR_PATTERN}", 0)
    return concat(
        prefix,
        let(
            regexp_extract_all(text, lit(WORD_PATTERN + SEPARATOR_PATTERN), 0),
            concat_unmatched,
        ),
    )


def _with_overlap(
    docs: DataFrame, benchmark: Benchmark, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Add a benchmark overlap struct, null for texts without hits. Return the DataFrame and the new column's name."""
    ngram_index, metrics = store(
        _build_ngram_index(benchmark), widths=collect_set(size("gram"))
    )
    doc_ngrams = _explode_ngrams(
        docs, sorted(metrics["widths"]) or [benchmark.window], id_col, text_col
    )
    n_scans = max(1, math.ceil(metrics["rows"] / benchmark.hashes_per_scan))

    def scan_block(block_id: int) -> DataFrame:
        hashes = ngram_index.select(_gram_hash().alias("hash")).where(
            pmod("hash", lit(n_scans)) == block_id
        )
        return store(
            doc_ngrams.join(broadcast(hashes), _gram_hash() == col("hash"), "left_semi")
        )[0]

    hits = reduce(DataFrame.union, map(scan_block, range(n_scans))).join(
        broadcast_if_small(ngram_index), "gram"
    )
    spans = collect_set(
        struct("start", (col("start") + size("gram") - 1).alias("last"))
    )
    hits_per_doc = hits.groupBy("key", "n_words").agg(
        _sorted_union(
            transform(spans, lambda span: sequence(span["start"], span["last"]))
        ).alias("hit_words"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    is_contaminated = (
        size("hit_words").cast("long") * 100
        >= col("n_words").cast("long") * benchmark.percent
    )
    overlaps = hits_per_doc.select(
        "key", struct("hit_words", "item_ids", is_contaminated.alias("contaminated"))
    )
    (overlap_col,) = get_temp_column_names(docs, 1)
    return (
        join_column(docs, row_key(id_col, text_col), overlaps, overlap_col),
        overlap_col,
    )


def _gram_hash() -> Column:
    return xxhash64("gram")


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _build_ngram_index(benchmark: Benchmark) -> DataFrame:
    """Return each distinct n-gram, as an array of words, with the ids of the items that contain it."""
    items = benchmark.items.select(
        "item_id", tokenize(text_or_empty("text")).alias("words")
    ).where(size("words") > 0)
    width = least(size("words"), lit(benchmark.window))
    ngrams = items.select(
        "item_id", explode(shingles(col("words"), width)).alias("gram")
    )
    ngram_index = ngrams.groupBy("gram").agg(collect_set("item_id").alias("item_ids"))
    return ngram_index.withColumn("gram", split("gram", " "))


def _explode_ngrams(
    docs: DataFrame, widths: list[int], id_col: str, text_col: str
) -> DataFrame:
    """Return one row per word n-gram, for each n in ``widths``."""
    key_and_words = struct(
        row_key(id_col, text_col).alias("key"),
        tokenize(text_or_empty(text_col)).alias("words"),
    )
    tokenized = with_column_evaluated_once(
        docs.select(key_and_words.alias("parts")), "parts", col("parts")
    )
    with_width = tokenized.select("parts.*", explode(lit(widths)).alias("width"))
    with_start = with_width.withColumn(
        "start", explode(indices(size("words") - col("width") + 1))
    )
    ngram = F.slice("words", col("start") + 1, col("width"))
    return with_start.select(
        "key", size("words").alias("n_words"), "start", ngram.alias("gram")
    )
