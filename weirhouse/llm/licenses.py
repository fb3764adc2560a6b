"""Detect licence notices: retrieve candidates with MinHash LSH over sliding windows, then verify exact containment.

Texts are split into windows of ``WINDOW`` shingles with 50% overlap. Templates are indexed by their windows at every
offset, so a text window inside a notice has a matching template window regardless of alignment. Band keys are computed
and looked up during the scan, and each template is compared only with its candidate passages.
"""

import math
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from weirhouse.functions.binding import let, with_column_evaluated_once
from weirhouse.llm.license_templates import NOTICES
from weirhouse.llm.tables import (
    join_column,
    create_literal_df,
    row_key,
    broadcast_if_small,
)
from weirhouse.llm.text import indices, tokenize, shingles, text_or_empty
from weirhouse.sources.workspace import store

SHINGLE_WORDS = 3
WINDOW = 8
_STRIDE = WINDOW // 2
_HASH_MASK = 2**31 - 1
_MAX_ROWS_PER_BAND = 4
_HASH_BUDGET = 96


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``bands`` keys per window, each built from ``rows`` MinHash values."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with the given Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def guaranteeing(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding within the hash budget, falling back to one row per band.

        The false negative rate for windows with the given ``similarity`` is at most ``miss_rate``.
        """
        options = [
            cls(
                (
                    1
                    if similarity >= 1
                    else math.ceil(math.log(miss_rate, 1 - similarity**rows))
                ),
                rows,
            )
            for rows in range(1, _MAX_ROWS_PER_BAND + 1)
        ]
        return next(
            (
                option
                for option in reversed(options)
                if option.bands * option.rows <= _HASH_BUDGET
            ),
            options[0],
        )


def similarity_lower_bound(n_shingles: int, containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of the best-matching pair of notice and template windows.

    Assumes the notice spans the same ``n_shingles`` shingles as its template and retains a ``containment`` fraction
    of them.
    """
    template_window_size = min(n_shingles, WINDOW)
    n_covered = min(template_window_size, (n_shingles + _STRIDE + 1) // 2)
    n_missing = min(
        int((1 - containment) * n_shingles + 1e-9),
        math.ceil((1 - containment) * (WINDOW + _STRIDE)),
    )
    n_shared = max(1, n_covered - n_missing)
    return n_shared / (WINDOW + template_window_size - n_shared)


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    *,
    containment: float = 0.8,
    miss_rate: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, an ordered array of ``(first_word, end_word, license, containment)`` structs, one per notice.

    ``templates`` has columns ``license`` and ``text`` and defaults to the built-in notices. Templates shorter than
    three words have no shingles and never match. A passage matches if it contains at least a ``containment`` fraction
    of a template's shingles, ignoring ASCII case and punctuation. Banding is chosen so that the false negative rate is
    at most ``miss_rate``, even for the shortest template. When matches overlap, the highest-scoring one is kept, with
    ties broken by licence name.

    Null or empty texts have no notices, and texts are never truncated. Each row is matched on its own text, even if
    its id is null or duplicated. Empty input returns no rows. An existing ``licenses`` column is overwritten.
    """
    if templates is None:
        templates = create_literal_df(docs.sparkSession, NOTICES, "license", "text")
    template_tokens = templates.select(
        "license", tokenize(text_or_empty("text")).alias("words")
    ).distinct()
    template_tokens = template_tokens.where(size("words") >= SHINGLE_WORDS).withColumn(
        "key", xxhash64("license", "words")
    )
    # Templates longer than two windows all have the same similarity bound, so cap the lengths to keep the set small.
    template_tokens, metrics = store(
        template_tokens,
        lengths=collect_set(least(_count_shingles("words"), lit(2 * WINDOW))),
    )
    min_similarity = min(
        (similarity_lower_bound(length, containment) for length in metrics["lengths"]),
        default=1,
    )

    keyed_tokens = struct(col("key"), tokenize(col("text")).alias("words"))
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    doc_tokens = with_column_evaluated_once(texts, "parts", keyed_tokens).select(
        "parts.*"
    )
    candidates = _retrieve_candidates(
        doc_tokens, template_tokens, Banding.guaranteeing(min_similarity, miss_rate)
    )
    matches = _verify_candidates(
        texts.join(broadcast_if_small(candidates), "key"), template_tokens, containment
    )

    matches_by_doc = matches.groupBy("key").agg(
        let(sort_array(collect_set("match")), _resolve_overlapping_matches)
    )
    annotated_docs = join_column(
        docs, row_key(id_col, text_col), matches_by_doc, "licenses"
    )
    return annotated_docs.withColumn("licenses", coalesce("licenses", array()))


def _count_shingles(words_col: str) -> Column:
    return size(words_col) - (SHINGLE_WORDS - 1)


def _compute_band_keys(
    tokens_df: DataFrame, window_starts: Column, banding: Banding
) -> DataFrame:
    """Return one row per window and ``band_key``, for the windows beginning at ``window_starts``.

    Uses generator functions instead of higher-order functions, whose lambdas Spark interprets without codegen.
    """
    start = col("start")
    exploded = tokens_df.withColumn("start", explode(window_starts))
    word_cols = [f"word{i}" for i in range(WINDOW + SHINGLE_WORDS - 1)]
    hashed = exploded.withColumns(
        {name: xxhash64(get("words", start + i)) for i, name in enumerate(word_cols)}
    )
    hashes = [
        xxhash64(*word_cols[i : i + SHINGLE_WORDS]).bitwiseAND(_HASH_MASK)
        for i in range(WINDOW)
    ]
    # Pad windows that extend past the end with their first shingle, which does not change their MinHash values.
    hashes = [
        when(start + i < _count_shingles("words"), h).otherwise(hashes[0])
        for i, h in enumerate(hashes)
    ]
    shingle_cols = [f"shingle{i}" for i in range(WINDOW)]
    windows = hashed.select(
        *exploded.drop("words").columns,
        inline(array(struct(*hashes))).alias(*shingle_cols),
    )

    # Multiplying by an odd number permutes the hashes.
    rng = Random(0)
    factor_cols = [f"factor{row}" for row in range(banding.rows)]
    bands = (
        [lit(rng.randrange(1, _HASH_MASK, 2)).cast("long") for _ in factor_cols]
        for _ in range(banding.bands)
    )
    banded = windows.select(
        "*", inline(array(*(struct(*band) for band in bands))).alias(*factor_cols)
    )
    minhashes = (
        least(
            *((col(name) * col(factor)).bitwiseAND(_HASH_MASK) for name in shingle_cols)
        )
        for factor in factor_cols
    )
    return banded.withColumn("band_key", xxhash64(factor_cols[0], *minhashes))


def _retrieve_candidates(
    doc_tokens: DataFrame, template_tokens: DataFrame, banding: Banding
) -> DataFrame:
    """Return each text's candidates in ``leads``: the retrieved templates and the passages that may contain them."""
    templates = template_tokens.select(
        col("key").alias("template"), "words", (size("words") + WINDOW).alias("reach")
    )
    template_bands = _compute_band_keys(
        templates,
        indices(greatest(_count_shingles("words") - WINDOW + 1, lit(1))),
        banding,
    )
    lsh_index = broadcast_if_small(
        template_bands.select("band_key", "template", "reach").distinct()
    )

    collisions = _compute_band_keys(
        doc_tokens, indices(_count_shingles("words"), _STRIDE), banding
    ).join(lsh_index, "band_key")
    # Bucket adjacent windows into the same passage, which extends one template length to either side of them.
    passage_start = greatest(
        col("start") - col("start") % col("reach") - col("reach"), lit(0)
    )
    passages = collisions.select(
        "key",
        "template",
        passage_start.alias("first"),
        (3 * col("reach")).alias("length"),
    )
    candidates = collect_list(struct("template", "first", "length")).alias("leads")
    return passages.distinct().groupBy("key").agg(candidates)


def _verify_candidates(
    texts: DataFrame, template_tokens: DataFrame, min_containment: float
) -> DataFrame:
    """Return the matches whose passage contains at least a ``min_containment`` fraction of the template's shingles."""
    template_shingles = array_distinct(shingles(col("words"), SHINGLE_WORDS))
    templates = broadcast_if_small(
        template_tokens.select(
            col("key").alias("template"), "license", template_shingles.alias("wanted")
        )
    )

    def extract_passages(words: Column) -> Column:
        def attach_passage(candidate: Column) -> Column:
            return candidate.withField(
                "words", F.slice(words, candidate["first"] + 1, candidate["length"])
            )

        return transform("leads", attach_passage)

    def score_passage(passage: Column) -> Column:
        def build_match(shared: Column) -> Column:
            return struct(
                (col("first") + array_position(passage, get(shared, 0)) - 1).alias(
                    "first_word"
                ),
                (
                    col("first")
                    + array_position(passage, _last(shared))
                    - 1
                    + SHINGLE_WORDS
                ).alias("end_word"),
                col("license"),
                (size(shared) / size("wanted")).alias("containment"),
                (2 * size(shared) - size("wanted")).alias("merit"),
            )

        return let(array_intersect(passage, "wanted"), build_match)

    passages = texts.select(
        "key", inline(let(tokenize(col("text")), extract_passages))
    ).join(templates, "template")
    scored_df = with_column_evaluated_once(
        passages, "match", let(shingles(col("words"), SHINGLE_WORDS), score_passage)
    )
    return scored_df.where(col("match.containment") >= min_containment).select(
        "key", "match"
    )


def _last(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Select matches greedily in order; if one overlaps the last selected match, keep the higher-scoring of the two."""

    def merge_match(acc: Column, match: Column) -> Column:
        previous = _last(acc)
        return (
            when(
                previous.isNull() | (previous["end_word"] <= match["first_word"]),
                array_append(acc, match),
            )
            .when(
                match["merit"] > previous["merit"],
                array_append(F.slice(acc, 1, size(acc) - 1), match),
            )
            .otherwise(acc)
        )

    return transform(
        aggregate(matches, F.slice(matches, 1, 0), merge_match),
        lambda match: match.dropFields("merit"),
    )
