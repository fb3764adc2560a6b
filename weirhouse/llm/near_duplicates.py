"""Near-duplicate detection using tensored MinHash banding, with every match verified on the full shingle sets.

1. Texts with identical shingle sets are linked immediately and reduced to one representative.
2. Half keys unique to a single text are dropped, and the rest are paired into LSH bucket keys.
3. Bucket members are compared only with the bucket leader, which keeps the cost linear in the bucket size.
4. If a bucket still spans several components, its members may be similar to one another. These texts are resolved
   by an exact similarity join on their rarest shared shingles (prefix and positional filtering; Xiao et al., 2008).

The resulting components match those of an all-pairs comparison within each bucket. Duplicate groups of any size are
resolved in step 1 or 3. Texts that only share a passage or derive from the same original are pruned by the bounds in
step 4 before they become candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.block_join import block_join
from weirhouse.llm.components import connected_components
from weirhouse.llm.minhash import PARITY_WORDS, TensoredMinHash
from weirhouse.llm.tables import broadcast_if_small, get_temp_column_names
from weirhouse.llm.text import text_or_empty
from weirhouse.operators.groups import with_group_totals
from weirhouse.sources.workspace import store


def near_duplicate_components(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Null or empty texts have no shingles and never match. Texts are compared in full regardless of length, and the
    similarity threshold is inclusive. Rows sharing an id form one document with the matches of all its texts. Rows
    with a null id never match and are kept. Empty input returns no rows, and other columns are ignored.
    """
    sketches, components = _sketch_and_cluster(docs, minhash, id_col, text_col)
    return _with_component(sketches, components).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``near_duplicate_components`` marks as ``kept``, unchanged."""
    _, components = _sketch_and_cluster(docs, minhash, id_col, text_col)
    (duplicate_id_col,) = get_temp_column_names(docs, 1)
    return docs.join(
        broadcast_if_small(components.select("id").toDF(duplicate_id_col)),
        col(id_col) == col(duplicate_id_col),
        "left_anti",
    )


def _sketch_and_cluster(
    docs: DataFrame, minhash: TensoredMinHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches and connected components. The surrogate key ``doc`` distinguishes texts sharing an id."""
    texts = docs.select(
        id_col, xxhash64(id_col, text_col), text_or_empty(text_col)
    ).toDF("id", "doc", "text")
    sketches, _ = store(
        texts.withColumn("text", minhash.sketch(col("text"))).select(
            "id", "doc", "text.*"
        )
    )
    valid_sketches = sketches.where(col("id").isNotNull() & (col("size") > 0))

    min_id_agg = {"first": F.min("id")}
    exact_edges = with_group_totals(
        valid_sketches.select("id", "digest"), ["digest"], min_id_agg, spread_by=["id"]
    )
    exact_edges = exact_edges.where(col("id") != col("first")).select("id", "first")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min(struct("id", "doc", "size", "halves")).alias("one")
    )

    leader_pairs, _ = store(
        _pair_with_bucket_leaders(
            _find_shared_halves(representatives.select("one.*"), minhash.n_halves)
        )
    )
    candidate_keys = broadcast_if_small(
        leader_pairs.select(explode(array("doc", "other")).alias("doc")).distinct()
    )
    pool, _ = store(texts.join(candidate_keys, "doc", "left_semi").distinct())

    length_filter = (
        least("size", "other_size") * 100
        >= greatest("size", "other_size") * minhash.percent
    )
    edges, _ = store(
        exact_edges.union(_confirm(leader_pairs.where(length_filter), pool, minhash))
    )
    components = connected_components(edges)

    unresolved_texts = pool.drop("id").join(
        broadcast_if_small(_find_unresolved_docs(leader_pairs, components)), "doc"
    )
    extra_edges, metrics = store(
        _confirm(_prefix_filter_pairs(unresolved_texts, minhash), pool, minhash)
    )
    return sketches, (
        connected_components(components.union(extra_edges))
        if metrics["rows"]
        else components
    )


def _find_shared_halves(sketches: DataFrame, n_halves: int) -> DataFrame:
    """Return each text's left and right half keys shared with other texts, and their total frequency as ``pull``."""
    halves = sketches.select(
        "id", "doc", "size", posexplode("halves").alias("place", "half")
    )
    halves = halves.withColumn("half", xxhash64("place", "half"))
    shared_halves = with_group_totals(
        halves,
        ["half"],
        {"uses": count("*")},
        spread_by=["doc"],
        having=col("uses") > 1,
    )
    is_left = col("place") < n_halves
    return shared_halves.groupBy("id", "doc", "size").agg(
        F.sum("uses").alias("pull"),
        collect_list(when(is_left, col("half"))).alias("left"),
        collect_list(when(~is_left, col("half"))).alias("right"),
    )


def _pair_with_bucket_leaders(shared_halves: DataFrame) -> DataFrame:
    """Pair each text with the leader (``other``) of each of its buckets.

    ``crowded`` flags pairs that share a bucket with more than two members. The leader is the member with the highest
    half-key frequency (``pull``), which among near-duplicates is the one closest to the original.
    """
    keyed, _ = store(shared_halves.where((size("left") > 0) & (size("right") > 0)))
    entries = keyed.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    entries = entries.select(
        "id", "doc", "size", "pull", xxhash64("left", "right").alias("bucket")
    )
    bucket_aggs = {
        "leader": F.max(struct("pull", "doc", "size")),
        "members": count("*"),
    }
    with_leaders = with_group_totals(
        entries, ["bucket"], bucket_aggs, spread_by=["doc"], having=col("members") > 1
    )
    return (
        with_leaders.where(col("doc") != col("leader.doc"))
        .groupBy("id", "doc", "size", "pull", col("leader.doc").alias("other"))
        .agg(
            F.max("leader.size").alias("other_size"),
            (F.max("members") > 2).alias("crowded"),
        )
    )


def _confirm(pairs: DataFrame, pool: DataFrame, minhash: TensoredMinHash) -> DataFrame:
    """Return the ids of the ``(doc, other)`` pairs verified as similar. Skewed leader keys are spread across tasks."""
    pairs, _ = store(pairs.select("doc", "other"))
    with_texts = block_join(
        pairs.join(pool, "doc"),
        pool.withColumn("other", col("doc")),
        "other",
        spread_by="doc",
    )
    return with_texts.where(minhash.are_alike(col("a.text"), col("b.text"))).selectExpr(
        "a.id", "b.id AS other_id"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _find_unresolved_docs(leader_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the texts that share a bucket leader with a text from a different component."""
    members = _with_component(leader_pairs.where("crowded"), components)
    multi_component_agg = {"mixed": F.min("component") != F.max("component")}
    unresolved = with_group_totals(
        members, ["other"], multi_component_agg, spread_by=["doc"], having=col("mixed")
    )
    return unresolved.select("doc", "size", "pull", "component").distinct()


def _prefix_filter_pairs(texts: DataFrame, minhash: TensoredMinHash) -> DataFrame:
    """Return the cross-component candidate pairs ``(doc, other)`` that pass all exact similarity bounds.

    Each text's shingles are ordered by ascending document frequency. The overlap of two texts is at most the number of
    shingles ``remaining`` in either from their first shared shingle onward. This restricts that shingle to a prefix
    and gives each prefix shingle a ``reach``: the maximum size of another text that could still meet the threshold.
    """
    shingles = texts.withColumn("text", minhash.shingle_hashes(col("text")))
    shingles = shingles.withColumn("shingle", explode_outer("text")).drop("text")
    frequency_agg = {"uses": count("*")}
    shared_shingles = with_group_totals(
        shingles, ["shingle"], frequency_agg, spread_by=["doc"], having=col("uses") > 1
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("doc").orderBy(desc("uses"), "shingle"))
        .cast("long")
    )
    is_in_prefix = col("remaining") * 100 >= col("size") * minhash.percent
    prefixes = shared_shingles.withColumn("remaining", remaining).where(is_in_prefix)
    max_match_size = floor(
        col("remaining") * (100 + minhash.percent) / minhash.percent
    ) - col("size")
    prefixes, _ = store(
        prefixes.select(
            "shingle", "doc", "size", "pull", "component", max_match_size.alias("reach")
        )
    )

    # Every pair includes a text outside the shingle's main component, so that component never needs a self-join.
    shingle_aggs = {
        "smallest": F.min("size"),
        "main": F.max(struct("pull", "component"))["component"],
    }
    within_size_bound = col("reach") >= col("smallest")
    candidates = with_group_totals(
        prefixes, ["shingle"], shingle_aggs, spread_by=["doc"]
    ).where(within_size_bound)
    candidates, _ = store(
        candidates.join(
            texts.select("doc", minhash.parity_bits(col("text")).alias("bits")), "doc"
        )
    )
    non_main_candidates = candidates.where(col("component") != col("main"))
    pairs = block_join(
        non_main_candidates, candidates, "shingle", spread_by="doc"
    ).where(_passes_similarity_bounds(minhash.percent))
    return pairs.select(
        least("a.doc", "b.doc").alias("doc"), greatest("a.doc", "b.doc").alias("other")
    ).distinct()


def _passes_similarity_bounds(percent: int) -> Column:
    is_candidate = expr(
        "(a.component < b.component OR b.component = b.main) AND a.size <= b.reach AND b.size <= a.reach"
    )
    hamming_distance = sum(
        expr(f"bit_count(a.bits[{word}] ^ b.bits[{word}])")
        for word in range(PARITY_WORDS)
    )
    return is_candidate & (
        hamming_distance * (100 + percent) <= expr("a.size + b.size") * (100 - percent)
    )
