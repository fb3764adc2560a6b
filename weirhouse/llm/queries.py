"""Predefined jobs over the corpus tables. Each takes ``(spark, data_dir)`` and returns one row per input row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
)

from weirhouse.llm.decontamination import Benchmark, mark_contamination
from weirhouse.llm.exact_duplicates import mark_exact_duplicates
from weirhouse.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
    generate_training_pages,
)
from weirhouse.llm.language import fit_language_model, identify_language
from weirhouse.llm.licenses import find_licenses
from weirhouse.llm.minhash import TensoredMinHash
from weirhouse.llm.mixing import plan_curriculum, assign_schedules_round_robin
from weirhouse.llm.near_duplicates import near_duplicate_components
from weirhouse.llm.personal_data import find_personal_data
from weirhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from weirhouse.llm.spans import format_spans
from weirhouse.llm.tables import read_corpus
from weirhouse.llm.text import text_or_empty, without_blanks, word_count
from weirhouse.llm.url_filter import classify_urls, mine_block_rules
from weirhouse.llm.urls import SiteRule, match_site_rule, url_host, url_path
from weirhouse.session import spread
from weirhouse.sources.workspace import store

# Weights at the start and end of training. All schedules start equal and average 5, 2 and 1 respectively.
SOURCE_SCHEDULES = ((1, 9), (1, 3), (1, 1))

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Hostname keywords that label a URL as a positive example for block rule mining.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, using a model trained on common layouts and the pages' own markup."""
    pages = read_corpus(spark, data_dir, "pages")
    model = fit_content_model(
        generate_training_pages(spark).union(label_by_markup(pages))
    )
    extracted = extract_main_text(spread(pages), model)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity on four-word shingles, keeping the smallest id."""
    docs = spread(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return near_duplicate_components(docs, TensoredMinHash(shingle_words=4))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(spread(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document."""
    return _build_span_report(
        find_secrets(spread(read_corpus(spark, data_dir, "documents"))),
        tuple(SECRET_PATTERNS),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the crawl.

    A URL is a positive example for rule mining if a site rule blocks it or its host contains a blocklisted keyword.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    host, path = col("host"), col("path")
    has_blocked_keyword = arrays_overlap(
        split(host, "[^a-z]+"), lit(list(UNWANTED_HOST_WORDS))
    )
    is_blocked = has_blocked_keyword | match_site_rule(host, path, SITE_RULES)[
        "verdict"
    ].eqNullSafe("block")
    parsed_urls = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    classified = classify_urls(
        pages,
        mine_block_rules(parsed_urls.withColumn("blocked", is_blocked)),
        SITE_RULES,
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document."""
    docs_with_spans = find_personal_data(read_corpus(spark, data_dir, "documents"))
    return _build_span_report(docs_with_spans, ("email", "ip", "card", "phone"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace. Keep the longest in each group, breaking ties by smallest id."""
    text = text_or_empty("text")
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", _sha256(without_blanks(text)))
    marked = mark_exact_duplicates(
        docs, normalise=without_blanks, prefer=[-length(text)]
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items they match."""
    benchmark = Benchmark(read_corpus(spark, data_dir, "benchmark"))
    return mark_contamination(
        read_corpus(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first and last training positions, sorted by first position."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes, _ = store(
        docs.select("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes, assign_schedules_round_robin(doc_sizes, SOURCE_SCHEDULES)
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence notices detected in each document and the highest containment score."""
    return find_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        _array_size("licenses").alias("n_notices"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        array_max("licenses.containment").alias("containment"),
    )


def _build_span_report(docs_with_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report per-kind counts and a SHA-256 hash of the ``certain`` spans, along with a list of all spans."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_by_kind(kind: str) -> Column:
        return _array_size(
            F.filter(certain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    digest = _sha256(format_spans(certain_spans)).alias("base_sha256")
    return docs_with_spans.select(
        "doc_id",
        *map(count_by_kind, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
