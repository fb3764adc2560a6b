"""Training data pipeline: language identification, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory. Every stage except the last filters rows without modifying them. Null, empty, duplicate and very long texts
are handled by the underlying operator. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weirhouse.llm.decontamination import Benchmark, drop_contaminated
from weirhouse.llm.exact_duplicates import drop_exact_duplicates
from weirhouse.llm.language import fit_language_model, filter_by_language_score
from weirhouse.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.queries import SOURCE_SCHEDULES
from weirhouse.llm.stages import run_stages
from weirhouse.llm.tables import read_corpus
from weirhouse.llm.text import text_or_empty, without_blanks, word_count
from weirhouse.session import spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no letters or no confident prediction."""
    return filter_by_language_score(spread(docs), fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(
        docs, normalise=without_blanks, prefer=[-length(text_or_empty("text"))]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return drop_contaminated(docs, Benchmark(read_corpus(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in training order, with ``size``, ``epoch`` and ``position``."""
    docs_with_size = docs.withColumn("size", word_count(text_or_empty("text")))
    plan = plan_curriculum(
        docs_with_size,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        identity=("doc_id", "text"),
    )
    return build_training_order(plan)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on a corpus, materialising each stage's output as Parquet for the next stage to read.

    Output goes to the shared workspace by default. If ``output_dir`` is set, output goes there and a rerun resumes
    after the last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)
