"""One CLI command per operator. Tables are Parquet paths; documents have ``doc_id`` and ``text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    preferences,
    quality,
    repeated_spans,
    url_filter,
)
from signalyard.llm.boosting import BoostingSettings
from signalyard.llm.license_expressions import WEAK_COPYLEFT_RISK
from signalyard.llm.minhash import SimilarityConfig
from signalyard.llm.pii.replacement import replace_pii
from signalyard.llm.queries import SECRET_CONFIG_KEY
from signalyard.llm.top_k import ImpactIndex, quantise_vector
from signalyard.operators.sampling import SEED


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    threshold: float = quality.DEFAULT_QUALITY_THRESHOLD,
    max_rows: int = quality.MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document."""
    docs = spark.read.parquet(documents)
    model = quality.fit_quality_model(
        docs, spark.read.parquet(labels), max_rows, settings
    )
    return quality.score_quality(docs, model, threshold)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(
        spark.read.parquet(documents), similarity
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    rule: repeated_spans.SpanRule = repeated_spans.SpanRule(),
) -> DataFrame:
    """Remove repeated text spans, keeping the first occurrence."""
    return repeated_spans.remove_repeated_spans(spark.read.parquet(documents), rule)


def find_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    rule: decontamination.ContaminationConfig = decontamination.ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.find_leaks(
        *map(spark.read.parquet, (documents, benchmark)), rule
    )


def mask_personal_data(spark: SparkSession, documents: str) -> DataFrame:
    """Replace personal data by surrogates; needs the setting spark.signalyard.pii.secret."""
    return replace_pii(spark.read.parquet(documents), spark.conf.get(SECRET_CONFIG_KEY))


def scan_licenses(
    spark: SparkSession, documents: str, max_risk: float = WEAK_COPYLEFT_RISK
) -> DataFrame:
    """Detect each document's licences and check them against the risk threshold."""
    return licenses.scan_licenses(spark.read.parquet(documents), max_risk=max_risk)


def filter_urls(spark: SparkSession, pages: str, rules: str | None = None) -> DataFrame:
    """Judge each url, first by a file of lines such as 'block example.com/de/'."""
    site_rules = (
        url_filter.parse_site_rules(storage.read_text_file(spark, rules))
        if rules
        else ()
    )
    return url_filter.classify_urls(spark.read.parquet(pages), site_rules)


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: list[str] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_column: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample and shuffle documents by source weights such as 'web=3 books=1', or by temperature."""
    entries = (entry.rpartition("=") for entry in weights or ())
    source_weights = {source: float(weight) for source, _, weight in entries} or None
    size = F.col(size_column) if size_column else None
    docs = spark.read.parquet(documents)
    return mixing.mix_sources(docs, source_weights, temperature, epochs, size, seed)


def format_preferences(
    spark: SparkSession,
    turns: str,
    template: preferences.ChatTemplate = preferences.ChatTemplate(),
) -> DataFrame:
    """Format rows of pair_id, preferred, turn, role and text as prompts and masked completions."""
    return preferences.format_preferences(spark.read.parquet(turns), template)


def search_vectors(
    spark: SparkSession,
    vectors: str,
    queries: str,
    k: int = 5,
    scale: float = 256,
    exclude_self: bool = False,
) -> DataFrame:
    """Find each query's top-k vectors by inner product; both tables have vec_id and embedding."""
    corpus_vectors, query_vectors = (
        spark.read.parquet(path).select(
            "vec_id", quantise_vector("embedding", scale).alias("vector")
        )
        for path in (vectors, queries)
    )
    return ImpactIndex.build(corpus_vectors).search(query_vectors, k, exclude_self)
