"""Queries that run the operators with production settings on a directory of Parquet tables.

Where a result, or its implementation-independent part, can be expressed in SQL, the reference SQL
follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.boosting import BoostedTrees
from signalyard.llm.decontamination import find_leaks
from signalyard.llm.licenses import scan_licenses
from signalyard.llm.minhash import SimilarityConfig
from signalyard.llm.mixing import mix_sources
from signalyard.llm.near_duplicates import find_near_duplicate_groups
from signalyard.llm.pii.replacement import replace_pii
from signalyard.llm.quality import fit_quality_model, score_quality
from signalyard.llm.repeated_spans import remove_repeated_spans
from signalyard.llm.top_k import ImpactIndex, quantise_vector
from signalyard.llm.url_filter import SiteRule, classify_urls
from signalyard.sources.tables import load, load_repartitioned

SECRET_CONFIG_KEY = "spark.signalyard.pii.secret"

# For trying out the queries only. This value is public, so configure a secret for real data.
_DEFAULT_PUBLIC_SECRET = "signalyard"

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
BASE_NOTICES = ("mit license", "apache license", "general public license")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's secret for generating PII surrogates."""
    return spark.conf.get(SECRET_CONFIG_KEY, _DEFAULT_PUBLIC_SECRET)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, sf_dir: str) -> BoostedTrees:
    """The quality model of the labelled documents that are not held out."""
    labels = load(spark, sf_dir, "labels").where(~_is_held_out())
    return fit_quality_model(load_repartitioned(spark, sf_dir, "documents"), labels)


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    docs = replace_pii(
        load_repartitioned(spark, sf_dir, "documents"), get_surrogate_secret(spark)
    )
    count = F.size("replaced_kinds").alias("n_replaced")
    return docs.select(
        "doc_id",
        "text",
        count,
        _join_distinct_labels(F.col("replaced_kinds")).alias("kinds"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its character count."""
    return mix_sources(load(spark, sf_dir, "documents"), size=F.col("n_chars"))


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, risk and positions of the three most common notices."""
    scanned = scan_licenses(load_repartitioned(spark, sf_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("bigint").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        _join_distinct_labels(base_findings["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("findings.label")).alias("labels"),
        F.col("risk").alias("score"),
        "expression",
        "allowed",
    )


BASE_NOTICE_PLACES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
"""


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_spans(load_repartitioned(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_sentences").alias("n_removed")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the junk URL patterns."""
    classified = classify_urls(load(spark, sf_dir, "pages"), SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "wildcard")


DECIDING_SITE_RULES_SQL = r"""
WITH rules(site, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parted AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parted LEFT JOIN rules
    ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every 50th embedding's top 5 neighbours by inner product, quantised at scale 256."""
    embeddings = load(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    return ImpactIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates at a 0.85 similarity threshold and pick a representative per group."""
    return find_near_duplicate_groups(
        load_repartitioned(spark, sf_dir, "documents"), SimilarityConfig(0.85)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the best-matching item."""
    flagged = find_leaks(
        load_repartitioned(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    scores = F.col("leaks.score")
    best_match = F.get(
        "leaks", (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_leaks"),
        F.nvl(best_match["score"], F.lit(0.0)).alias("score"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using an 80% training split."""
    scored = score_quality(
        load_repartitioned(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
