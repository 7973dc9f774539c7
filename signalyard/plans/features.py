"""Feature engineering queries."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.features import numeric, text
from signalyard.features.categories import CategoryIndex
from signalyard.functions.numbers import is_finite
from signalyard.functions.text import lowercase_words
from signalyard.plans.inputs import (
    FEATURE_NAMES,
    VALID_POINTS_CTE,
    NUM_FEATURES,
    load_distinct_posts,
    load_valid_points,
    words_sql,
)
from signalyard.reporting import report
from signalyard.sources.tables import load, load_repartitioned
from signalyard.workspace import new_work_path


def tokens_and_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each post into words, regex tokens, words excluding stop words, and bigrams."""
    return text.tokenize(load_distinct_posts(spark, folder), "post_id", "body")


_PLAIN_TOKENS = words_sql("body", "[^a-zA-Z0-9_]+")

TOKENS_AND_BIGRAMS_SQL = f"""
SELECT *,
    list_filter(words, lambda word: word NOT IN {text.STOP_WORDS}) AS kept_words,
    list_transform(words[2:], lambda word, i: words[i] || ' ' || word) AS bigrams
FROM (
    SELECT DISTINCT post_id, {words_sql("body")} AS words, {_PLAIN_TOKENS} AS plain_tokens
    FROM posts)"""


def _load_document_words(spark: SparkSession, folder: str) -> DataFrame:
    documents = load_repartitioned(spark, folder, "documents")
    return documents.select("doc_id", lowercase_words("text").alias("words"))


def document_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary of the 10,000 most frequent words that occur in at least two documents."""
    return text.fit_vocabulary(
        _load_document_words(spark, folder), size=10_000, min_documents=2
    )


_VOCABULARY = f"""uses AS (SELECT doc_id, unnest({words_sql("text")}) AS word FROM documents),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INT AS term_index, word,
        count(*) AS occurrences, count(DISTINCT doc_id) AS documents
    FROM uses GROUP BY word HAVING count(DISTINCT doc_id) >= 2 QUALIFY term_index < 10000)"""

DOCUMENT_VOCABULARY_SQL = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"


def vocabulary_term_counts(
    spark: SparkSession, folder: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Compute sparse term counts per document, fitting and saving a vocabulary if none is given."""
    if vocabulary is None:
        path = new_work_path(spark, "vocabulary")
        document_vocabulary(spark, folder).write.parquet(path)
        report("vocabulary", path=path)
        vocabulary = spark.read.parquet(path)
    return text.term_counts(_load_document_words(spark, folder), "doc_id", vocabulary)


VOCABULARY_TERM_COUNTS_SQL = f"""WITH {_VOCABULARY},
counts AS (
    SELECT doc_id, term_index, count(*)::INT AS uses
    FROM uses JOIN vocabulary USING (word) GROUP BY ALL),
lists AS (
    SELECT doc_id, list(term_index ORDER BY term_index) AS indices,
        list(uses ORDER BY term_index) AS uses
    FROM counts GROUP BY doc_id)
SELECT doc_id, coalesce(indices, []) AS term_indices, coalesce(uses, []) AS term_counts
FROM documents LEFT JOIN lists USING (doc_id)"""


def hashed_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for each post using feature hashing."""
    return text.compute_hashed_tf_idf(
        load_distinct_posts(spark, folder), "post_id", "body", buckets=1000
    )


def threshold_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Binarize each feature at a threshold of 0.5 and bucketize it into four bins around zero."""
    points = load_valid_points(spark, folder)
    return numeric.binarize_and_bucketize(points, 0.5, edges=(-0.5, 0.0, 0.5)).drop(
        "features"
    )


THRESHOLD_BUCKETS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT point_id, list_transform(features, lambda x: (x > 0.5)::INT) AS flags,
    list_transform(features,
        lambda x: CASE WHEN x < -0.5 THEN 0 WHEN x < 0 THEN 1 WHEN x < 0.5 THEN 2 ELSE 3 END
    ) AS buckets
FROM usable"""


def quantile_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Discretize ``real_label`` into three quantile buckets of approximately equal size."""
    points = load(spark, folder, "labeled_points")
    labels = points.select("point_id", "real_label").where(is_finite("real_label"))
    splits = numeric.compute_quantile_splits(labels, "real_label", buckets=3)
    return labels.withColumn(
        "bucket", numeric.bucket_index(F.col("real_label"), splits)
    )


def category_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Index and one-hot encode each point's category, then decode the index back to a string."""
    points = load(spark, folder, "labeled_points").select("point_id", "category")
    index = CategoryIndex.fit(points, "category")
    encoded = index.encode(points, "category", "category_index")
    return index.decode(encoded, "category_index", "restored").select(
        "point_id",
        "category_index",
        index.one_hot("category_index").alias("one_hot"),
        "restored",
    )


CATEGORY_ONE_HOT_SQL = """
WITH numbered AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS place,
        count(*) OVER () AS size
    FROM labeled_points WHERE category IS NOT NULL GROUP BY category)
SELECT point_id, place AS category_index,
    list_transform(range(size - 1), lambda i: (i = place)::DOUBLE) AS one_hot, category AS restored
FROM labeled_points LEFT JOIN numbered USING (category)"""


def categorical_feature_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode features with at most ten distinct values as category indices."""
    points = load_valid_points(spark, folder)
    return numeric.with_indexed_categories(points, max_categories=10).drop("features")


_ELEMENTS = f"""{VALID_POINTS_CTE},
elements AS (
    SELECT point_id, generate_subscripts(features, 1) AS place, unnest(features) + 0 AS x
    FROM usable)"""

CATEGORICAL_FEATURE_INDEX_SQL = f"""WITH {_ELEMENTS}
SELECT point_id, list(if(variety <= 10, number, x) ORDER BY place) AS indexed
FROM (
    SELECT *, count(DISTINCT x) OVER (PARTITION BY place) AS variety,
        dense_rank() OVER (PARTITION BY place ORDER BY x != 0, x) - 1 AS number
    FROM elements)
GROUP BY point_id"""


def assemble_slice_weight(
    spark: SparkSession,
    folder: str,
    statement: str = "SELECT *, f1 + f2 AS pair_sum, f1 * f2 AS pair_product FROM __THIS__",
) -> DataFrame:
    """Assemble, slice and weight feature vectors, then apply ``statement`` as a SQL transform."""
    points = load_valid_points(spark, folder, "lifetime", "treated")
    named_features = numeric.with_named_features(points, FEATURE_NAMES)
    input_cols = ["lifetime", "treated", *FEATURE_NAMES]
    assembled = numeric.assemble_and_slice(
        named_features, input_cols, positions=[1], names=["f3"]
    )
    weighted = numeric.with_weighted_features(assembled, range(NUM_FEATURES))
    return numeric.apply_sql_transform(weighted, statement).drop(
        "features", *input_cols
    )


ASSEMBLE_SLICE_WEIGHT_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT point_id, [lifetime, treated::DOUBLE] || features AS assembled,
    [treated::DOUBLE, features[3]] AS sliced,
    list_transform(features, lambda x, i: x * (i - 1)) AS weighted,
    features[1] + features[2] AS pair_sum, features[1] * features[2] AS pair_product
FROM usable WHERE isfinite(lifetime) AND treated IS NOT NULL"""


def feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each feature to [0, 1] and, separately, to unit standard deviation."""
    return numeric.with_scaled_features(load_valid_points(spark, folder)).drop(
        "features"
    )


FEATURE_SCALING_SQL = f"""WITH {_ELEMENTS},
ranges AS (
    SELECT place, min(x) AS low, max(x) AS high, stddev_samp(x) AS spread
    FROM elements GROUP BY place)
SELECT point_id, list(if(high > low, (x - low) / (high - low), 0.5) ORDER BY place) AS min_max,
    list(if(high > low, x / spread, 0) ORDER BY place) AS standardized
FROM elements JOIN ranges USING (place) GROUP BY point_id"""


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each feature vector by its L1 norm and, separately, by its L-infinity norm."""
    norms = {"l1_normalized": 1.0, "max_normalized": math.inf}
    return numeric.with_unit_vectors(load_valid_points(spark, folder), norms).drop(
        "features"
    )


VECTOR_NORMS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT point_id,
    list_transform(features, lambda x: if(x = 0, 0, x / list_sum(sizes))) AS l1_normalized,
    list_transform(features, lambda x: if(x = 0, 0, x / list_max(sizes))) AS max_normalized
FROM (SELECT *, list_transform(features, lambda x: abs(x)) AS sizes FROM usable)"""


def polynomial_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each point's features into all polynomial terms up to degree three."""
    return numeric.with_polynomial_terms(
        load_valid_points(spark, folder), degree=3
    ).drop("features")


_MONOMIALS = ", ".join(
    " * ".join(f"features[{index}]" for index in indices if index)
    for indices in sorted(
        p[::-1] for p in combinations_with_replacement(range(NUM_FEATURES + 1), 3)
    )[1:]
)

POLYNOMIAL_EXPANSION_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT point_id, [{_MONOMIALS}] AS expanded FROM usable"""


def cosine_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the discrete cosine transform (DCT) of each point's features."""
    return numeric.with_cosine_transform(load_valid_points(spark, folder)).drop(
        "features"
    )


COSINE_TRANSFORM_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT point_id, list_transform(range(10), lambda k: sqrt(if(k = 0, 1, 2) / 10) * list_sum(
    list_transform(features, lambda x, j: x * cos(pi() * (2 * j - 1) * k / 20)))) AS coefficients
FROM usable"""
