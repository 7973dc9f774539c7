"""Transformations for numeric columns and the ``features`` array.

These functions take and return plain arrays, delegating to Spark ML transformers where available.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml import feature as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import normalize_negative_zeros
from signalyard.reporting import report

VECTOR_COLUMN = "vector"
QUANTILE_ERROR = 0.001


def with_vector(df: DataFrame) -> DataFrame:
    """Add ``VECTOR_COLUMN``, the ``features`` array converted to an ML vector."""
    return df.withColumn(VECTOR_COLUMN, array_to_vector("features"))


def _vectors_to_arrays(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: vector_to_array(name) for name in columns})


def _fit(df: DataFrame, *stages) -> PipelineModel:
    return Pipeline(stages=[stage.setInputCol(VECTOR_COLUMN) for stage in stages]).fit(
        with_vector(df)
    )


def apply_model(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply fitted vector transformers and add their outputs as array columns."""
    output_cols = (stage.getOutputCol() for stage in model.stages)
    return _vectors_to_arrays(model.transform(with_vector(df)), *output_cols).drop(
        VECTOR_COLUMN
    )


def _fit_transform(df: DataFrame, *stages) -> DataFrame:
    return apply_model(df, _fit(df, *stages))


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of distinct edges less than or equal to ``value``."""
    return sum(((value >= edge).cast("int") for edge in sorted(set(edges))), F.lit(0))


def binarize_and_bucketize(
    df: DataFrame, threshold: float, edges: Sequence[float]
) -> DataFrame:
    """Add ``flags`` (1 for features above ``threshold``) and ``buckets`` (bucket indices)."""
    return df.withColumns(
        {
            "flags": F.transform(
                "features", lambda value: (value > threshold).cast("int")
            ),
            "buckets": F.transform(
                "features", lambda value: bucket_index(value, edges)
            ),
        }
    )


def compute_quantile_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    """Compute approximate split points for equal-frequency buckets in a single pass."""
    probabilities = [i / buckets for i in range(1, buckets)]
    return df.approxQuantile(column, probabilities, QUANTILE_ERROR)


def fit_scalers(df: DataFrame, with_mean: bool = False) -> PipelineModel:
    """Fit a [0, 1] min-max scaler (``min_max``) and a unit-variance scaler (``standardized``)."""
    return _fit(
        df,
        ml.MinMaxScaler(outputCol="min_max"),
        ml.StandardScaler(outputCol="standardized", withMean=with_mean),
    )


def _build_empty_result(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add the output columns to an empty DataFrame, since Spark ML cannot fit on empty input."""
    return df.withColumns(dict.fromkeys(output_cols, F.col("features")))


def with_scaled_features(df: DataFrame, with_mean: bool = False) -> DataFrame:
    """Fit both scalers on ``df`` and add the ``min_max`` and ``standardized`` columns."""
    if df.isEmpty():
        return _build_empty_result(df, "min_max", "standardized")
    return apply_model(df, fit_scalers(df, with_mean))


def fit_vector_indexer(
    vectors: DataFrame, max_categories: int
) -> ml.VectorIndexerModel:
    """Fit a model that indexes the low-cardinality features of ``VECTOR_COLUMN`` into ``indexed``.

    The vectors must be built from arrays passed through ``normalize_negative_zeros``.
    """
    indexer = ml.VectorIndexer(
        maxCategories=max_categories, inputCol=VECTOR_COLUMN, outputCol="indexed"
    )
    model = indexer.fit(vectors)
    report(
        "categorical features",
        features=sorted(index + 1 for index in model.categoryMaps),
    )
    return model


def with_indexed_categories(df: DataFrame, max_categories: int) -> DataFrame:
    """Add ``indexed``: the features with categorical values replaced by category indices."""
    if df.isEmpty():
        return _build_empty_result(df, "indexed")
    df = df.withColumn("features", normalize_negative_zeros("features"))
    indexer_model = fit_vector_indexer(with_vector(df), max_categories)
    return apply_model(df, PipelineModel([indexer_model]))


def with_unit_vectors(df: DataFrame, norms: Mapping[str, float]) -> DataFrame:
    """Add a column of unit-norm features for each named p-norm; zero vectors are unchanged."""
    return _fit_transform(
        df, *(ml.Normalizer(p=p, outputCol=name) for name, p in norms.items())
    )


def with_polynomial_terms(df: DataFrame, degree: int) -> DataFrame:
    """Add ``expanded``: the polynomial expansion up to ``degree``, without a constant term."""
    return _fit_transform(
        df, ml.PolynomialExpansion(degree=degree, outputCol="expanded")
    )


def with_cosine_transform(df: DataFrame, inverse: bool = False) -> DataFrame:
    """Add ``coefficients``: the orthonormal type II discrete cosine transform, or its inverse."""
    return _fit_transform(df, ml.DCT(inverse=inverse, outputCol="coefficients"))


def with_weighted_features(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weighted``: the element-wise product of the features and ``weights``."""
    product = ml.ElementwiseProduct(
        scalingVec=Vectors.dense(weights), outputCol="weighted"
    )
    return _fit_transform(df, product)


def with_named_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract each feature into its own named column."""
    return df.withColumns({name: F.get("features", i) for i, name in enumerate(names)})


def assemble_and_slice(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[int],
    names: Sequence[str],
) -> DataFrame:
    """Add ``assembled`` (the columns as one array) and ``sliced`` (a subset by index or name)."""
    stages = [
        ml.VectorAssembler(inputCols=list(columns), outputCol="assembled"),
        ml.VectorSlicer(
            inputCol="assembled",
            outputCol="sliced",
            indices=list(positions),
            names=list(names),
        ),
    ]
    return _vectors_to_arrays(
        PipelineModel(stages).transform(df), "assembled", "sliced"
    )


def apply_sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Apply a SQL statement in which ``__THIS__`` refers to the input DataFrame."""
    return ml.SQLTransformer(statement=statement).transform(df)
