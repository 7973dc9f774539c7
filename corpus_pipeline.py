"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the label and benchmark tables. See the operators in ``signalyard.llm`` for how null ids, duplicate
rows and other edge cases are handled. Every stage preserves all input columns, processes long
texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.decontamination import find_leaks
from signalyard.llm.mixing import mix_sources
from signalyard.llm.near_duplicates import drop_near_duplicates
from signalyard.llm.pii.replacement import replace_pii
from signalyard.llm.quality import score_quality
from signalyard.llm.queries import quality_model, get_surrogate_secret
from signalyard.reporting import report
from signalyard.sources.tables import load, load_repartitioned
from signalyard.workspace import materialize_with_metrics, drop_materialized

_INPUT_COLUMNS = ("doc_id", "text", "n_chars")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that operator output cannot overwrite them."""
    return docs.toDF(
        *(c if c in _INPUT_COLUMNS else f"_{i}" for i, c in enumerate(docs.columns))
    )


def _restore_original_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Drop the columns added by an operator and restore the original column names."""
    return result_df.select(result_df.columns[: len(docs.columns)]).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model of the folder's labelled documents rejects.

    A null text is judged as an empty one, and without labels every document stays.
    """
    scored_df = score_quality(
        _alias_passthrough_columns(docs), quality_model(spark, sf_dir)
    )
    return _restore_original_columns(docs, scored_df.where("accepted"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity 0.8), keeping each group's smallest id.

    Identical rows are deduplicated too. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Documents with null or empty text are kept. If the benchmark is empty, nothing is dropped.
    """
    flagged_df = find_leaks(
        _alias_passthrough_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return _restore_original_columns(docs, flagged_df.where("NOT contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Rows with no PII or with null text are left unchanged.
    """
    masked_df = replace_pii(
        _alias_passthrough_columns(docs), get_surrogate_secret(spark)
    )
    n_chars = F.when(F.size("replaced_kinds") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _restore_original_columns(docs, masked_df.withColumn("n_chars", n_chars))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its character count.

    A null source is treated as a separate source, and a null ``n_chars`` counts as 1.
    """
    return mix_sources(docs, size=F.col("n_chars"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df, metrics = materialize_with_metrics(
            stage(spark, docs, sf_dir), documents=F.count("*")
        )
        report("corpus stage", stage=name, **metrics)
        drop_materialized(docs)
        docs = df
    return docs
