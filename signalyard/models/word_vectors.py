"""Word embeddings trained on documents with a ``words`` array column.

Skip-gram training implicitly factorises the word-context pointwise mutual information (PMI) matrix
(Levy and Goldberg, 2014). This module builds that matrix explicitly and factorises it by subspace
iteration, which needs only joins and sums. The vectors stay in a DataFrame, so no task has to hold
the full vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from signalyard.functions.numbers import safe_divide, deterministic_uniform
from signalyard.functions.vectors import dot, squared_distance
from signalyard.operators.blocks import matrix_to_list_array, as_numpy, sum_over_blocks
from signalyard.operators.joins import lookup_side_with_metrics, resident
from signalyard.operators.keyed import count_elements
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.session import min_task_count, scoped_settings
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized


def _weighted_vector_sum(size: int, weight_col: str) -> Column:
    """Build a weighted sum aggregate over ``vector``, treating null vectors as zeros."""
    sum_exprs = (f"coalesce(sum({weight_col} * vector[{i}]), 0D)" for i in range(size))
    return F.expr(f"array({', '.join(sum_exprs)}) AS vector")


def _tasks_for_words(documents: DataFrame) -> int:
    """Return a task count that bounds the words per task; an empty document counts as one word."""
    (word_count,) = documents.selectExpr("sum(greatest(size(words), 1))").first()
    return min_task_count(documents.sparkSession, word_count or 0)


def _count_cooccurrences(documents: DataFrame, window: int) -> DataFrame:
    """Materialise co-occurrence counts for each (``low``, ``high``) word pair within the window.

    Each task holds all of its distinct pairs, which are many times larger than the source text,
    so the word count determines the number of partitions on both sides of the shuffle.
    """
    num_partitions = _tasks_for_words(documents)
    # Include any ID columns to spread duplicate texts across partitions.
    id_cols = [
        f.name
        for f in documents.schema
        if isinstance(f.dataType, NumericType | StringType)
    ]
    partitioned_df = documents.repartition(num_partitions, "words", *id_cols)
    context_expr = (
        f"(word, place) -> struct(word, slice(words, place + 2, {window}) AS later)"
    )
    pairs = partitioned_df.selectExpr(f"inline(transform(words, {context_expr}))")
    pairs = pairs.selectExpr("word", "explode(later) AS other")
    pairs = pairs.withColumn("rising", F.expr("word IS NULL OR word < other"))
    pairs = pairs.selectExpr(
        "if(rising, word, other) AS low", "if(rising, other, word) AS high"
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with scoped_settings(documents.sparkSession, settings):
        return pin(pairs.groupBy("low", "high").count())


def _neighbour_counts(pairs: DataFrame) -> DataFrame:
    """Expand unordered pairs into symmetric (``word``, ``neighbour``) co-occurrence counts."""
    count_expr = "if(low <=> high, 2 * count, count) AS count"
    reversed_pairs = pairs.where("NOT (low <=> high)").select("high", "low", "count")
    return pairs.selectExpr("low AS word", "high AS neighbour", count_expr).union(
        reversed_pairs
    )


def _weighted_ppmi(cooccurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute positive PMI for in-vocabulary word pairs, weighted by ``log1p(count)``."""
    totals = cooccurrences.groupBy("word").agg(F.sum("count").alias("total"))
    vocab_totals, metrics = lookup_side_with_metrics(
        totals.join(vocabulary, "word"), pairs=F.sum("total")
    )
    pmi_expr = f"ln(count / total * {metrics['pairs'] or 0} / other_total)"
    return (
        cooccurrences.join(vocab_totals, "word")
        .join(vocab_totals.toDF("neighbour", "other_total"), "neighbour")
        .selectExpr("word", "neighbour", f"{pmi_expr} * log1p(count) AS weight")
        .where("weight > 0")
    )


def _rescale_principal_axes(vectors: DataFrame, size: int, power: float) -> DataFrame:
    """Project vectors onto their principal axes and raise each singular value to ``power``."""
    gram = sum_over_blocks(vectors.select("vector"), lambda v: v.T @ v, (size, size))
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > 1e-12 * eigvals[-1]
    projection = (
        eigvecs * is_nonzero * np.where(is_nonzero, eigvals, 1) ** ((power - 1) / 2)
    )[:, ::-1]

    @F.arrow_udf("array<double>")
    def project_vectors(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(as_numpy(batch) @ projection)

    return vectors.withColumn("vector", project_vectors("vector"))


def fit_word_vectors(
    documents: DataFrame,
    size: int = 32,
    min_count: int = 2,
    window: int = 5,
    passes: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit a ``vector`` for every ``word`` that occurs at least ``min_count`` times.

    Words with no in-vocabulary neighbours get a zero vector.
    """
    if min(size, window, passes) < 1:
        raise ValueError("the size, the window and the passes must be positive")
    word_counts = count_elements(documents, F.col("words"), "word", "uses")
    frequent_words = word_counts.where(F.col("uses") >= min_count).select("word")
    vocabulary, vocab_metrics = materialize_with_metrics(
        frequent_words, words=F.count("*")
    )
    if not vocab_metrics["words"]:
        raise ValueError(f"no word occurs {min_count} times")
    pairs = _count_cooccurrences(documents, window)
    # Zero-weight self-loops prevent the join from dropping words in each iteration.
    self_loops = vocabulary.selectExpr("word", "word AS neighbour", "0D AS weight")
    edges, edge_metrics = materialize_with_metrics(
        _weighted_ppmi(_neighbour_counts(pairs), vocabulary).union(self_loops),
        links=F.count("*"),
    )
    report("word vectors", min_count=min_count, **vocab_metrics, **edge_metrics)
    dims = F.sequence(F.lit(1), F.lit(size))
    initial_vector = F.transform(
        dims, lambda dim: deterministic_uniform(seed, "word", dim) - 0.5
    )
    vectors = vocabulary.withColumn("vector", initial_vector)
    sums = vocabulary
    with resident(edges, "neighbour", edge_metrics["links"]) as matrix:
        for iteration in range(1, passes + 1):
            joined_df = matrix.join(vectors.withColumnRenamed("word", "neighbour"))
            previous_sums, sums = sums, pin(
                joined_df.groupBy("word").agg(_weighted_vector_sum(size, "weight"))
            )
            drop_materialized(previous_sums)
            vectors = _rescale_principal_axes(
                sums, size, power=0.5 if iteration == passes else 0
            )
    vectors = pin(vectors)
    drop_materialized(pairs, edges, sums)
    return vectors


def text_vectors(vectors: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Compute each document's mean word ``vector``; out-of-vocabulary words count as zeros.

    Documents are hash-partitioned into blocks with a bounded word count. Each block receives one
    copy of each vector it needs, which avoids skew on frequent words and avoids shuffling a vector
    for every occurrence.
    """
    size = len(vectors.first()["vector"])
    num_blocks = _tasks_for_words(documents)
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")
    word_weight = safe_divide(F.lit(1), F.size("words")).alias("share")
    docs_df = documents.select(block_id, F.col(key).alias("key"), word_weight, "words")
    docs_df = docs_df.repartition(num_blocks, "block")
    block_words = docs_df.selectExpr(
        "block AS wanted_by", "explode(words) AS word"
    ).distinct()
    block_vectors = block_words.join(
        vectors.select("word", "vector"), "word"
    ).repartition(num_blocks, "wanted_by")

    def average_word_vectors(docs: pa.Table, embeddings: pa.Table) -> pa.Table:
        words = docs["words"].combine_chunks()
        matches = pc.index_in(words.flatten(), embeddings["word"].combine_chunks())
        row_indices = as_numpy(words.value_parent_indices().filter(matches.is_valid()))
        doc_indices = as_numpy(docs["number"])[row_indices]
        weights = as_numpy(docs["share"])[row_indices]
        _, first_indices = np.unique(as_numpy(docs["number"]), return_index=True)
        word_indices = as_numpy(matches.drop_null())
        means = np.zeros((len(first_indices), size))
        for dim, values in enumerate(as_numpy(embeddings["vector"]).T):
            means[:, dim] = np.bincount(
                doc_indices, weights * values[word_indices], len(first_indices)
            )
        return pa.table(
            {
                "key": docs["key"].take(first_indices),
                "vector": matrix_to_list_array(means),
            }
        )

    doc_index = F.dense_rank().over(Window.partitionBy("block").orderBy("key")) - 1
    indexed_df = docs_df.withColumn("number", doc_index)
    cogrouped = indexed_df.groupBy("block").cogroup(block_vectors.groupBy("wanted_by"))
    schema = docs_df.selectExpr("key", "CAST(NULL AS array<double>) AS vector").schema
    return cogrouped.applyInArrow(average_word_vectors, schema).toDF(key, "vector")


def nearest_words(vectors: DataFrame, word: str, limit: int) -> DataFrame:
    """Return the words nearest to ``word`` by cosine ``similarity``, with a ``synonym_rank``."""
    query_row = vectors.where(F.col("word") == word).first()
    if query_row is None:
        raise ValueError(f"{word!r} has no vector")
    query = np.array(query_row["vector"])
    norm_product = F.sqrt(squared_distance("vector", 0 * query)) * float(
        np.linalg.norm(query)
    )
    similarity = safe_divide(dot("vector", query), norm_product).alias("similarity")
    candidates = vectors.where(F.col("word") != word).select("word", similarity)
    neighbours = candidates.orderBy(F.desc("similarity"), "word").take(limit)
    rows = [
        (word, rank, *neighbour) for rank, neighbour in enumerate(neighbours, start=1)
    ]
    schema = "synonym_of string, synonym_rank int, word string, similarity double"
    return create_local_dataframe(vectors.sparkSession, rows, schema)
