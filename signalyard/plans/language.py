"""Queries for text classification, topic modelling and word embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.features.text import STOP_WORDS
from signalyard.functions.text import lowercase_words
from signalyard.models import text, topics, word_vectors
from signalyard.operators.keyed import count_elements
from signalyard.plans.inputs import load_distinct_posts
from signalyard.reporting import report
from signalyard.sources.tables import load, load_repartitioned
from signalyard.workspace import pin, new_work_path


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_repartitioned(spark, folder, "documents").select("doc_id", "text")


def _load_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return (
        load(spark, folder, "labels")
        .select("doc_id", "quality")
        .where("quality IN (0, 1)")
    )


def _load_post_words(spark: SparkSession, folder: str) -> DataFrame:
    posts = load_distinct_posts(spark, folder)
    return pin(posts.select("post_id", lowercase_words("body").alias("words")))


def text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score all documents."""
    documents = _load_documents(spark, folder)
    labels = _load_quality_labels(spark, folder)
    model = text.fit_text_classifier(documents.join(labels, "doc_id"), "quality")
    scored = text.score_texts(model, documents).join(labels, "doc_id", "left")
    return scored.select("doc_id", "quality", "probability", "prediction")


def text_classifier_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold probabilities for six hyperparameter combinations.

    The best model's scores for the unlabelled documents are written to Parquet.
    """
    documents = _load_documents(spark, folder)
    labels = _load_quality_labels(spark, folder)
    labelled = documents.join(labels, "doc_id")
    path = new_work_path(spark, "scores")
    cv_result = text.cross_validate_text_classifier(labelled, "doc_id", "quality")
    unlabelled = documents.join(labels, "doc_id", "left_anti")
    text.score_texts(cv_result.best, unlabelled).write.parquet(path)
    report("text cross validation", unlabelled_scores=path)
    return cv_result.trials


def topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 20-topic model to the posts and return the top ten terms per topic."""
    posts = _load_post_words(spark, folder)
    stop_words = topics.english_stop_words()
    return topics.TopicModel.fit(posts, "post_id", stop_words).leading_terms()


def text_topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's distribution over 20 topics, with both priors set to 0.1."""
    posts = _load_post_words(spark, folder)
    settings = topics.TopicSettings(text_prior=0.1, term_prior=0.1)
    return topics.TopicModel.fit(posts, "post_id", STOP_WORDS, settings).mixtures()


def word_vectors_and_synonyms(
    spark: SparkSession, folder: str, word: str | None = None
) -> DataFrame:
    """Return word embeddings, post embeddings and the 40 nearest neighbours of ``word``.

    The ``kind`` column marks these rows as 'word', 'text' and 'synonym' respectively.
    ``word`` defaults to the most frequent word that is not a stop word.
    """
    posts = _load_post_words(spark, folder)
    model = word_vectors.fit_word_vectors(posts)
    if word is None:
        counts = count_elements(posts, F.col("words"), "word", "uses")
        word = counts.orderBy(
            F.col("word").isin(*STOP_WORDS), F.desc("uses"), "word"
        ).first()[0]
    synonyms = word_vectors.nearest_words(model, word, 40).withColumn(
        "kind", F.lit("synonym")
    )
    texts = word_vectors.text_vectors(model, posts, "post_id").selectExpr(
        "'text' AS kind", "*"
    )
    words = model.withColumn("kind", F.lit("word"))
    vectors = texts.unionByName(words, allowMissingColumns=True)
    return vectors.unionByName(synonyms, allowMissingColumns=True)
