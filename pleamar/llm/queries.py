"""Predefined jobs that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from pleamar.llm import (
    decontamination,
    language_model,
    mixing,
    neighbours,
    simhash,
    token_counts,
)
from pleamar.llm.language_id import fit_identifier
from pleamar.llm.toxicity import ToxicityModel
from pleamar.llm.vector_index import VectorIndex
from pleamar.llm.vocabularies import Vocabulary
from pleamar.workspace import Workspace

SOURCE_WEIGHTS = (5, 2, 1)


def sentence_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Count the tokens in each sentence, tokenising each document as a whole."""
    docs = read_table(spark, data_dir, "documents")
    sentences = token_counts.split_sentences(col("text"))
    return token_counts.count_tokens(docs, Vocabulary.read(vocabulary), sentences)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and abusive clauses, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out, "score", predicted, "n_words", "clauses"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Return the top 20 inner-product neighbours of every nth vector, with the measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    result = neighbours.search(VectorIndex.build(embeddings), queries)
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(docs, benchmark_items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    prediction = fit_identifier(docs.filter(~is_held_out)).identify(col("text"))
    classified = docs.select("doc_id", is_held_out, prediction.alias("verdict"))
    return classified.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    scores, mixture = language_model.score_documents(
        docs, is_training=~_is_in_fold(0, of=10)
    )
    train_tokens = lit(mixture.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words to take from each document for a weighted, corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, repeating_weights, mixing.word_count(col("text")))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeating_weights(sources: list[str | None]) -> mixing.Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_in_fold(fold_index: int, of: int) -> Column:
    fold = crc32(col("doc_id").cast("string")) % of
    return fold.eqNullSafe(fold_index).alias("held_out")
