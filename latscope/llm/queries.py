"""The text operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document,
vector, piece or conversation, with digests where the texts themselves would
be too long to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.llm import (
    byte_pairs,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    token_alignment,
    toxicity,
)
from latscope.llm.samples import held_out
from latscope.llm.tokens import special_tokens, vocabulary_path
from latscope.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = table(spark, data_dir, "documents")
    net = language_id.fit(docs.where(~held_out("doc_id")))
    judged = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         language_id.predict(net, "text").alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    judged = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         toxicity.judge(model, "text").alias("found"))
    return judged.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("toxic_sentences"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), vocabulary_path(),
                        special=special_tokens(vocabulary_path("byte_bpe_50k.json")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the least id names a class."""
    docs = table(spark, data_dir, "documents")
    found = near_duplicates.near_duplicate_classes(docs)
    return found.select("doc_id", "class_id", "copies", "keeper", "text_id")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret of the session's pseudonyms, from ``spark.latscope.pseudonym.key``.

    Without that setting a fixed key serves trial runs; it hides nothing from
    readers of this library.
    """
    return spark.conf.get("spark.latscope.pseudonym.key", "trial run").encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms."""
    docs = table(spark, data_dir, "documents")
    new = docs.select("doc_id", pseudonyms.pseudonymised("text", pseudonym_key(spark)).alias("new"))
    return new.select("doc_id", "new.text", "new.replaced")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that never saw the held-out ones."""
    docs = table(spark, data_dir, "documents").withColumn("learned_from", ~held_out("doc_id", folds=7, fold=2))
    scored = language_model.score_documents(docs, "learned_from")
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents")
    coded = docs.select("doc_id", byte_pairs.encoded_and_decoded("text", vocabulary_path()).alias("tokens"))
    return coded.select("doc_id", byte_pairs.token_count(F.col("tokens")).alias("n_tokens"),
                        F.sha2("tokens.ids", 256).alias("ids_sha256"),
                        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common their links are."""
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), vocabulary_path(),
                                            vocabulary_path("piece_bpe_32k.model"))
