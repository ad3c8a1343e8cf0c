"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written before the next stage reads it.  All stages but the last return the
columns of ``documents``.

1. toxicity         documents judged toxic go
2. near duplicates  one document of each class of near copies stays
3. pseudonyms       personal data is replaced in the texts
4. mixing           sources are mixed to their target weights
5. packing          the mix is packed into sequences of 2,048 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.llm import mixing, near_duplicates, packing, pseudonyms, toxicity
from latscope.llm.queries import pseudonym_key, table
from latscope.llm.samples import held_out, unused
from latscope.llm.tokens import vocabulary_path
from latscope.operators.materialize import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below 0.5; null and empty texts stay."""
    labels = table(spark, data_dir, "labels")
    model = toxicity.fit(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    found = unused(docs, "toxicity")
    return docs.withColumn(found, toxicity.judge(model, "text")["score"]).where(F.col(found) < 0.5).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials; ``n_chars`` follows the new text."""
    new = docs.withColumn("text", pseudonyms.pseudonymised("text", pseudonym_key(spark))["text"])
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's budget of words; documents may come more than once."""
    new = mixing.mix(docs)
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
