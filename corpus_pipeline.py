"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each is a function of (session,
documents, data folder) and works on all that the stage before it kept.
``run`` applies them to the ``documents`` table and stores every result as
Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import bpe, exact_dedup, language_id, near_dedup, packing, passage_dedup
from lastro.operators.stored import stored
from lastro.sources.tables import load


# Letters from which on a text's cosine with its own language is well above chance.
ENOUGH_LETTERS = 50


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language more than chance would.

    Short texts are not judged by resemblance, and none is if no document names its language.
    """
    prototypes = language_id.language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify_languages(docs, prototypes)
    short = F.char_length(F.regexp_replace("text", r"\P{L}+", "")) < ENOUGH_LETTERS
    known = (F.col("lang_pred") != language_id.UNKNOWN) & ((F.col("score") > 3 * language_id.CHANCE) | short)
    return judged.where(known).select(docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts only the document with the largest id stays."""
    return exact_dedup.equal_text_groups(docs).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates only the document with the smallest id stays."""
    return near_dedup.one_of_each_group(docs, shingle=3, radius=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; documents of which nothing is left go."""
    cut = passage_dedup.without_repeated_passages(docs, width=50, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    cut = cut.where("n_removed < n_bytes OR n_bytes = 0").withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.packed_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_near_duplicates),
    ("passage deduplication", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
