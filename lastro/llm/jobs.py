"""Jobs over the tables of a data folder.

Most jobs take a session and a folder with one Parquet dataset per table and
read whole tables; some take documents instead.  They return the operator's result in the columns that
downstream comparisons use, such as digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import bpe, exact_dedup, language_id, lm_scoring, near_dedup, packing, passage_dedup, periodic_runs, pieces, sharding, spelling, top_k, url_filter
from lastro.sources.tables import load

# Path rules of the URL filter; the longest that fits a URL decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; learns from two thirds of the labelled ones."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text", "lang", language_id.held_out(F.col("doc_id")).alias("held_out"))
    prototypes = language_id.language_prototypes(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), prototypes).drop("text")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into eight shards of equal row counts, copies together."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
        F.lit("rows").alias("law"),
    )
    placed = sharding.balanced_shards(docs, F.col("digest"), shards=8)
    return placed.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def search_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = load(spark, sf_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def deduplicate_exactly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, and the text's SHA-256."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    groups = exact_dedup.equal_text_groups(docs, keep_text=False)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all tokenised documents into sequences of 1024 tokens."""
    return packing.packed_documents(load(spark, sf_dir, "documents"), bpe.default_vocabulary(), with_ids=False)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_dedup.near_duplicate_groups(load(spark, sf_dir, "documents"), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoded_digests(load(spark, sf_dir, "documents"), bpe.default_vocabulary())


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judged_urls(load(spark, sf_dir, "pages"), URL_RULES)


def cut_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes from earlier ones, and a digest of the rest."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    cut = passage_dedup.without_repeated_passages(docs, width=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_by_language_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document reads like the ones labelled good than like the whole corpus."""
    labels = load(spark, sf_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    # a merge join at every size: the labels grow with the corpus
    labelled = docs.join(labels.withColumn("is_target", F.lit(True)).hint("merge"), "doc_id", "left")
    return lm_scoring.cross_entropy_difference(labelled)


def encode_into_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids, of their places in the text, and of the text decoded from them."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = pieces.encoded_texts(docs, pieces.default_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("token_bounds", 256).alias("bounds_sha256"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """How often phrases repeat at once in every document, the run with the most periods, and digests of the rest.

    Of runs with as many periods the first counts, then the one with the shortest.
    """
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    order = F.transform(
        "runs",
        lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")),
    )
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = found.select("doc_id", "runs", "collapsed", F.array_max(order).alias("most"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def group_spellings(docs: DataFrame) -> DataFrame:
    """The more frequent word that each word of the documents may be a misspelling of."""
    return spelling.spelling_variants(spelling.word_counts(docs))
