"""The operators applied to the text tables of a folder, one result row per document, page or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnscope.llm import (fill_in_middle, html_text, licenses, mixing, pieces, quality_crf, quality_rules, shingle_groups,
                            simhash, token_counts, url_rules, vector_search)
from churnscope.llm.storing import stored
from churnscope.sources.tables import read_table

#: Files of the tokenizer folder.
PIECE_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json"
#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which environment variable TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(key: str | Column = "doc_id") -> Column:
    """A fixed third of all documents, which no model is fitted on."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % 3 == 1


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page, with its length in characters."""
    pages = html_text.extract_pages(read_table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one, by inner product in fixed-point numbers."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.fixed_point("embedding").alias("vector"))
    return vector_search.top_scores(vectors.where("id % 50 = 0"), vectors, k=5)


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of what they decode to."""
    coded = pieces.encode_decode(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_path(PIECE_MODEL))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it is too long for a sequence, and how much of it fits."""
    docs = token_counts.with_prefix_counts(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_path(BYTE_MODEL),
                                           budget=SEQUENCE_TOKENS)
    tokens = token_counts.token_count()
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), tokens.alias("n_tokens"),
                       (tokens > SEQUENCE_TOKENS).alias("over_limit"), "fitting_chars")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes and when, in the order of first use."""
    planned = mixing.plan_mix(read_table(spark, base_dir, "documents"))
    return (planned.select("doc_id", "size", "source_size", "target", "taken", "moments")
            .orderBy(F.try_element_at("moments", F.lit(1)).asc_nulls_last(), "doc_id"))


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    docs = stored(simhash.with_fingerprint(read_table(spark, base_dir, "documents")).select("doc_id", "fingerprint"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the site rules allow each page's address, and by which rule."""
    return url_rules.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url")).drop("url")


def quality_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> quality_crf.LineModel:
    """The line model fitted to the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    return quality_crf.train(docs, labels)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is to be marked as good."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_crf.quality_score(quality_model(docs, spark, base_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document and whether it keeps to the rules of its language and source."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(stored(quality_rules.with_measures(docs).drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def group_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with at least 85 % common shingles of five words, and the one of each that is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return shingle_groups.near_duplicates(docs, percent=85).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def make_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle example, and the digest of the text restored from it."""
    docs = fill_in_middle.with_fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for c, n in (
        (F.col("example"), "output_sha256"), (fill_in_middle.restored_text(), "restored_sha256"))]
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
