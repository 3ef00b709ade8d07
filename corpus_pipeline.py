"""From raw documents to encoded training data, in stages that are each written and read again.

``run(spark, base_dir)`` applies all stages to the documents of a folder.  A stage takes what
the one before it kept and returns a DataFrame; all but the last keep the documents' columns.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.llm import jobs, mixing, pieces, quality_crf, quality_rules, simhash
from churnscope.llm.storing import join_narrow, stored
from churnscope.session import checkpoint_root
from churnscope.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """The columns that stages work with, and all of a document's columns as one, safe from the names that stages add."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))


def with_places(docs: DataFrame) -> DataFrame:
    """Adds the file and the row there (``_file``, ``_row``) that a document was read from.

    Documents that come from no file are stored to number them in their present order.
    """
    try:
        return docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return stored(docs.select("*", F.lit("").alias("_file"), F.monotonically_increasing_id().alias("_row")))


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the line model takes for bad text.

    Null and empty texts have the score that the model gives a text without lines.
    """
    score = quality_crf.quality_score(jobs.quality_model(docs, spark, base_dir))
    return docs.withColumn("_score", score).where("_score >= 0.5").drop("_score")


def keep_within_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that lie far outside what is usual in their language and source, and null, empty and very short texts."""
    return quality_rules.judge(quality_rules.with_measures(whole_rows(docs))).where("kept").select("_doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id, rows without an id last.

    Of rows with equal ids the first in the stored files stays.  Null texts and texts without
    words are copies of each other.
    """
    placed = with_places(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_file", "_row")
    marked = stored(simhash.with_fingerprint(placed).select(order.alias("_order"), "fingerprint"))
    copies = simhash.near_duplicates(marked, key="_order").where("_order > component_id")
    left_out = copies.select("_order._file", "_order._row", F.lit(True).alias("_copy"))
    return join_narrow(placed, left_out, ["_file", "_row"]).where("_copy is null").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats and leaves out documents until every source has its target, in training order.

    Null texts and texts without words add nothing to a source; they are kept as often as their neighbours.
    """
    return mixing.in_training_order(mixing.plan_mix(whole_rows(docs))).select("_doc.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds each document's token ids; its text is what they decode to, and empty for a null text.

    ``training_file`` and ``training_row`` keep the order in which the documents were stored,
    since later readers may take large files first.  Columns of the new names are replaced.
    """
    placed = with_places(docs.drop("training_file", "training_row"))
    coded = pieces.encode_decode(placed, jobs.tokenizer_path(jobs.PIECE_MODEL))
    return coded.withColumn("text", F.col("decoded_text")).drop("decoded_text").withColumnsRenamed(
        {"_file": "training_file", "_row": "training_row"}).withColumn("training_file", F.regexp_extract("training_file", "[^/]*$", 0))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_within_rules),
    ("SimHash near-dedup", keep_one_of_each),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded training data of a folder's documents; stages' results go to the checkpoint folder."""
    docs = read_table(spark, base_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
