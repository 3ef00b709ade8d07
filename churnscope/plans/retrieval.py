"""Knowledge-base ingestion, retrieval and assistant prompt preparation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnscope.operators import growing_index, retrieval as R
from churnscope.operators.numbering import index_rows, number_rows, prefix_sums
from churnscope.functions.vectors import cosine
from churnscope.session import work_path
from churnscope.sources.tables import read_table

K = 3
CUTOFF = 1.3
NO_HITS_TEXT = "No relevant information was found in the knowledge base."
SYSTEM_PROMPT = ("You are the customer-retention assistant of a telecom operator. Answer from the "
                 "customer data and knowledge-base passages you are given, and say when they do not "
                 "cover the question.")
HISTORY_KEEP = 40


def read_text_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knowledge-base files named ``*.txt`` (case-sensitive), CRLF turned into LF, ordered by name."""
    kb = read_table(spark, base_dir, "kb_documents")
    return (kb.where(F.col("file_name").endswith(".txt"))
            .select(F.col("file_name").alias("filename"), R.normalize_newlines(F.col("content")).alias("content"))
            .orderBy("filename"))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows read from a folder of UTF-8 ``.txt`` files (not recursive)."""
    df = spark.read.option("wholetext", True).option("pathGlobFilter", "*.txt").text(folder)
    return df.select(F.col("_metadata.file_name").alias("filename"),
                     R.normalize_newlines(F.col("value")).alias("content"))


def chunk_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every knowledge document cut into 800-character windows every 650, blank windows dropped."""
    kb = read_table(spark, base_dir, "kb_documents")
    return R.chunk_documents(kb, "doc_id", "content").select("doc_id", "start", "text")


def _numbered_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "kb_documents").where(F.col("file_name").endswith(".txt")) \
        .select("doc_id", "file_name", R.normalize_newlines(F.col("content")).alias("content"))
    per_file = docs.select("doc_id", "file_name", R.kept_windows(F.col("content")).alias("w"))
    # One row per file: corpus-wide numbers start after all chunks of earlier file names.
    counts = per_file.select("doc_id", "file_name", F.size("w").cast("long").alias("n"))
    offsets = prefix_sums(counts, [F.asc("file_name"), F.asc("doc_id")], ["n"]).select("doc_id", "n_before")
    chunks = per_file.select("doc_id", "file_name", F.posexplode("w").alias("chunk_id", "x"))
    return chunks.join(offsets, "doc_id").select(
        F.concat(F.lit("chunk_"), (F.col("n_before") + F.col("chunk_id")).cast("string")).alias("entry_id"),
        F.col("file_name").alias("source"), F.col("chunk_id").cast("int"), F.col("x.text").alias("text"))


def number_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunks numbered per file (chunk_id) and across the corpus in file-name order (entry_id)."""
    return _numbered_chunks(spark, base_dir)


def row_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One corpus sentence per stored customer row."""
    subs = read_table(spark, base_dir, "subscribers")
    return subs.select("id", R.customer_sentence(subs).alias("text"), F.lit("customer_data").alias("kind"))


def union_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document chunks and customer sentences as one corpus without vectors."""
    chunks = _numbered_chunks(spark, base_dir).withColumn("kind", F.lit("chunk"))
    rows = index_rows(row_to_text(spark, base_dir), "m")
    customers = rows.select(F.concat(F.lit("csv_"), F.col("m").cast("string")).alias("entry_id"),
                            F.lit("customer_data").alias("kind"), F.lit("subscribers").alias("source"),
                            F.lit(None).cast("int").alias("chunk_id"), "text")
    return chunks.select("entry_id", "kind", "source", "chunk_id", "text").unionByName(customers)


def embed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user question embedded with the corpus encoder."""
    q = read_table(spark, base_dir, "user_questions").select("question_id", "text")
    return R.embed_texts(q).select("question_id", "embedding")


def _committed_index(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under ``root`` that has a commit marker and data files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        if not st.isDirectory():
            continue
        version = st.getPath()
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")):
            continue
        files = [f for f in fs.listStatus(version) if f.getPath().getName().endswith(".parquet")]
        if files and (best is None or st.getModificationTime() > best[0]):
            best = (st.getModificationTime(), version.toString())
    return best[1] if best else None


def build_knowledge_index(spark: SparkSession, base_dir: str, index_root: str | None = None) -> DataFrame:
    """Chunks and customer sentences with ids and vectors, stored as one committed table.

    If a committed, non-empty index exists under ``index_root`` the job is skipped and
    that index is returned.  Otherwise the corpus is written to a new version folder;
    only a version with Spark's commit marker counts, so an interrupted attempt is never
    appended to and the next run rebuilds.
    """
    index_root = index_root or work_path(spark, "knowledge_index", base_dir)
    existing = _committed_index(spark, index_root)
    if existing and not (index := spark.read.parquet(existing)).isEmpty():
        return index
    corpus = R.embed_texts(union_corpus(spark, base_dir))
    target = f"{index_root}/v-{uuid.uuid4().hex[:12]}"
    corpus.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _newest(rows: DataFrame, name: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``name``: that with the greatest ``order``."""
    newest = rows.groupBy(name).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("v"))
    return newest.select(F.col(name).alias("source"), "v.*")


def refresh_knowledge_index(spark: SparkSession, base_dir: str, index_root: str | None = None) -> DataFrame:
    """Brings the index of the knowledge folder's text files up to date with what happened to them since.

    Unless ``index_root`` has an index, one is built from the stored folder first.  The last
    change of each file counts.  Returns all chunks of the final folder; ``embedded_now`` marks
    those whose text the index did not hold before.
    """
    index_root = index_root or f"{work_path(spark, 'growing_index', base_dir)}/{uuid.uuid4().hex[:12]}"
    if growing_index.latest_version(spark, index_root) is None:
        folder = read_table(spark, base_dir, "kb_documents").where(F.col("file_name").endswith(".txt"))
        growing_index.refresh(spark, index_root, _newest(folder, "file_name", ["modified_at", "doc_id"], ["content"])
                              .withColumn("deleted", F.lit(False)))
    changes = read_table(spark, base_dir, "kb_changes").where(
        F.col("file_name").endswith(".txt") & F.col("action").isin("written", "deleted"))
    last = _newest(changes, "file_name", ["changed_at", "change_id"], ["action", "content"])
    before = growing_index.latest_version(spark, index_root)
    version = growing_index.refresh(spark, index_root, last.withColumn("deleted", F.col("action") == "deleted"))
    added = F.col("embedded") & (F.col("version") == version) & F.lit(version != before)
    return growing_index.read_chunks(spark, index_root, version).select(
        F.concat("source", F.lit("#"), "chunk_id").alias("entry_id"), "source", "chunk_id", "text", "embedding", added.alias("embedded_now"))


def _questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_questions")


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_entries")


def knn_join(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """The k nearest stored entries for every question vector (exact)."""
    return R.knn_join(_questions(spark, base_dir).select("question_id", "embedding"),
                      _entries(spark, base_dir).select("entry_id", "embedding"), k)


def approx_knn_join(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Approximate k nearest entries from the cells nearest to each question, for corpora too large to scan per question."""
    return R.approx_knn_join(_questions(spark, base_dir).select("question_id", "embedding"),
                             _entries(spark, base_dir).select("entry_id", "embedding"), k)


def search_hits(spark: SparkSession, base_dir: str, k: int = K, cutoff: float = CUTOFF) -> DataFrame:
    """Nearest entries within the distance cut-off, with their text and source."""
    hits = knn_join(spark, base_dir, k).where(F.col("distance") <= cutoff)
    entries = _entries(spark, base_dir).select("entry_id", "text", "source")
    return hits.join(entries, "entry_id").select("question_id", "rank", "entry_id", "text", "source", "distance")


def check_relevance(spark: SparkSession, base_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Whether each question's nearest entry lies within the cut-off."""
    nearest = knn_join(spark, base_dir, 1).select("question_id", (F.col("distance") <= cutoff).alias("hit"))
    return _questions(spark, base_dir).select("question_id").join(nearest, "question_id", "left") \
        .select("question_id", F.coalesce("hit", F.lit(False)).alias("relevant"))


def knowledge_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions that the stored entries do not answer, most often unanswered first.

    Questions are the same if they differ in case and white space only.  Rows without a vector
    are left out, as nothing is known about them.
    """
    asked = _questions(spark, base_dir).where("embedding is not null").select("question_id", "asked_at", F.trim(
        F.regexp_replace(F.lower("text"), r"(?U)[\s\x{1c}-\x{1f}]+", " ")).alias("question"))
    judged = asked.join(check_relevance(spark, base_dir), "question_id")
    unanswered = ~F.col("relevant")
    gaps = judged.groupBy("question").agg(F.count("*").alias("n_asked"), F.count_if(unanswered).alias("n_unanswered"),
                                          F.max(F.when(unanswered, F.col("asked_at"))).alias("last_asked_at")).where("n_unanswered > 0")
    return number_rows(gaps, [F.desc("n_unanswered"), F.asc("question")], "rank").select(
        "rank", "question", "n_asked", "n_unanswered", "last_asked_at")


def cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine of each question with each of its nearest entries."""
    pairs = knn_join(spark, base_dir)
    q = _questions(spark, base_dir).select("question_id", F.col("embedding").alias("q"))
    e = _entries(spark, base_dir).select("entry_id", F.col("embedding").alias("e"))
    return pairs.join(q, "question_id").join(e, "entry_id").select(
        "question_id", "entry_id", cosine(F.col("q"), F.col("e")).alias("cosine"))


def _hit_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question with hits: the hits in rank order (at most k, so the list is bounded)."""
    hits = search_hits(spark, base_dir)
    return hits.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "source", "text", "distance"))).alias("hits"))


def format_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search tool's text per question: numbered passages with source and relevance."""
    lists = _hit_lists(spark, base_dir)
    blocks = F.transform("hits", lambda h, i: F.concat(
        F.lit("["), (i + 1).cast("string"), F.lit("] (source: "), h["source"], F.lit(", relevance: "),
        F.format_number(F.lit(1.0) - h["distance"], 2), F.lit(")\n"), h["text"]))
    return _questions(spark, base_dir).select("question_id").join(
        lists.select("question_id", F.size("hits").alias("n"), F.array_join(blocks, "\n\n").alias("t")),
        "question_id", "left").select(
        "question_id", F.coalesce("n", F.lit(0)).cast("int").alias("n_hits"),
        F.coalesce("t", F.lit(NO_HITS_TEXT)).alias("tool_text"))


def _contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    lists = _hit_lists(spark, base_dir)
    ctx = lists.select("question_id", F.size("hits").alias("n"),
                       F.array_join(F.transform("hits", lambda h: h["text"]), "\n").alias("ctx"))
    return _questions(spark, base_dir).select("question_id", "text").join(ctx, "question_id", "left") \
        .select("question_id", "text", F.coalesce("n", F.lit(0)).cast("int").alias("n_hits"),
                F.coalesce("ctx", F.lit("")).alias("context"))


def _prompt(context, question):
    return F.concat(F.lit("Context:\n"), context, F.lit("\n\nQuestion: "), question)


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answer prompt of every question, filled with its retrieved context."""
    c = _contexts(spark, base_dir)
    return c.select("question_id", "context", _prompt(F.col("context"), F.col("text")).alias("prompt"))


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question: up to three passages within the cut-off, the context and the prompt."""
    c = _contexts(spark, base_dir)
    return c.select("question_id", "n_hits", "context", _prompt(F.col("context"), F.col("text")).alias("prompt"))


def _distinct_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    # Rows equal in (conv_id, turn) are copies, so one row per key keeps every message once.
    return read_table(spark, base_dir, "chat_messages").select("conv_id", "turn", "role", "content") \
        .dropDuplicates(["conv_id", "turn"])


def trim_history(spark: SparkSession, base_dir: str, keep: int = HISTORY_KEEP) -> DataFrame:
    """The last ``keep`` distinct messages of every conversation.

    The rank filter is planned as a per-group limit before the shuffle, so a very long
    conversation never sends more than ``keep`` rows per partition.
    """
    msgs = _distinct_messages(spark, base_dir)
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    return msgs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")


def conversation_batch_messages(spark: SparkSession, base_dir: str, keep: int = HISTORY_KEEP) -> DataFrame:
    """Per question: a system message, the trimmed non-system history and the new user message."""
    msgs = _distinct_messages(spark, base_dir).where(F.col("role") != "system")
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    kept = msgs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
    history = kept.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "content")))
                                          .alias("h"))
    q = _questions(spark, base_dir).select("question_id", "conv_id", "text")
    joined = q.join(history, "conv_id", "left")
    hist = F.transform(F.coalesce(F.col("h"), F.array().cast("array<struct<turn:bigint,role:string,content:string>>")),
                       lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    system = F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")))
    user = F.array(F.struct(F.lit("user").alias("role"), F.col("text").alias("content")))
    return joined.select("question_id", F.size(hist).cast("int").alias("n_history"),
                         F.concat(system, hist, user).alias("messages"))
