"""Stored tables of the churn service, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "subscribers", "score_requests", "upload_files", "model_versions", "feature_prep",
    "tree_nodes", "kb_documents", "vector_entries", "chat_messages", "user_questions",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet scan of one table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
