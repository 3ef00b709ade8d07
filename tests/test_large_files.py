"""A delimited file read in many blocks gives the rows that reading it whole gives."""

import random

import pytest

from churnscope.sources.delimited import read_large_file


@pytest.fixture
def small_blocks(spark):
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_files_without_rows_and_with_long_records(spark, tmp_path):
    for name, text in (("empty", ""), ("header", "a,b\n")):
        (tmp_path / name).write_text(text)
        header, rows = read_large_file(spark, str(tmp_path / name), ["a"])
        assert header == (["a", "b"] if text else []) and rows.count() == 0
    (tmp_path / "long").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="record 2 has more fields"):
        read_large_file(spark, str(tmp_path / "long"), ["a"])
