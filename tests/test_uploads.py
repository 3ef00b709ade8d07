"""Decoding of uploaded files against contents made up for the test."""

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnscope.operators.requests import clean_rows
from churnscope.schema import CUSTOMER_SCHEMA, DOMAINS

LONG = "x" * 100_000
READ = {
    "quotes.csv": (b'a,Notes\n1,"two\r\nlines, ""quoted"""\n2,5" pipe\n\n3,NA\n4', [["1", 'two\nlines, "quoted"'], ["2", '5" pipe'], ["3", None], ["4", None]]),
    "long.csv": (f'a\n"{LONG}"\n'.encode(), [[LONG]]),
    "TABS.TSV": (b"a\tb\r\n 1\t \r\n", [[" 1", None]]),
    "records.json": (b'\xef\xbb\xbf[{"a":2.50,"b":1e3},{"b":null,"c":true}] ', [["2.50", "1e3", None], [None, None, "true"]]),
    "columns.json": (b'{"a":{"10":"x","9":1.0},"b":{"9":"y"}}', [["1.0", "y"], ["x", None]]),
    "none.json": (b"[]", []),
}
REFUSED = {
    "lines.json": b'{"a":1}\n{"a":2}', "column-lines.json": b'{"a":{"0":1}}\n{"a":{"0":2}}', "tail.json": b'[{"a":1}] junk',
    "one.json": b'{"a":1}', "nan.json": b'[{"a":NaN}]', "open.csv": b'a\n"x', "wide.csv": b"a\n1,2\n", "empty.csv": b"", "latin.csv": b"a\n\xe9\n",
    "damaged.xlsx": b"PK\x03\x04 broken", "damaged.parquet": b"PAR1", "old.xls": b"x", "plain": b"x", "a.txt": b"x",
}


def test_rejected_customers_name_their_failed_checks(spark):
    good = {c: v[0] for c, v in DOMAINS.items()} | {"tenure": 1, "MonthlyCharges": 20.0, "TotalCharges": 20.0, "Churn": None}
    rows = [{"id": 1} | good, {"id": 2} | good | {"gender": None, "tenure": 73, "Churn": "yes"}, {"id": 3} | good, {"id": 3} | good | {"tenure": 2}]
    _, rejected = clean_rows(spark.createDataFrame([tuple(r[f.name] for f in CUSTOMER_SCHEMA) for r in rows], CUSTOMER_SCHEMA))
    found = sorted((r.id, r.failed_checks) for r in rejected.collect())
    assert found == [(2, ["gender", "tenure", "Churn"]), (3, ["conflicting_id"]), (3, ["conflicting_id"])]
