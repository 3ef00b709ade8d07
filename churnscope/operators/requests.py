"""Validation of scoring requests and of customer rows.

A request body is parsed once into a VARIANT and each of the 19 features is typed from
its variant type, so the coercion rules below are plain column expressions:

* string features must be JSON strings;
* ``SeniorCitizen`` and ``tenure`` take integers, numbers with a zero fraction, integer
  strings such as "12", and booleans (1/0);
* charges take numbers and numeric strings;
* a null, missing or otherwise typed value fails; extra fields are ignored.

A body that is null, not JSON or not an object fails as a whole (error field ``body``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.schema import (DOMAINS, DOUBLE_FEATURES, FEATURES, INTEGER_FEATURES, LABEL, RANGES,
                               STRING_FEATURES)

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUM_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(v: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(v, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def _typed(v: Column, name: str) -> tuple[Column, Column]:
    """(coerced value or null, ok flag) for one feature of a parsed body."""
    value, t = _field(v, name)
    is_num = t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    if name in STRING_FEATURES:
        ok = F.coalesce(t == "STRING", F.lit(False))
        return F.when(ok, F.try_variant_get(value, "$", "string")), ok
    if name in INTEGER_FEATURES:
        num = F.try_variant_get(value, "$", "double")
        text = F.try_variant_get(value, "$", "string")
        out = (F.when(t.isin(*_INT_TYPES), F.try_variant_get(value, "$", "bigint"))
               .when(is_num & (num == F.floor(num)), F.try_variant_get(value, "$", "decimal(38,0)")
                     .cast("bigint"))
               .when((t == "STRING") & text.rlike(_INT_TEXT), F.trim(text).try_cast("bigint"))
               .when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("bigint")))
        return out, out.isNotNull()
    text = F.try_variant_get(value, "$", "string")
    out = (F.when(is_num, F.try_variant_get(value, "$", "double"))
           .when((t == "STRING") & text.rlike(_NUM_TEXT), F.trim(text).try_cast("double")))
    return out, out.isNotNull()


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``accepted``, ``error_fields`` (sorted) and the 19 typed feature columns.

    Rejected rows carry null features; ``body`` is kept unchanged.
    """
    # The parser stops at the end of the first value, so the body is read as the first of exactly
    # two elements: text after the object then fails.
    both = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"end"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == "end") & F.try_variant_get(both, "$[2]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(both, "$[0]", "variant"))
    is_object = v.isNotNull() & F.col(body).rlike(r"^\s*\{")
    typed = {name: _typed(F.col("_v"), name) for name in FEATURES}
    failures = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, (_, ok) in typed.items()]))
    staged = df.withColumn("_v", v).withColumn("_obj", is_object)
    staged = staged.withColumn("error_fields", F.when(~F.col("_obj"), F.array(F.lit("body")))
                               .otherwise(F.array_sort(failures)))
    accepted = F.size("error_fields") == 0
    return staged.select(
        *[c for c in df.columns], accepted.alias("accepted"), "error_fields",
        *[F.when(accepted, val).alias(name) for name, (val, _) in typed.items()])


def domain_failures(df: DataFrame, label: str | None = LABEL) -> Column:
    """Array of (column_name, value, reason) for each missing or out-of-domain value of a row.

    A null feature is ``missing``; a level outside its exact domain or a number outside
    its inclusive range is ``out_of_domain``.  A null label passes; other labels must be
    Yes or No.
    """
    cells = []
    for name in FEATURES:
        c = F.col(f"`{name}`")
        if name in DOMAINS:
            ok = c.isin(DOMAINS[name])
        else:
            lo, hi = RANGES[name]
            ok = c.between(lo, hi)
        reason = F.when(c.isNull(), F.lit("missing")).when(~ok, F.lit("out_of_domain"))
        cells.append(F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value"),
                              reason.alias("reason")))
    if label and label in df.columns:
        c = F.col(f"`{label}`")
        reason = F.when(c.isNotNull() & ~c.isin("Yes", "No"), F.lit("out_of_domain"))
        cells.append(F.struct(F.lit(label).alias("column_name"), c.cast("string").alias("value"),
                              reason.alias("reason")))
    return F.filter(F.array(*cells), lambda x: x["reason"].isNotNull())


def check_domains(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per (input row, failing column); repeated input rows repeat their failures."""
    return df.select(F.col(key).alias("id"), F.explode(domain_failures(df)).alias("f")) \
        .select("id", "f.column_name", "f.value", "f.reason")


def clean_rows(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for a customer export.

    A row passes when no domain check fails and its id is not conflicting (an id whose
    stored rows are not all identical).  Conflicts are found on the distinct rows, so
    exact copies - however many - are combined map-side before any shuffle; the per-id
    version count is joined back (adaptive execution splits a hot id).  Clean output holds
    each passing row once; the quarantine keeps every rejected input row with ``failed_checks``:
    the columns at fault in table order, then ``conflicting_id``.
    """
    cols = df.columns
    versions = df.distinct()
    per_id = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    checks = F.transform(domain_failures(df), lambda x: x["column_name"])
    flagged = df.withColumn("_checks", checks).join(per_id, key, "left")
    reasons = F.when(F.col("_versions") > 1, F.array_append(F.col("_checks"), F.lit("conflicting_id"))) \
        .otherwise(F.col("_checks"))
    flagged = flagged.withColumn("failed_checks", reasons)
    clean = flagged.where(F.size("failed_checks") == 0).select(*cols).distinct()
    quarantine = flagged.where(F.size("failed_checks") > 0).select(*cols, "failed_checks")
    return clean, quarantine
