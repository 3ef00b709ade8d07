"""Model feature preparation: tenure buckets, log and scaling of charges, drop-first one-hot.

A fitted preprocessor is a small parameter set (a few dozen rows in the ``feature_prep``
layout).  Applying it is a chain of narrow column expressions; fitting it is one
aggregation over the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.functions.buckets import tenure_bucket
from churnscope.schema import ENCODED_CATEGORICALS, TENURE_BUCKET

LOG_COLUMNS = ("TotalCharges",)
SCALE_COLUMNS = ("MonthlyCharges", "TotalCharges")

#: Levels that all categorical columns of a model may have together.
MOST_LEVELS = 10_000


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature preparation.

    ``onehot`` holds (column, level, position) for every level; the dropped first level
    has position None.  ``scale`` maps a column to (center, scale, position).
    """

    log_columns: tuple[str, ...] = ()
    scale: dict[str, tuple[float, float, int | None]] = field(default_factory=dict)
    onehot: tuple[tuple[str, str, int | None], ...] = ()

    def feature_names(self) -> list[str]:
        """Encoded feature names in vector-position order."""
        named = [(pos, f"{c}_{lvl}") for c, lvl, pos in self.onehot if pos is not None]
        named += [(pos, c) for c, (_, _, pos) in self.scale.items() if pos is not None]
        return [n for _, n in sorted(named)]

    def rows(self) -> list[dict]:
        """The parameters in the ``feature_prep`` table layout."""
        out = [dict(step="log", column_name=c, level=None, position=None, center=None, scale=None)
               for c in self.log_columns]
        out += [dict(step="scale", column_name=c, level=None, position=pos, center=ctr, scale=sc)
                for c, (ctr, sc, pos) in self.scale.items()]
        out += [dict(step="onehot", column_name=c, level=lvl, position=pos, center=None, scale=None)
                for c, lvl, pos in self.onehot]
        return out


def _num(v):
    return None if v is None else float(v)


PREP_SCHEMA = ("step string, column_name string, level string, position int, "
               "center double, scale double")


def preprocessor_from_rows(rows) -> Preprocessor:
    logs, scale, onehot = [], {}, []
    for r in rows:
        step = r["step"]
        if step == "log":
            logs.append(r["column_name"])
        elif step == "scale":
            scale[r["column_name"]] = (_num(r["center"]), _num(r["scale"]), r["position"])
        elif step == "onehot":
            onehot.append((r["column_name"], r["level"], r["position"]))
    return Preprocessor(tuple(sorted(set(logs))), scale, tuple(onehot))


def preprocessor_from_table(prep_df: DataFrame) -> Preprocessor:
    rows = prep_df.select("step", "column_name", "level", "position", "center", "scale") \
        .distinct().collect()
    return preprocessor_from_rows([r.asDict() for r in rows])


def categorical_source(df_col, column: str) -> Column:
    """The text compared with one-hot levels; Tenure_bucket is the bucket number as text."""
    if column == TENURE_BUCKET:
        return tenure_bucket(df_col("tenure")).cast("string")
    return df_col(column).cast("string")


def prepared_value(column: str, prep: Preprocessor, df_col=F.col) -> Column:
    """A continuous feature after the log (ln(1+x), null for x <= -1) and scaling steps."""
    x = df_col(column).cast("double")
    if column in prep.log_columns:
        x = F.when(x > -1.0, F.ln(x + F.lit(1.0)))
    if column in prep.scale:
        center, scale, _ = prep.scale[column]
        x = (x - F.lit(center).cast("double")) / F.lit(scale).cast("double")
    return x


def encoded_features(prep: Preprocessor, df_col=F.col) -> dict[str, Column]:
    """Feature name -> expression, for every encoded position."""
    feats: dict[str, Column] = {}
    for column, level, pos in prep.onehot:
        if pos is None:
            continue
        src = categorical_source(df_col, column)
        feats[f"{column}_{level}"] = F.when(src == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    for column, (_, _, pos) in prep.scale.items():
        if pos is not None:
            feats[column] = prepared_value(column, prep, df_col)
    return feats


def encode_features(df: DataFrame, prep: Preprocessor) -> DataFrame:
    """Adds the encoded features under their model names, in vector order."""
    feats = encoded_features(prep, lambda c: df[f"`{c}`"])
    return df.select("*", *[feats[n].alias(n) for n in prep.feature_names()])


def fit_preprocessor(train: DataFrame, categoricals=ENCODED_CATEGORICALS,
                     log_columns=LOG_COLUMNS, scale_columns=SCALE_COLUMNS) -> Preprocessor:
    """Learns log, scaling and drop-first one-hot parameters.

    Scaling uses the mean and population standard deviation of non-null values (scale 1
    when that is 0).  Levels are the distinct non-null values sorted by byte order.  Every
    level becomes a feature of the model, so more than MOST_LEVELS are refused with an error.
    """
    cats = list(categoricals) + [TENURE_BUCKET]
    valued = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), categorical_source(F.col, c).alias("level")) for c in cats]))
    found = train.select(valued.alias("v")).select("v.*").where("level is not null").distinct().limit(MOST_LEVELS + 1).collect()
    if len(found) > MOST_LEVELS:
        raise ValueError(f"the categorical columns have more than {MOST_LEVELS} levels; leave out those that are no categories")
    aggs = []
    pre = Preprocessor(tuple(log_columns), {}, ())
    for i, c in enumerate(scale_columns):
        v = prepared_value(c, pre)
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    onehot, pos = [], 0
    for i, c in enumerate(cats):
        levels = sorted((r.level for r in found if r.column == c), key=lambda s: s.encode("utf-8"))
        for j, lvl in enumerate(levels):
            onehot.append((c, lvl, None if j == 0 else pos))
            pos += 0 if j == 0 else 1
    scale = {}
    for i, c in enumerate(scale_columns):
        mean, std = row[f"m{i}"], row[f"s{i}"]
        scale[c] = (float(mean) if mean is not None else 0.0,
                    float(std) if std not in (None, 0.0) else 1.0, pos)
        pos += 1
    return Preprocessor(tuple(log_columns), scale, tuple(onehot))
