"""Churn scoring with a stored boosted-tree ensemble.

The ensemble (``tree_nodes`` layout) is compiled into one column expression per tree:
nested CASE WHEN on the encoded features, summed with the base margin and passed
through a sigmoid.  Scoring is therefore a narrow projection over the input - no join,
no shuffle, no Python - and runs inside whole-stage codegen.  Very large ensembles are
scored by one vectorised function instead, so that plans stay small.  What the driver holds is the
model, never the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnscope.functions.labels import churn_flag, churn_label, risk_level
from churnscope.operators.features import (Preprocessor, encoded_features, preprocessor_from_rows,
                                           preprocessor_from_table)
from churnscope.operators.reachable_leaves import ensemble_margin
from churnscope.schema import FEATURES

#: Ensembles of more nodes are scored by bit masks, as the compiled plan grows with every node.
MOST_COMPILED_NODES = 5_000

# Trees summed per intermediate column; keeps each generated expression small.
TREES_PER_CHUNK = 10

NODE_SCHEMA = ("tree_id int, node_id int, feature string, threshold double, yes_node int, "
               "no_node int, missing_node int, leaf double")


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    yes: int | None
    no: int | None
    missing: int | None
    leaf: float | None


@dataclass(frozen=True)
class TreeEnsemble:
    base_margin: float
    trees: dict[int, dict[int, Node]]

    def rows(self) -> list[dict]:
        out = [dict(tree_id=-1, node_id=0, feature=None, threshold=None, yes_node=None,
                    no_node=None, missing_node=None, leaf=float(self.base_margin))]
        for t, nodes in sorted(self.trees.items()):
            for n, nd in sorted(nodes.items()):
                out.append(dict(tree_id=t, node_id=n, feature=nd.feature, threshold=nd.threshold,
                                yes_node=nd.yes, no_node=nd.no, missing_node=nd.missing, leaf=nd.leaf))
        return out


def ensemble_from_rows(rows, base_margin: float | None = None) -> TreeEnsemble:
    """Builds an ensemble; a row with tree_id -1 carries the base margin if none is given."""
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        if r["tree_id"] == -1:
            if base_margin is None:
                base_margin = float(r["leaf"])
            continue
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["yes_node"], r["no_node"], r["missing_node"], r["leaf"])
    return TreeEnsemble(float(base_margin or 0.0), trees)


def _tree_expr(nodes: dict[int, Node], feats: dict[str, Column], node_id: int = 0,
               above: frozenset[int] = frozenset()) -> Column:
    if node_id in above:
        raise ValueError(f"node {node_id} of a tree leads back to itself")
    if node_id is None or node_id not in nodes:
        # A broken pointer reaches no leaf: the tree adds nothing for this row.
        return F.lit(0.0)
    nd = nodes[node_id]
    if nd.feature is None:
        return F.lit(float(nd.leaf if nd.leaf is not None else 0.0))
    if nd.feature not in feats:
        raise ValueError(f"tree uses unknown feature {nd.feature!r}")
    # A null threshold makes the comparison null, so a present value takes the "no" branch.
    t = F.lit(float(nd.threshold)) if nd.threshold is not None else F.lit(None).cast("double")
    x = feats[nd.feature]
    above = above | {node_id}
    yes = _tree_expr(nodes, feats, nd.yes, above)
    no = _tree_expr(nodes, feats, nd.no, above)
    if nd.missing == nd.yes:
        return F.when(x.isNull() | (x < t), yes).otherwise(no)
    if nd.missing == nd.no:
        return F.when(x.isNotNull() & (x < t), yes).otherwise(no)
    missing = _tree_expr(nodes, feats, nd.missing, above)
    return F.when(x.isNull(), missing).when(x < t, yes).otherwise(no)


def margin_columns(ensemble: TreeEnsemble, feats: dict[str, Column]) -> list[Column]:
    """Partial margins, one column per chunk of trees."""
    ids = sorted(ensemble.trees)
    chunks = [ids[i:i + TREES_PER_CHUNK] for i in range(0, len(ids), TREES_PER_CHUNK)]
    cols = []
    for chunk in chunks:
        total = F.lit(0.0)
        for t in chunk:
            total = total + _tree_expr(ensemble.trees[t], feats)
        cols.append(total)
    return cols


@dataclass(frozen=True)
class ScoringModel:
    model_id: str
    prep: Preprocessor
    ensemble: TreeEnsemble


def model_from_tables(versions: DataFrame, prep: DataFrame, nodes: DataFrame,
                      model_id: str | None = None) -> ScoringModel:
    """The active model (or ``model_id``) with its preprocessing and trees."""
    chosen = versions.where(F.col("model_id") == model_id) if model_id else \
        versions.where(F.col("status") == "active")
    head = chosen.select("model_id", "base_margin").limit(2).collect()
    if len(head) != 1:
        raise ValueError(f"expected exactly one {'model ' + model_id if model_id else 'active model'}, "
                         f"found {len(head)}")
    mid, base = head[0]["model_id"], head[0]["base_margin"]
    p = preprocessor_from_table(prep.where(F.col("model_id") == mid))
    mine = nodes.where(F.col("model_id") == mid).select(
        "tree_id", "node_id", "feature", "threshold", "yes_node", "no_node", "missing_node", "leaf").distinct()
    rows = mine.collect()
    return ScoringModel(mid, p, ensemble_from_rows([r.asDict() for r in rows], base_margin=base))


def load_active_model(spark: SparkSession, base_dir: str, model_id: str | None = None) -> ScoringModel:
    from churnscope.sources.tables import read_table

    return model_from_tables(read_table(spark, base_dir, "model_versions"),
                             read_table(spark, base_dir, "feature_prep"),
                             read_table(spark, base_dir, "tree_nodes"), model_id)


def with_probability(df: DataFrame, model: ScoringModel, out: str = "_p",
                     df_col=None) -> DataFrame:
    """Adds the positive-class probability 1 / (1 + exp(-margin)) as ``out``.

    The encoded features are projected once as columns; trees then refer to those
    columns, so a feature used at many nodes is computed once per row.
    """
    df_col = df_col or (lambda c: df[f"`{c}`"])
    feats = encoded_features(model.prep, df_col)
    used = sorted({nd.feature for nodes in model.ensemble.trees.values() for nd in nodes.values()
                   if nd.feature is not None})
    # A level that no preprocessing row names is one that no customer has: its position is 0.
    feats = {**{u: F.lit(0.0) for u in used if u not in feats}, **feats}
    if sum(map(len, model.ensemble.trees.values())) > MOST_COMPILED_NODES:
        return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-ensemble_margin(model.ensemble, feats))))
    fcols = {name: f"_f{i}_{out}" for i, name in enumerate(used)}
    with_feats = df.select("*", *[feats[name].alias(c) for name, c in fcols.items()])
    parts = margin_columns(model.ensemble, {name: F.col(c) for name, c in fcols.items()})
    names = [f"_m{i}_{out}" for i in range(len(parts))]
    scored = with_feats.select("*", *[p.alias(n) for p, n in zip(parts, names)])
    margin = F.lit(float(model.ensemble.base_margin))
    for n in names:
        margin = margin + F.col(n)
    return scored.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).drop(*names, *fcols.values())


def round_probability(p: Column, decimals: int = 4) -> Column:
    return F.bround(p, decimals)


def score_batch(df: DataFrame, model: ScoringModel, key: str | list[str] | None = "id") -> DataFrame:
    """Key(s), Prediction, Churn_Label, rounded Churn_Probability, Risk_Level and the 19 features as given."""
    scored = with_probability(df, model)
    p = F.col("_p")
    keys = [F.col(k) for k in ([key] if isinstance(key, str) else (key or []))]
    return scored.select(*keys, churn_flag(p).alias("Prediction"), churn_label(p).alias("Churn_Label"),
                         round_probability(p).alias("Churn_Probability"), risk_level(p).alias("Risk_Level"),
                         *[F.col(f) for f in FEATURES])


def model_to_frames(spark: SparkSession, model: ScoringModel) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The model in the stored table layouts (version row, preprocessing rows, tree rows)."""
    from churnscope.operators.features import PREP_SCHEMA

    versions = spark.createDataFrame([(model.model_id, "active", float(model.ensemble.base_margin),
                                       len(model.ensemble.trees))],
                                     "model_id string, status string, base_margin double, n_trees int")
    prep = spark.createDataFrame(model.prep.rows(), PREP_SCHEMA).withColumn("model_id", F.lit(model.model_id))
    nodes = spark.createDataFrame([r for r in model.ensemble.rows() if r["tree_id"] >= 0], NODE_SCHEMA) \
        .withColumn("model_id", F.lit(model.model_id))
    return versions, prep, nodes


__all__ = ["ScoringModel", "TreeEnsemble", "Node", "ensemble_from_rows", "model_from_tables",
           "load_active_model", "with_probability", "score_batch", "preprocessor_from_rows"]
