"""Label, tier and recoding expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Risk tiers from the unrounded churn probability: High at 0.8 and above, Medium at 0.5.
RISK_CUTS = (0.5, 0.8)
RISK_TIERS = ("High", "Medium", "Low")


def churn_flag(p: Column, threshold: float = 0.5) -> Column:
    """1 when p >= threshold, 0 otherwise; null stays null."""
    return F.when(p.isNull(), F.lit(None)).when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_label(p: Column, threshold: float = 0.5, yes: str = "Yes", no: str = "No") -> Column:
    """Word form of the prediction (Yes/No, or CHURN/STAY for the assistant)."""
    return F.when(p.isNull(), F.lit(None)).when(p >= F.lit(threshold), F.lit(yes)).otherwise(F.lit(no))


def risk_level(p: Column, cuts=RISK_CUTS) -> Column:
    medium, high = cuts
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= F.lit(high), F.lit("High"))
            .when(p >= F.lit(medium), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def is_churned(label: Column, positive: str = "Yes") -> Column:
    """True only for the exact positive label; null and other labels are not churned."""
    return F.coalesce(label == F.lit(positive), F.lit(False))


def recode(col: Column, mapping: dict, default=None) -> Column:
    """Value lookup through a literal map; unmapped values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col)
    return looked if default is None else F.coalesce(looked, F.lit(default))


# Display names of the senior-citizen flag.
SENIOR_NAMES = {0: "Non-Senior", 1: "Senior"}
