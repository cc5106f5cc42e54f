"""Metric expressions that return NULL instead of NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or either side is NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def quality_columns(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> list[Column]:
    """precision, recall, f1 and accuracy from confusion count columns."""
    p = safe_ratio(F.col(tp), F.col(tp) + F.col(fp))
    r = safe_ratio(F.col(tp), F.col(tp) + F.col(fn))
    f1 = safe_ratio(F.lit(2.0) * p * r, p + r)
    acc = safe_ratio(F.col(tp) + F.col(tn), F.col(tp) + F.col(fp) + F.col(tn) + F.col(fn))
    return [p.alias("precision"), r.alias("recall"), f1.alias("f1"), acc.alias("accuracy")]
