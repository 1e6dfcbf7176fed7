"""Comparison helpers for Spark results."""

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df):
    return [tuple(r) for r in df.collect()]
