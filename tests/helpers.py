import datetime as dt
import math
from decimal import Decimal


def norm(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, round(value, 6))
    if isinstance(value, Decimal):
        return (1, round(float(value), 6))
    if isinstance(value, (list, tuple)):
        return (1, tuple(norm(v) for v in value))
    return (1, value)


def rows(data):
    """Rows as a sorted multiset that compares NULLs and floats sanely."""
    return sorted(tuple(norm(v) for v in r) for r in data)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
