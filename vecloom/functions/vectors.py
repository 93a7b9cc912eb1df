"""Vector expressions that stay inside the JVM (no Python in the row path).

Distances are accumulated in double precision over float32 inputs, so the same
pair always gets the same score whichever operator computes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def l2_squared(a, b) -> Column:
    """Squared Euclidean distance in double; smaller is nearer."""
    pairs = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(pairs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def inner_product(a, b) -> Column:
    """Inner product in double; larger is nearer."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def sum_squares(v) -> Column:
    return F.aggregate(
        _col(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def norm(v) -> Column:
    """Euclidean length in double."""
    return F.sqrt(sum_squares(v))


def scale(v, factor) -> Column:
    """Every element divided by ``factor`` (a double column), result as float."""
    return F.transform(_col(v), lambda x: (x.cast("double") / factor).cast("float"))


def bad_value(v) -> Column:
    """True when some element is null, NaN or infinite."""
    return F.exists(_col(v), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF)))


def unit_hash(*cols) -> Column:
    """A reproducible number in [0, 1) from the given columns.

    Uses the first 52 bits of an MD5 digest: it depends only on the values (not on
    partitioning or the cluster) and can be recomputed by any engine with MD5.
    """
    text = F.concat_ws("|", *[_col(c).cast("string") for c in cols])
    top = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(1 << 52))


def metric_key(score, metric) -> Column:
    """A sort key that is ascending for both metrics (inner product negated)."""
    return F.when(_col(metric) == F.lit("innerproduct"), -_col(score)).otherwise(_col(score))
