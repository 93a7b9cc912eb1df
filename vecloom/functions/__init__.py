"""Column expressions over ``array<float>`` vectors and small text helpers."""

from vecloom.functions.vectors import (
    bad_value,
    inner_product,
    l2_squared,
    norm,
    unit_hash,
)
