"""Electricity tariffs as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Progressive tariff: (lower kWh, upper kWh, marginal rate per kWh); the last
# band has no upper bound.
TARIFF_BANDS = [
    (0.0, 50.0, 0.122),
    (50.0, 100.0, 0.153),
    (100.0, 200.0, 0.189),
    (200.0, 300.0, 0.218),
    (300.0, 500.0, 0.245),
    (500.0, None, 0.279),
]
VAT_RATE = 0.19
FLAT_RATE = 0.15


def tariff_net(x: Column, bands=TARIFF_BANDS) -> Column:
    """Sum over bands of rate times the kWh falling in the band; 0 for x <= 0.

    Null input stays null (``least(NULL, hi)`` would otherwise read as ``hi``).
    """
    parts = []
    for lo, hi, rate in bands:
        top = x if hi is None else F.least(x, F.lit(hi))
        parts.append(F.lit(rate) * F.greatest(F.lit(0.0), top - F.lit(lo)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x <= 0, F.lit(0.0)).otherwise(total)


def progressive_tariff(x: Column) -> Column:
    """Struct of net, vat and gross for consumption ``x``."""
    net = tariff_net(x)
    vat = net * F.lit(VAT_RATE)
    return F.struct(net.alias("net"), vat.alias("vat"), (net + vat).alias("gross"))


def flat_cost(x: Column, rate: float = FLAT_RATE) -> Column:
    """Flat-rate cost without tax."""
    return x * F.lit(rate)
