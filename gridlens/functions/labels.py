"""Labels and display figures derived from values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.numbers import round_half_away

# Severity cut: a flagged value above this multiple of the threshold is High.
HIGH_FACTOR = 1.5
# Display bands on the percentage above the mean.
DANGER_PCT = 50.0
WARNING_PCT = 25.0
# Colour bands of daily consumption, kWh.
PEAK_KWH = 1000.0
HIGH_KWH = 500.0
# A defect score above this is a good part.
GOOD_SCORE = 0.5


def deviation_pct(value: Column, mean: Column) -> Column:
    """100 * (value - mean) / mean, null when mean is 0."""
    return F.when(mean != 0, F.lit(100.0) * (value - mean) / mean)


def severity(value: Column, threshold: Column, factor: float = HIGH_FACTOR) -> Column:
    """'High' above ``factor`` times the threshold, else 'Medium'."""
    return F.when(value > F.lit(factor) * threshold, F.lit("High")).otherwise(F.lit("Medium"))


def display_band(dev_pct: Column) -> Column:
    """'danger' above 50 %, 'warning' above 25 %, else 'info'."""
    return (F.when(dev_pct > DANGER_PCT, F.lit("danger"))
             .when(dev_pct > WARNING_PCT, F.lit("warning"))
             .otherwise(F.lit("info")))


def consumption_band(actual: Column, peak: float = PEAK_KWH, high: float = HIGH_KWH) -> Column:
    """'peak' above 1000 kWh, 'high' above 500 kWh, else 'normal'."""
    return (F.when(actual > peak, F.lit("peak"))
             .when(actual > high, F.lit("high"))
             .otherwise(F.lit("normal")))


def presence(actual: Column, forecast: Column) -> Column:
    """Which of a zero-filled actual and forecast are positive."""
    a, p = actual > 0, forecast > 0
    return (F.when(a & p, F.lit("both"))
             .when(a, F.lit("actual_only"))
             .when(p, F.lit("forecast_only"))
             .otherwise(F.lit("none")))


def day_error(actual: Column, forecast: Column) -> Column:
    """Struct of difference (2 places) and accuracy_pct (1 place, not clipped).

    Both figures are 0 unless actual and forecast are both non-zero; accuracy
    also needs a positive actual.
    """
    both = (actual != 0) & (forecast != 0)
    diff = round_half_away(actual - forecast, 2)
    acc = round_half_away(F.lit(100.0) * (F.lit(1.0) - F.abs(diff) / actual), 1)
    return F.struct(
        F.when(both, diff).otherwise(F.lit(0.0)).alias("difference"),
        F.when(both & (actual > 0), acc).otherwise(F.lit(0.0)).alias("accuracy_pct"),
    )


def defect_label(score: Column, failed: Column) -> Column:
    """Struct of label, confidence, confidence_pct and is_anomaly for a defect score.

    Above 0.5 is 'Good' with confidence p, otherwise 'anomaly' with 1 - p; a
    failed scoring is 'Error' with confidence 0.
    """
    label = (F.when(failed, F.lit("Error"))
              .when(score > GOOD_SCORE, F.lit("Good"))
              .otherwise(F.lit("anomaly")))
    confidence = (F.when(failed, F.lit(0.0))
                   .when(score > GOOD_SCORE, score)
                   .otherwise(F.lit(1.0) - score))
    return F.struct(
        label.alias("label"),
        confidence.alias("confidence"),
        round_half_away(F.lit(100.0) * confidence, 2).alias("confidence_pct"),
        (label == "anomaly").alias("is_anomaly"),
    )
