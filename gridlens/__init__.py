"""Spark-native analytics for fleets of energy meters.

Raw meter exports and uploaded consumption files become clean daily series;
the series feed time-series features, anomaly detection, forecasting, tariff
costing and dashboard metrics. Retrieval over guidance notes, report prompts
and equipment-image inspections run as Spark jobs too.

Layout:

- ``sources``: readers, validation of raw rows and staged table writes.
- ``functions``: Column expressions (number parsing, calendar, tariffs, labels).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``models``: per-series model kernels run through grouped pandas functions.
- ``plans``: jobs that read named tables from a folder and return results.
- ``streaming``: Structured Streaming versions of the daily totals and alerts.
"""

__all__ = ["session"]
