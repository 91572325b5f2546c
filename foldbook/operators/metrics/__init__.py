"""The five metric families, one per module.

Each module reads predictions with standard column names (``label``, ``prediction`` or ``score``,
``weight``, ``probability``), filters out the rows that its ``verdict`` marks invalid, and exposes
``metrics(predictions, by, names)``. This returns the requested metrics for every group as
``(*by, metric, label, value)`` rows, where ``label`` is null except for per-class metrics. ``names`` may also
include ``row_count``. Columns and aggregates that the requested metrics do not need are pruned. Metric
definitions follow Spark ML's evaluators.
"""
