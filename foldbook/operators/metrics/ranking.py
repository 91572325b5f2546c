"""Ranking metrics. Rows are scored within their partition, so only partial aggregates are shuffled."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import CUTOFF, ROW_COUNT
from foldbook.functions.numbers import distinct_count
from foldbook.operators.metrics.common import (
    VALID,
    first_invalid_reason,
    unpivot_metrics,
)

# Metric names from Spark ML's ranking evaluator, with the default first.
METRICS = (
    "meanAveragePrecision",
    "meanAveragePrecisionAtK",
    "precisionAtK",
    "ndcgAtK",
    "recallAtK",
)

# SQL expressions evaluated on the output of _explode_hits.
_ROWS = "count_if(coalesce(earlier, 0) = 0)"
_HIT_PRECISION = "(earlier + 1) / position"


def verdict() -> Column:
    """Return each row's validation status: ``VALID`` or the reason it cannot be evaluated."""
    return first_invalid_reason("prediction", lists=True)


def find_hit_positions(
    predictions: DataFrame, keep: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Return each valid row's number of ``relevant`` items and the 1-based positions of its ``hits``.

    ``depth`` limits the search to the largest cutoff that the caller's metrics use, if any.
    """
    ranked_sql = "prediction" if depth is None else f"slice(prediction, 1, {depth})"
    positions_sql = f"transform({ranked_sql}, (item, i) -> IF(array_contains(label, item), i + 1, 0))"
    return predictions.filter(verdict() == VALID).select(
        *keep,
        distinct_count("label").alias("relevant"),
        F.expr(f"array_remove({positions_sql}, 0) AS hits"),
    )


def _explode_hits(df: DataFrame) -> DataFrame:
    """Explode ``find_hit_positions`` output into one row per hit, with its ``position`` and ``earlier`` hit count.

    Rows without hits are kept, with both columns null. Every per-row metric is a sum over the row's
    hits, so its mean is a plain aggregate of the exploded rows.
    """
    return df.selectExpr(
        "* EXCEPT (hits)", "posexplode_outer(hits) AS (earlier, position)"
    )


def _mean_over_rows(term: str, k: int | None = None) -> Column:
    """Sum ``term`` over each row's hits in the top ``k``, then average across rows; rows without hits score 0."""
    is_hit = "position IS NOT NULL" if k is None else f"position <= {k}"
    return F.expr(f"sum(IF({is_hit}, {term}, 0)) / {_ROWS}")


def _metrics_at_k(k: int) -> dict[str, Column]:
    """Build aggregate expressions over ``_explode_hits`` output for the four metrics at cutoff ``k``."""
    ideal_dcgs = itertools.accumulate(
        1 / math.log(position + 1) for position in range(1, k + 1)
    )
    ideal_dcg_sql = f"get(array({', '.join(f'{dcg!r}D' for dcg in ideal_dcgs)}), least(relevant, {k}) - 1)"
    return {
        "precisionAtK": _mean_over_rows("1", k) / k,
        "recallAtK": _mean_over_rows("1 / relevant", k),
        "meanAveragePrecisionAtK": _mean_over_rows(
            f"{_HIT_PRECISION} / least(relevant, {k})", k
        ),
        "ndcgAtK": _mean_over_rows(f"1 / ln(position + 1) / {ideal_dcg_sql}", k),
    }


def metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = METRICS,
    *,
    k: int = 10,
) -> DataFrame:
    """Compute ranking metrics, reporting the cutoff ``k`` as an additional metric row."""
    aggregates = {
        "meanAveragePrecision": _mean_over_rows(f"{_HIT_PRECISION} / relevant"),
        **_metrics_at_k(k),
        ROW_COUNT: F.expr(_ROWS),
    }
    hits = _explode_hits(find_hit_positions(predictions, by))
    totals = hits.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return unpivot_metrics(
        totals.filter(f"{ROW_COUNT} > 0").withColumn(CUTOFF, F.lit(k)),
        by,
        [*names, CUTOFF],
    )


def metrics_by_cutoff(
    predictions: DataFrame, by: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Return one row of metrics per group and cutoff ``k``, computing hit positions once for all cutoffs."""
    aliases = {
        "precisionAtK": "precision_at_k",
        "recallAtK": "recall_at_k",
        "meanAveragePrecisionAtK": "map_at_k",
        "ndcgAtK": "ndcg_at_k",
    }
    metric_structs = [
        F.struct(
            F.lit(k).alias("k"),
            *[expr.alias(aliases[metric]) for metric, expr in _metrics_at_k(k).items()],
        )
        for k in cutoffs
    ]
    totals = (
        _explode_hits(find_hit_positions(predictions, by, max(cutoffs)))
        .groupBy(*by)
        .agg(F.array(*metric_structs).alias("results"))
    )
    return totals.select(*by, F.inline("results"))
