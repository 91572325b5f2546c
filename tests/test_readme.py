"""Check that the README's Python examples run as written."""

import re
from pathlib import Path

from pyspark.ml.feature import VectorAssembler

from foldbook.sources.tables import read_table


def test_python_examples_run_in_order(spark, small_dir, tmp_path):
    df = spark.range(60, numPartitions=1).selectExpr(
        "id AS row_id", "id % 7 AS x", "id % 7 + id % 2 AS label"
    )
    namespace = {
        "spark": spark,
        "tracking_folder": str(tmp_path),
        "predictions": read_table(spark, small_dir, "multiclass_preds"),
        "examples": VectorAssembler(inputCols=["x"], outputCol="features").transform(
            df
        ),
    }
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert 0 < namespace["rmse"] <= 0.5
