"""Pipeline stages that turn raw numeric columns and a categorical column into a scaled feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.param import Params


def build_feature_stages(
    numeric_cols: Sequence[str], category_col: str, *, fill_gaps: bool = False
) -> list[Params]:
    """Build stages that add ``features``. Categories, including null, are one-hot encoded; unseen values are allowed.

    With ``fill_gaps``, null, NaN and infinite numeric values are imputed with the training mean.
    """
    # The '=' prefix distinguishes null from every real value and gives the empty string a valid feature name.
    select_exprs = [
        f"coalesce(concat('=', {category_col}), 'null') AS {category_col}_text"
    ]
    imputer_stages = []
    if fill_gaps:
        select_exprs += [
            f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}_finite"
            for name in numeric_cols
        ]
        finite_cols, numeric_cols = [f"{name}_finite" for name in numeric_cols], [
            f"{name}_filled" for name in numeric_cols
        ]
        imputer_stages = [Imputer(inputCols=finite_cols, outputCols=numeric_cols)]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        *imputer_stages,
        StringIndexer(
            inputCol=f"{category_col}_text",
            outputCol=f"{category_col}_index",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCol=f"{category_col}_index", outputCol=f"{category_col}_flags"
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, f"{category_col}_flags"],
            outputCol="unscaled_features",
        ),
        StandardScaler(inputCol="unscaled_features", outputCol="features"),
    ]
