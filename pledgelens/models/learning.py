"""Shared ML utilities: feature encoding, and logistic regression with a fallback for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from pledgelens.functions.sql import with_columns, literal, summarise
from pledgelens.sources.scratch import checkpoint

_REG_PARAM = 0.001
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def fit_encoder(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> PipelineModel:
    """Fit a pipeline that adds a ``features`` vector column.

    Categorical columns must have low cardinality. Unseen and null categories are supported.
    """
    index_cols = [f"_{name}_index" for name in categorical_cols]
    one_hot_cols = [f"_{name}_flags" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(df)


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted probability of a boolean label to ``df``.

    The features are discrete, so identical training rows are aggregated into weighted rows and the optimiser's
    input does not scale with the data. Unless both classes are present, every row gets the smoothed base rate.
    """
    weighted_df = summarise(
        with_columns(train_df, label=f"double({label_col})"),
        [*categorical_cols, *numeric_cols, "label"],
        weight="count(*)",
    )
    weighted_df = checkpoint(weighted_df)
    class_counts = dict(
        summarise(weighted_df, ["label"], examples="sum(weight)").collect()
    )
    if len(class_counts) < 2:
        return with_columns(
            df,
            **{
                output_col: literal(
                    (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
                )
            },
        )
    encoder = fit_encoder(weighted_df, categorical_cols, numeric_cols)
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    scored = estimator.fit(encoder.transform(weighted_df)).transform(
        encoder.transform(df)
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
