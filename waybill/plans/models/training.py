"""Training utilities shared by the shipment and repair models.

Training rows with identical features are first aggregated into one weighted row. This gives the same
fit, and the optimizer's input scales with the number of distinct feature combinations, not the row count.
"""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import normalize_text
from waybill.session import materialize

# Rows dated before this are used for training, and the rest are scored.
TRAINING_CUTOFF = datetime(2025, 8, 1)

# Limit on words or categories with their own coefficient, since the driver and every task hold all coefficients.
MAX_VOCAB_SIZE = 2**18
# Number of additional hash buckets that cover out-of-vocabulary tokens.
_NUM_HASHED_FEATURES = 2**18
# Exponents are clipped to this magnitude so that exp() does not overflow or underflow a double.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features: categorical columns, non-null numeric columns and optional text.

    Case and surrounding spaces are ignored, and a missing value is its own category. The `max_words`
    most frequent categories, and words, each get a coefficient, and unseen tokens have no effect.
    If a vocabulary reaches that limit, all tokens are also feature-hashed so that rarer ones still contribute.
    """

    categories: dict[str, Column]
    numbers: dict[str, Column] = field(default_factory=dict)
    text: Column | None = None
    max_words: int = MAX_VOCAB_SIZE

    def columns(self) -> dict[str, Column]:
        """Return the feature expressions by name. They form the grouping key for training rows."""
        raw_text = F.lit("") if self.text is None else F.coalesce(self.text, F.lit(""))
        words = F.trim(F.regexp_replace(F.lower(raw_text), r"\P{L}+", " "))
        return self.categories | self.numbers | {"words": words}

    def tokenized(self, df: DataFrame) -> DataFrame:
        """Add the `category_tokens` and `word_tokens` arrays to a DataFrame that has the feature columns."""
        tokens = (
            F.concat(F.lit(f"{name}="), normalize_text(F.col(name).cast("string")))
            for name in self.categories
        )
        return df.withColumns(
            {"category_tokens": F.array(*tokens), "word_tokens": F.split("words", " ")}
        )

    def encoders(self, df: DataFrame) -> list:
        """Return the pipeline stages that build the `features` vector, fitted on the tokenized `df`."""
        stages = []
        for kind in ("category", "word") if self.text is not None else ("category",):
            encoder_params = {"inputCol": f"{kind}_tokens", "binary": True}
            stages.append(
                CountVectorizer(
                    outputCol=f"{kind}_vector",
                    vocabSize=self.max_words,
                    **encoder_params,
                ).fit(df)
            )
            if len(stages[-1].vocabulary) == self.max_words:
                stages.append(
                    HashingTF(
                        outputCol=f"{kind}_hashes",
                        numFeatures=_NUM_HASHED_FEATURES,
                        **encoder_params,
                    )
                )
        input_columns = [*(stage.getOutputCol() for stage in stages), *self.numbers]
        return [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")]

    def fit(self, estimator: Estimator, df: DataFrame) -> PipelineModel:
        """Fit the encoders and `estimator` on a DataFrame that has the feature columns."""
        df = self.tokenized(df)
        return Pipeline(stages=[*self.encoders(df), estimator]).fit(df)


def _aggregate_by_features(
    train_df: DataFrame, features: FeatureSpec, label: Column
) -> DataFrame:
    """Return one row per feature combination, with its row count as `weight` and its mean `label`."""
    grouped = train_df.groupBy(
        *(expr.alias(name) for name, expr in features.columns().items())
    )
    return materialize(
        grouped.agg(F.count("*").alias("weight"), F.avg(label).alias("label"))
    )


def predict_log_linear(
    train_df: DataFrame, test_df: DataFrame, features: FeatureSpec, target: Column
) -> DataFrame:
    """Fit a log-linear model of a positive `target` on `train_df`, and add its `prediction` to `test_df`.

    The log transform makes feature effects multiplicative and limits the influence of outliers.
    With no training data, every prediction is 1.
    """
    aggregated = _aggregate_by_features(train_df, features, F.log(target))
    min_label, max_label, row_count = aggregated.agg(
        F.min("label"), F.max("label"), F.sum("weight")
    ).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", F.exp(F.lit(min_label or 0.0)))
    # The L2 penalty has about the weight of one row, so it only shrinks the coefficients of rare features.
    reg_param = max(1 / row_count, 1e-5)
    # Spark fits a low-dimensional model in one pass, and a high-dimensional one with L-BFGS.
    estimator = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    model = features.fit(estimator, aggregated)
    predictions = model.transform(
        features.tokenized(test_df.withColumns(features.columns()))
    )
    exponent = F.greatest(
        F.least("prediction", F.lit(_MAX_EXPONENT)), F.lit(-_MAX_EXPONENT)
    )
    return predictions.withColumn("prediction", F.exp(exponent))


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, features: FeatureSpec, event: Column
) -> DataFrame:
    """Fit a logistic regression on `train_df`, and add the probability of `event` to `test_df` as `prediction`.

    With no training data, every probability is 0.5.
    """
    aggregated = _aggregate_by_features(train_df, features, event.cast("double"))
    min_label, max_label = aggregated.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn(
            "prediction", F.lit(0.5 if min_label is None else min_label)
        )
    class_fraction = F.when(F.col("case") == 1, F.col("label")).otherwise(
        1 - F.col("label")
    )
    samples = aggregated.withColumn("case", F.explode(F.lit([0.0, 1.0])))
    samples = samples.withColumns(
        {"weight": F.col("weight") * class_fraction, "label": F.col("case")}
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, tol=1e-4
    )
    model = features.fit(estimator, samples)
    predictions = model.transform(
        features.tokenized(test_df.withColumns(features.columns()))
    )
    return predictions.withColumn("prediction", vector_to_array("probability")[1])
