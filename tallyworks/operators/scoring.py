"""Logistic regression scorecards: trained with MLlib, stored as a small weights table and applied as a SQL expression."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.expressions import with_columns, literal, aliased_columns
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.sources.folders import checkpoint
from tallyworks.sources.paths import literal_path
from tallyworks.sources.tables import create_local_table

log = logging.getLogger(__name__)

# Standard deviation of the Gaussian prior on the weights (L2 regularization). It only matters for small samples.
PRIOR_STDDEV = 0.25

# Maximum number of features supported by MLlib's normal equation solver.
_MAX_DIRECT_TERMS = 4_096

# Round weights to this many decimal places so that scores do not depend on task completion order.
WEIGHT_DIGITS = 4

_INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = "term string, weight double"


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature, centered on `typical` and scaled by `unit`. Values outside [`low`, `high`] count as missing."""

    expression: str
    low: float
    high: float
    typical: float
    unit: float

    @property
    def terms(self) -> dict[str, str]:
        """SQL expressions for the scaled value and the missing-value indicator, keyed by term name."""
        in_range = f"{self.expression} BETWEEN {self.low} AND {self.high}"
        scaled = f"IF({in_range}, (double({self.expression}) - {self.typical}) / {self.unit}, 0)"
        return {
            f"value of {self.expression}": scaled,
            f"lack of {self.expression}": f"IF({in_range}, 0, 1)",
        }


@dataclass(frozen=True)
class FeatureSpec:
    """Scorecard inputs: numeric features and SQL expressions for categorical features."""

    measures: tuple[NumericFeature, ...]
    categories: tuple[str, ...] = ()

    @property
    def terms(self) -> dict[str, str]:
        """SQL expressions for all numeric terms, keyed by term name."""
        return {
            name: term
            for feature in self.measures
            for name, term in feature.terms.items()
        }

    @property
    def levels(self) -> list[str]:
        """SQL expressions for each categorical feature's level name. Null is treated as its own level."""
        return [
            f"{literal(f'{name}:')} || coalesce(' ' || string({name}), '')"
            for name in self.categories
        ]


@dataclass(frozen=True)
class Scorecard:
    """Model weights for the intercept and the numeric terms and categorical levels of `features`, keyed by name."""

    features: FeatureSpec
    weights: Mapping[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `probability` column. Levels not seen in training get a weight of zero."""
        weights_df = create_local_table(
            df.sparkSession, self.weights.items(), _WEIGHTS_SCHEMA
        )
        joined = df
        logit_terms = [literal(self.weights[_INTERCEPT])]
        logit_terms += [
            f"{literal(self.weights.get(name, 0))} * {term}"
            for name, term in self.features.terms.items()
        ]
        for index, level in enumerate(self.features.levels):
            level_weights = F.broadcast(weights_df.toDF("_level", f"_weight{index}"))
            joined = with_columns(joined, _level=level).join(
                level_weights, "_level", "left"
            )
            logit_terms.append(f"coalesce(_weight{index}, 0)")
        return joined.select(
            *df.columns,
            *aliased_columns(
                probability=f"1 / (1 + exp(-({' + '.join(logit_terms)})))"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet to `path`, which must not already exist."""
        create_local_table(spark, self.weights.items(), _WEIGHTS_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: FeatureSpec) -> "Scorecard":
        """Load saved weights and validate them against `features`. Stored term names are never evaluated as SQL."""
        weights = dict(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(literal_path(path)).collect()
        )
        levels = {
            name
            for name in weights
            if name.startswith(tuple(f"{name}:" for name in features.categories))
        }
        if unknown_terms := weights.keys() - {_INTERCEPT, *features.terms, *levels}:
            raise ValueError(
                f"{path} was trained on other features: {sorted(unknown_terms)}"
            )
        return cls(features, weights)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. `test_auc` is None unless the test set contains both classes."""

    scores: DataFrame
    scorecard: Scorecard
    test_auc: float | None


def train_and_score(
    df: DataFrame, features: FeatureSpec, output_columns: Sequence[str], path: str
) -> TrainingResult:
    """Fit a scorecard to `label` on the 'train' split, save it to `path` and score all rows."""
    df = checkpoint(df)
    scorecard = fit_scorecard(df.where("split = 'train'"), features)
    scorecard.save(df.sparkSession, path)
    scored = scorecard.score(df)
    test_auc = compute_roc_auc(scored.where("split = 'test'"))
    log.info(
        "saved a scorecard to %s; its area under the ROC curve on the test rows is %s",
        path,
        test_auc,
    )
    return TrainingResult(
        scored.selectExpr(*output_columns, "probability"), scorecard, test_auc
    )


def fit_scorecard(train_df: DataFrame, features: FeatureSpec) -> Scorecard:
    """Fit an L2-regularized logistic regression on `label`. Fall back to the base rate if either class is absent."""
    count, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, count):
        return Scorecard(
            features,
            {_INTERCEPT: math.log((positives + 0.001) / (count - positives + 0.001))},
        )
    vectors, terms = _encode_features(train_df, features)
    vectors.persist()
    if len(terms) <= _MAX_DIRECT_TERMS:
        # IRLS converges in a few passes. It scales the penalty by the summed variance of the labels.
        penalty = 1 / (PRIOR_STDDEV**2 * positives * (1 - positives / count))
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=10.0**-WEIGHT_DIGITS
        )
    else:
        estimator = LogisticRegression(
            regParam=1 / (PRIOR_STDDEV**2 * count), standardization=False, tol=1e-10
        )
    try:
        model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    weights = zip(
        [_INTERCEPT, *terms], [model.intercept, *model.coefficients.toArray()]
    )
    return Scorecard(
        features,
        {term: round(float(weight), WEIGHT_DIGITS) for term, weight in weights},
    )


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counted as half."""
    label_counts = scored.groupBy("probability").agg(
        *aliased_columns(
            positives="count_if(label = 1)", negatives="count_if(label = 0)"
        )
    )
    ranked = with_window_aggregates(
        label_counts, [], ["probability"], below=sum_preceding("negatives")
    )
    u_statistic = "sum(positives * (below + negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    ).first()[0]


def _encode_features(
    train_df: DataFrame, features: FeatureSpec
) -> tuple[DataFrame, list[str]]:
    """Return labelled feature vectors and the feature names: numeric terms, then the observed levels (one-hot encoded)."""
    numeric_vector = array_to_vector(
        F.expr(f"array({', '.join(features.terms.values())})")
    ).alias("numbers")
    if not features.categories:
        return train_df.select("label", numeric_vector.alias("features")), list(
            features.terms
        )
    inputs = train_df.select(
        "label",
        numeric_vector,
        *aliased_columns(names=f"array({', '.join(features.levels)})"),
    )
    vocabulary = sorted(
        row[0] for row in inputs.selectExpr("explode(names)").distinct().collect()
    )
    encoded = CountVectorizerModel.from_vocabulary(
        vocabulary, "names", "levels"
    ).transform(inputs)
    assembled = VectorAssembler(
        inputCols=["numbers", "levels"], outputCol="features"
    ).transform(encoded)
    return assembled.select("label", "features"), [*features.terms, *vocabulary]
