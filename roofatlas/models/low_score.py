"""Predict whether a property's roof is in the lowest score band, using only its defect findings."""

import json
import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    from_json,
    greatest,
    lit,
    log1p,
    try_element_at,
    when,
    zeroifnull,
)

from roofatlas import storage
from roofatlas.functions.numbers import deterministic_sum
from roofatlas.functions.scores import BAND_EDGES
from roofatlas.plans.annotations import Annotations
from roofatlas.plans.property_defects import min_score_per_property
from roofatlas.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from roofatlas.sources.tables import read_table

logger = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5
_REGULARIZATION = 0.02
# Round weights to this many decimals, since further digits depend on task completion order.
_DECIMALS = 5


def _defect_features() -> list[Column]:
    """Return the log-scaled features for one defect: positive count, negative count and largest area."""
    return [
        log1p("n_pos"),
        log1p(col("count") - col("n_pos")),
        log1p(greatest("largest_area", lit(0.0))),
    ]


@dataclass(frozen=True)
class LowScoreModel:
    """A logistic regression with one weight per defect and feature. `intercept` is None if untrained."""

    intercept: float | None
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, findings: DataFrame, labels: DataFrame) -> "LowScoreModel":
        """Train on the `Annotations.per_property` rows whose property has a ``label`` in `labels`."""
        defects = sorted(
            row.malady for row in findings.select("malady").distinct().collect()
        )
        base_features = _defect_features()
        features = [
            F.max(when(col("malady") == name, x).otherwise(0.0))
            for name in defects
            for x in base_features
        ]
        by_property = findings.join(labels, "property_id").groupBy(
            "property_id", "label"
        )
        training_df, counts = materialize_with_metrics(
            by_property.agg(array(*features).cast("array<double>").alias("features")),
            low=count_if(col("label") == 1),
            other=count_if(col("label") == 0),
        )
        if not (counts["low"] and counts["other"]):
            return cls(
                (
                    math.log((counts["low"] + 1) / (counts["other"] + 1))
                    if any(counts.values())
                    else None
                ),
                {},
            )
        features_df = training_df.withColumn(
            "features", array_to_vector(col("features"))
        )
        model = LogisticRegression(regParam=_REGULARIZATION).fit(features_df)
        weights = (
            model.coefficients.toArray()
            .round(_DECIMALS)
            .reshape(len(defects), -1)
            .tolist()
        )
        return cls(round(model.intercept, _DECIMALS), dict(zip(defects, weights)))

    def predict(self, findings: DataFrame) -> DataFrame:
        """Predict the ``probability`` for each property in `findings`. Defects unseen in training have zero weight."""
        weights = from_json(lit(json.dumps(self.weights)), "map<string, array<double>>")
        defect_weights = try_element_at(weights, col("malady"))
        contribution = zeroifnull(
            sum(defect_weights[i] * x for i, x in enumerate(_defect_features()))
        )
        log_odds = deterministic_sum(contribution) + lit(self.intercept).cast("double")
        return findings.groupBy("property_id").agg(
            (1 / (1 + exp(-log_odds))).alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(storage.qualify_path(spark, path), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LowScoreModel":
        return cls(**json.loads(storage.read_text(storage.qualify_path(spark, path))))


def low_score_from_defects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Estimate from defect findings the probability that each annotated property's roof is in the lowest score band.

    Every fifth property id is held out of training. Writes the model to ``{output}/model.json`` and its holdout
    metrics to ``{output}/quality.json``. If `saved_model` is given, that model is loaded and training is skipped.
    """
    output = resolve_output_folder(spark, output)
    findings = materialize(Annotations.read(spark, source).per_property())
    scores = min_score_per_property(read_table(spark, source, "footprints"))
    labels = materialize(
        scores.select(
            "property_id", (col("score") < BAND_EDGES[0]).cast("int").alias("label")
        )
    )
    is_held_out = col("property_id") % _HOLDOUT_MODULUS == 0
    if saved_model:
        model = LowScoreModel.load(spark, saved_model)
    else:
        model = LowScoreModel.fit(findings, labels.where(~is_held_out))
    model.save(spark, f"{output}/model.json")

    predictions = model.predict(findings).join(labels, "property_id", "left")
    result, metrics = materialize_with_metrics(
        predictions.select(
            "property_id", "label", is_held_out.alias("held_out"), "probability"
        ),
        held_out_low=count_if(
            expr("held_out AND label = 1 AND probability IS NOT NULL")
        ),
        held_out_other=count_if(
            expr("held_out AND label = 0 AND probability IS NOT NULL")
        ),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    holdout_df = result.where("held_out AND label IS NOT NULL")
    metrics["area_under_roc"] = (
        evaluator.evaluate(holdout_df) if all(metrics.values()) else None
    )
    logger.info("Held-out quality: %s", metrics)
    storage.write_json(f"{output}/quality.json", metrics)
    return result
