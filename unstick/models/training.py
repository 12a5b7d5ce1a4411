"""Feature engineering and training on pre-aggregated data, shared by the two request models."""

from __future__ import annotations

import uuid

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.text import is_placeholder, is_well_formed
from unstick.operators.joins import lookup
from unstick.sources.runs import Run
from unstick.sources.schemas import STATUS_COLUMNS, TRACKING
from unstick.sources.workspace import materialize

# Columns available at the time a request is sent.
REQUEST_COLUMNS = {
    name: dtype
    for name, dtype in TRACKING.columns.items()
    if name not in STATUS_COLUMNS
}

FEATURES = ("sender_slot", "number_kind", "number_shape", "hour")

# Hashing senders into this many buckets limits the feature combinations to about 1.2 million.
_SENDER_HASH_BUCKETS = 4096
_NUM_HASHED_FEATURES = 16384


def with_features(requests: DataFrame) -> DataFrame:
    """Add the categorical `FEATURES`. Missing and unseen values are treated as regular categories."""
    number_type = F.col("third_party_type")
    number_shape = (
        F.when(F.isnull("third_party_number"), "missing")
        .when(~is_well_formed("third_party_number"), "malformed")
        .when(is_placeholder("third_party_number"), "placeholder")
        .otherwise("regular")
    )
    return requests.withColumns(
        {
            "sender_slot": F.expr(
                f"pmod(xxhash64(subsystem_source), {_SENDER_HASH_BUCKETS})"
            ),
            "number_kind": F.when(
                number_type.isin(*codes.TAX_ID_TYPE_CODES), number_type
            ).otherwise("other"),
            "number_shape": number_shape,
            "hour": F.hour("request_date"),
        }
    )


def fit_or_load_model(
    run: Run, estimator: Estimator, training: DataFrame
) -> PipelineModel:
    """Fit and save the run's model unless an earlier attempt did, then load the saved copy.

    `training` has the `FEATURES`, a `label` and the `weight` of the requests that share them. Fitting on it
    gives the same linear model as fitting on individual requests, but reads the history once instead of once per
    iteration. It is small by construction, and a single sorted partition makes the floating-point sums deterministic.
    """

    def fit_and_save() -> str:
        model_path = f"models/{run.run_id}/{uuid.uuid4().hex}"
        hasher = FeatureHasher(
            inputCols=list(FEATURES),
            categoricalCols=list(FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        sorted_training = (
            training.repartition(1).sortWithinPartitions(*FEATURES, "label").persist()
        )
        try:
            Pipeline(stages=[hasher, estimator]).fit(sorted_training).save(
                f"{run.store.folder.path}/{model_path}"
            )
        finally:
            sorted_training.unpersist()
        return model_path

    return PipelineModel.load(
        f"{run.store.folder.path}/{run.remember('model', fit_and_save)}"
    )


def with_prediction(
    requests: DataFrame, model: PipelineModel, prediction: Column
) -> DataFrame:
    """Add `prediction`, an expression over the model's output columns.

    Each distinct feature combination is scored once, because per-row inference is slow and there are few combinations.
    """
    predictions = model.transform(requests.select(*FEATURES).distinct()).select(
        *FEATURES, prediction
    )
    return lookup(requests, materialize(predictions), FEATURES)
