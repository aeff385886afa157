"""Train a classifier on analyst verdicts to estimate the probability that an event is malicious."""

import logging
import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)

from auditloom.analytics.rule_review import get_labelled_events
from auditloom.functions.addresses import extract_ipv4_addresses
from auditloom.sinks.versioned import publish
from auditloom.workspace import materialize

_log = logging.getLogger(__name__)

_N_FEATURES = 1 << 16
_PRIOR_STRENGTH = 3.0
_MAX_ITERATIONS = 25
_NEUTRAL_SCORE = 0.5


def train_and_score(
    logs: DataFrame, verdicts: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the labelled events that arrived before ``cutoff``, then score every event.

    The model is saved under ``output_dir`` and reloaded for scoring. The ``quality`` table in that
    directory records the model path and its ROC AUC on the later labelled events. If the training
    set is missing either class, no model is trained and every score is 0.5.
    """
    subset = when(col("received_at") < lit(cutoff), "train").otherwise("test")
    events = logs.select("event_id", subset.alias("subset"), "programname", "body")
    labelled = get_labelled_events(events, verdicts)
    model_path = train_model(labelled.filter("subset = 'train'"), output_dir)
    model = PipelineModel.load(model_path) if model_path else None
    _publish_metrics(
        score(labelled.filter("subset = 'test'"), model),
        model_path,
        f"{output_dir}/quality",
    )

    scores = score(logs, model).select("event_id", "score").dropDuplicates(["event_id"])
    joined = scores.join(labelled, "event_id", "left").fillna("unlabelled", "subset")
    return joined.select("event_id", "subset", "label", "score")


def train_model(labelled: DataFrame, output_dir: str) -> str | None:
    """Fit and save a logistic regression on hashed features.

    Return the model path, or None if the data has fewer than two classes.
    """
    label_counts = dict(labelled.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return None
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    # Use a fixed prior on the weights, so regularization weakens as the training set grows.
    classifier = LogisticRegression(
        regParam=_PRIOR_STRENGTH / sum(label_counts.values()),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        rawPredictionCol="",
    )
    training_data = labelled.select(
        _feature_terms().alias("terms"), col("label").cast("double")
    )
    model_path = f"{output_dir}/model-{uuid.uuid4().hex}"
    Pipeline(stages=[hashing_tf, classifier]).fit(materialize(training_data)).save(
        model_path
    )
    return model_path


def score(logs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the predicted probability that a decoded event is malicious."""
    if model is None:
        return logs.withColumn("score", lit(_NEUTRAL_SCORE))
    predictions = model.transform(logs.withColumn("terms", _feature_terms()))
    return predictions.select(
        *logs.columns, vector_to_array("probability")[1].alias("score")
    )


def _feature_terms() -> Column:
    """Build an event's feature terms: program, body tokens, and IPv4 addresses and prefixes."""
    body = coalesce("body", lit(""))
    ip_prefixes = transform(
        extract_ipv4_addresses(body),
        lambda address: array(
            *(substring_index(address, ".", n_octets) for n_octets in (1, 3, 4))
        ),
    )
    program = array(concat_ws("=", lit("program"), "programname"))
    tokens = regexp_extract_all(lower(body), lit(r"\p{L}+|\./|[|>+&]"), 0)
    return concat(program, tokens, flatten(ip_prefixes))


def _publish_metrics(
    test_scores: DataFrame, model_path: str | None, output_path: str
) -> None:
    test_scores = materialize(test_scores.select("score", col("label").cast("double")))
    label_counts = dict(test_scores.groupBy("label").count().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(test_scores) if len(label_counts) == 2 else None
    _log.info(
        "Area under the ROC curve on %d test events: %s",
        sum(label_counts.values()),
        auc,
    )
    metrics = test_scores.agg(
        lit(model_path).cast("string").alias("model_path"),
        count("*").alias("n_test"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    publish(metrics, output_path)
