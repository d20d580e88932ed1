"""Predict which requests the hosting service is likely to reject.

A logistic regression combines a request's ref type, body category and time of day with its
repository's failure history. There are too many repositories to give each a coefficient, so their
statistics are joined from a lookup table and used as a target encoding.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pullscribe.functions.addresses import classify_ref
from pullscribe.operators.keyed import look_up
from pullscribe.operators.responses import parse_post_responses
from pullscribe.schemas import BIGINT, DOUBLE, STRING, build_schema
from pullscribe.sources.scratch import materialize
from pullscribe.sources.tables import read_table

_REPOSITORY_STATS_SCHEMA = build_schema(slug=STRING, posts=BIGINT, failures=BIGINT)
_WEIGHTS_SCHEMA = build_schema(term=STRING, weight=DOUBLE)
_FEATURE_COLUMNS = ["ref_shape", "body_shape", "day_part"]

_NUM_FOLDS = 10
# Smoothing prior: each repository starts with this many posts at the overall failure rate.
_PRIOR_POSTS = 4
# The ridge penalty shrinks the weights of rare categories, and weakens as the training set grows.
_REGULARIZATION_STRENGTH = 20.0


def label_posts(requests: DataFrame, post_responses: DataFrame) -> DataFrame:
    """Return each request with a logged post once, labelled ``failed`` if no post succeeded."""
    labels = (
        parse_post_responses(post_responses)
        .groupBy("request_id")
        .agg(F.bool_and(F.col("subject_id").isNull()).alias("failed"))
    )
    return requests.join(labels, "request_id")


def extract_features(requests: DataFrame) -> DataFrame:
    """Replace each request's ``ref`` and ``body`` with the model's feature columns."""
    ref, body = F.col("ref"), F.col("body")
    ref_suffix = F.substring_index(ref, "/", -1)
    pull_ref_type = F.when(ref_suffix.isin("merge", "head"), ref_suffix)
    length_bucket = F.floor(F.log(16.0, F.length(body))).cast("string")
    body_category = F.when(body.isNull(), "default").when(~body.rlike(r"\S"), "blank")
    features = {
        # The service ignores case and anything after the second segment.
        "slug": F.lower(F.substring_index("repository", "/", 2)),
        "ref_shape": F.concat_ws("/", classify_ref(ref), pull_ref_type),
        "body_shape": body_category.otherwise(length_bucket),
        "day_part": F.floor(F.hour("requested_at") / 4).cast("string"),
    }
    return requests.withColumns(features).drop("ref", "body")


def _smoothed_log_odds(posts: Column, failures: Column, prior_rate: float) -> Column:
    """Return smoothed failure log odds, rounded to one decimal so similar examples group together."""
    odds = (failures + _PRIOR_POSTS * prior_rate) / (
        posts - failures + _PRIOR_POSTS * (1 - prior_rate)
    )
    return F.rint(F.ln(odds) * 10) / 10


def _terms() -> list[Column]:
    """Return the weight key for each categorical feature, such as ``body_shape=blank``."""
    return [F.concat(F.lit(f"{feature}="), feature) for feature in _FEATURE_COLUMNS]


@dataclass(frozen=True)
class RiskModel:
    """Repository statistics (``records``), overall failure rate (``share``) and model weights."""

    records: DataFrame
    share: float
    weights: dict[str, float]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``risk`` column, from 0 to 1, to the output of :func:`extract_features`."""
        repo_log_odds = _smoothed_log_odds(
            F.zeroifnull("posts"), F.zeroifnull("failures"), self.share
        )
        log_odds = (
            self.weights["intercept"] + self.weights["record_odds"] * repo_log_odds
        )
        log_odds += sum(F.zeroifnull(self._weight_map()[term]) for term in _terms())
        risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
        return look_up(features_df, self.records, ["slug"]).select(
            *features_df.columns, risk
        )

    def save(self, path: str) -> None:
        """Save the model as two Parquet tables in a new directory."""
        self.records.write.parquet(f"{path}/records")
        one_row = self.records.sparkSession.range(1, numPartitions=1)
        weights = one_row.select(
            F.explode(self._weight_map()).alias(*_WEIGHTS_SCHEMA.names)
        )
        weights.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a saved model from its directory."""
        repo_stats = read_table(spark, f"{path}/records", _REPOSITORY_STATS_SCHEMA)
        weights = dict(read_table(spark, f"{path}/weights", _WEIGHTS_SCHEMA).collect())
        return cls(repo_stats, _compute_smoothed_totals(repo_stats)[1], weights)

    def _weight_map(self) -> Column:
        return F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )


def _compute_smoothed_totals(counts: DataFrame) -> tuple[int, float]:
    """Return the total post count and failure rate, with add-one smoothing for each class."""
    posts, failures = counts.agg(F.sum("posts"), F.sum("failures")).fillna(0).first()
    return posts + 2, (failures + 1) / (posts + 2)


def fit_risk_model(examples: DataFrame) -> RiskModel:
    """Fit the model to requests with extracted features and a ``failed`` label.

    Each example uses out-of-fold repository statistics to prevent target leakage. Examples with
    identical features are aggregated into one weighted row, so the iterative fit runs on a table
    whose size does not depend on the number of examples.
    """
    fold = F.pmod(F.xxhash64("request_id"), F.lit(_NUM_FOLDS)).alias("fold")
    count_exprs = F.count("*").alias("posts"), F.count_if("failed").alias("failures")
    sum_exprs = F.sum("posts").alias("posts"), F.sum("failures").alias("failures")
    fold_counts = materialize(
        examples.groupBy("slug", fold, *_FEATURE_COLUMNS).agg(*count_exprs), "posts"
    )
    total_posts, failure_rate = _compute_smoothed_totals(fold_counts)

    def sum_out_of_fold(column: str) -> Column:
        repo_window = Window.partitionBy("slug")
        fold_window = Window.partitionBy("slug", "fold")
        return F.sum(column).over(repo_window) - F.sum(column).over(fold_window)

    log_odds = _smoothed_log_odds(
        sum_out_of_fold("posts"), sum_out_of_fold("failures"), failure_rate
    )
    feature_counts = (
        fold_counts.withColumn("record_odds", log_odds)
        .groupBy("record_odds", *_FEATURE_COLUMNS)
        .agg(*sum_exprs)
    )
    # One pseudocount per class keeps the fit well defined when either or both classes are absent.
    pseudocounts = examples.sparkSession.range(1, numPartitions=1).select(
        _smoothed_log_odds(F.lit(0), F.lit(0), failure_rate).alias("record_odds"),
        F.lit(2).alias("posts"),
        F.lit(1).alias("failures"),
    )
    feature_counts = materialize(
        feature_counts.unionByName(pseudocounts, allowMissingColumns=True), "posts"
    )
    return RiskModel(
        fold_counts.groupBy("slug").agg(*sum_exprs),
        failure_rate,
        _fit_weights(feature_counts, total_posts),
    )


def _fit_weights(feature_counts: DataFrame, total_posts: int) -> dict[str, float]:
    # Safe to collect: by construction, the features have about thirty distinct values in total.
    distinct_terms = (
        feature_counts.select(F.explode(F.array(*_terms())).alias("term"))
        .dropna()
        .distinct()
    )
    terms = sorted(row.term for row in distinct_terms.collect())
    one_hot = [
        F.when(F.lit(term).isin(*_terms()), 1.0).otherwise(0.0) for term in terms
    ]
    train_df = feature_counts.select(
        array_to_vector(F.array("record_odds", *one_hot)).alias("features"),
        (F.col("failures") / F.col("posts")).alias("label"),
        "posts",
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="posts",
        regParam=_REGULARIZATION_STRENGTH / total_posts,
        tol=1e-3,
    ).fit(train_df)
    # The last digits depend on task completion order, so round to make the fit reproducible.
    weights = np.around([model.intercept, *model.coefficients], 5).tolist()
    return dict(zip(["intercept", "record_odds", *terms], weights))


@dataclass(frozen=True)
class Evaluation:
    """A model with its held-out ``scores`` and ROC AUCs, which are None unless both classes occur."""

    model: RiskModel
    scores: DataFrame
    model_auc: float | None
    baseline_auc: float | None


def evaluate_on_last_week(requests: DataFrame, post_responses: DataFrame) -> Evaluation:
    """Train on the posts before the last seven calendar days of requests, and test on those days.

    The baseline scores a request with the training failure rate for its raw ``repository`` value.
    """
    last_day = requests.agg(F.to_date(F.max("requested_at"))).scalar()
    examples = materialize(
        label_posts(extract_features(requests), post_responses)
        .withColumn("is_test", F.datediff(last_day, F.to_date("requested_at")) < 7)
        .drop("requested_at", "received_at"),
        "examples",
    )
    train_df = examples.filter("not is_test")
    test_df = examples.filter("is_test")
    model = fit_risk_model(train_df)
    label = F.col("failed").cast("double")
    failure_rates = train_df.groupBy("repository").agg(F.avg(label).alias("baseline"))
    scores = materialize(
        look_up(model.score(test_df), failure_rates, ["repository"], like=test_df)
        .fillna(model.share, ["baseline"])
        .select("request_id", "failed", "risk", "baseline", label.alias("label")),
        "scores",
    )
    has_both_classes = scores.select("failed").distinct().count() == 2
    aucs = [
        (
            BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
                scores
            )
            if has_both_classes
            else None
        )
        for score_column in ("risk", "baseline")
    ]
    return Evaluation(model, scores.select("request_id", "failed", "risk"), *aucs)
