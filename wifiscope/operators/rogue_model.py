"""Rank access points by how much they resemble those that staff called rogue.

The fixed weights of :mod:`wifiscope.operators.rogue` know nothing about past
verdicts.  Here a logistic regression learns from them, with the same component
scores and an access point's history as features.  Verdicts are dealt into folds,
and every access point is scored by a model that has not seen its own
verdict, so the ranking can be judged on all reviewed ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.sources.tables import stage_table

FOLDS = 8
REGULARIZATION = 0.01
COMPONENTS = ("signal_score", "channel_score", "security_score", "vendor_score")
HISTORY = ("span", "readings", "newness", "window_readings")


def access_point_features(scores: DataFrame) -> DataFrame:
    """One row per BSSID from the scores of its names and half hours (see :func:`rogue.rogue_scores`).

    ``span`` is the logarithm of the hours between its first and last half hour,
    and ``newness`` that of the hours for which one of its names was known before.
    ``anomaly_score`` is its highest score with fixed weights.
    """
    hours = lambda since, until: F.log1p((F.unix_timestamp(until) - F.unix_timestamp(since)) / 3600)
    known = scores.groupBy("ssid").agg(F.min("window_start").alias("known_since"))
    seen = scores.groupBy("bssid", "ssid").agg(F.min("window_start").alias("since"))
    newness = seen.join(known, "ssid").groupBy("bssid").agg(F.max(hours("known_since", "since")).alias("newness"))
    found = scores.groupBy("bssid").agg(
        *(F.max(name).alias(name) for name in (*COMPONENTS, "anomaly_score")),
        hours(F.min("window_start"), F.max("window_start")).alias("span"),
        F.log1p(F.sum("readings")).alias("readings"), F.avg("readings").alias("window_readings"),
    )
    return found.join(newness, "bssid")


def _probability(model: PipelineModel) -> Column:
    """A fitted model's probability of a rogue, as an expression over the features.

    The fitted model can't always be sent to tasks: its training summary refers to the
    session, which can't be serialized once it has observed a table's metrics.
    """
    _, scaler, regression = model.stages
    fitted = zip((*COMPONENTS, *HISTORY), regression.coefficients.toArray().tolist(), scaler.mean.toArray().tolist(), scaler.std.toArray().tolist())
    total = F.lit(regression.intercept)
    for name, weight, mean, spread in fitted:
        if spread > 0:
            total += (F.col(name) - mean) / spread * weight
    return 1 / (1 + F.exp(-total))


def learned_ranking(scores: DataFrame, verdicts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(bssid, rogue_score, anomaly_score, is_rogue) for every scored access point.

    ``rogue_score`` is the estimated probability of a rogue, both verdicts being
    equally likely beforehand; it is NULL if the other folds lack one of them.
    ``is_rogue`` is the verdict, NULL without one.
    """
    spark = scores.sparkSession
    # Each verdict is dealt out in turn, so that the few rogues don't share a fold.
    turn = F.row_number().over(Window.partitionBy("is_rogue").orderBy(F.xxhash64("bssid")))
    features = access_point_features(scores)
    dealt = verdicts.join(features.select("bssid"), "bssid", "left_semi").withColumn("turn", turn)
    fold = F.pmod(F.coalesce("turn", F.xxhash64("bssid")), F.lit(folds))
    rows = features.join(dealt, "bssid", "left").withColumn("fold", fold).drop("turn")
    rows, _ = stage_table(spark, rows, "access-point-features")
    counts = {(r.fold, r.is_rogue): r["count"] for r in rows.dropna(subset=["is_rogue"]).groupBy("fold", "is_rogue").count().collect()}
    stages = [
        VectorAssembler(inputCols=[*COMPONENTS, *HISTORY], outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=REGULARIZATION),
    ]
    score = F.lit(None).cast("double")
    for own in range(folds):
        seen = {verdict: sum(n for (other, v), n in counts.items() if v == verdict and other != own) for verdict in (True, False)}
        if all(seen.values()):
            known = rows.where((F.col("fold") != own) & F.col("is_rogue").isNotNull())
            weight = F.when(F.col("is_rogue"), 1 / seen[True]).otherwise(1 / seen[False])
            model = Pipeline(stages=stages).fit(known.withColumn("label", F.col("is_rogue").cast("double")).withColumn("weight", weight))
            score = F.when(F.col("fold") == own, _probability(model)).otherwise(score)
    return rows.select("bssid", score.alias("rogue_score"), "anomaly_score", "is_rogue")


def ranking_quality(ranking: DataFrame, score: str) -> float | None:
    """Probability that a rogue ranks above a legitimate access point (ties count half); NULL without both verdicts.

    Equal scores are counted together, so the window runs over distinct scores of
    reviewed access points, which people made one by one.
    """
    sides = ranking.dropna(subset=[score, "is_rogue"]).groupBy(score).agg(F.count_if("is_rogue").alias("rogues"), F.count_if(~F.col("is_rogue")).alias("others"))
    below = F.coalesce(F.sum("others").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.col("rogues") * (F.col("below") + F.col("others") / 2))
    return sides.withColumn("below", below).agg(F.try_divide(won, F.sum("rogues") * F.sum("others"))).first()[0]
