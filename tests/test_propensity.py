"""Purchase propensity ranks held-out weeks better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from growthlens.operators import propensity as P
from growthlens.plans.propensity import purchase_propensity
from growthlens.sources import read_table


def test_held_out_auc(spark, mid_dir):
    ex = P.examples(P.daily_activity(read_table(spark, mid_dir, "app_logs")))
    latest = P.scoring_cutoff(P.daily_activity(read_table(spark, mid_dir, "app_logs")))
    split = ex.approxQuantile("cutoff", [0.7], 0.0)[0]
    model = P.fit_model(ex.where(F.col("cutoff") < split))
    held_out = ex.where((F.col("cutoff") >= split) & (F.col("cutoff") + P.HORIZON_DAYS <= latest))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(P.score(model, held_out))
    assert auc > 0.7


def test_scores_are_probabilities(spark, small_dir):
    out = purchase_propensity(spark, small_dir)
    stats = out.agg(F.min("propensity"), F.max("propensity"), F.count("*")).first()
    assert stats[2] > 0
    assert 0.0 <= stats[0] <= stats[1] <= 1.0


def test_every_device_has_one_score(spark, small_dir):
    devices = read_table(spark, small_dir, "app_logs").select("user_pseudo_id").distinct().count()
    out = purchase_propensity(spark, small_dir).select("user_pseudo_id", "propensity").collect()
    assert len(out) == len({r[0] for r in out}) == devices
    assert all(r[1] is not None for r in out)


def test_one_busy_day_does_not_move_the_cutoff(spark):
    rows = [(f"d{k}", day) for day in range(100, 130) for k in range(300 if day == 110 else 5)]
    assert P.scoring_cutoff(spark.createDataFrame(rows, "user_pseudo_id string, day int")) == 128
