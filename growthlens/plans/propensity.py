"""Purchase propensity scores for conversion campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.propensity import propensity_scores
from growthlens.sources import read_table


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a payment click in the next seven days for each device."""
    return propensity_scores(read_table(spark, data_dir, "app_logs"))
