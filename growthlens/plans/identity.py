"""People instead of installs: devices and accounts linked into persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.automation import device_automation
from growthlens.operators.identity import stitch_identities
from growthlens.sources import read_table

IDENTITY_STITCHING_SQL = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT 'D:' || user_pseudo_id AS d, 'A:' || CAST(user_id AS VARCHAR) AS a, user_id
          FROM app_logs WHERE user_id IS NOT NULL AND user_pseudo_id IS NOT NULL),
edges AS (SELECT d AS s, a AS t FROM pairs UNION SELECT a, d FROM pairs),
nodes AS (SELECT DISTINCT 'D:' || user_pseudo_id AS n FROM app_logs WHERE user_pseudo_id IS NOT NULL
          UNION SELECT a FROM pairs),
reach(n, r) AS (SELECT n, n FROM nodes
                UNION SELECT reach.n, edges.t FROM reach JOIN edges ON reach.r = edges.s),
comp AS (SELECT n, min(r) AS label FROM reach GROUP BY n),
per AS (SELECT label, count(*) FILTER (WHERE n LIKE 'D:%') AS devices,
               count(*) FILTER (WHERE n LIKE 'A:%') AS accounts FROM comp GROUP BY label),
pid AS (SELECT comp.label, min(p.user_id) AS person_id
        FROM comp JOIN (SELECT DISTINCT a, user_id FROM pairs) p ON p.a = comp.n GROUP BY comp.label)
SELECT substr(comp.n, 3) AS user_pseudo_id, pid.person_id,
       CAST(per.devices AS BIGINT) AS devices, CAST(per.accounts AS BIGINT) AS accounts
FROM comp JOIN per USING (label) LEFT JOIN pid USING (label) WHERE comp.n LIKE 'D:%'
"""


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with its person (smallest linked account) and the person's size."""
    return stitch_identities(read_table(spark, data_dir, "app_logs"))


def automated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device with its habits and whether a script or test drives it, so that funnel and retention reports can leave it out."""
    return device_automation(read_table(spark, data_dir, "app_logs"))
