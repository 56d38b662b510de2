"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from starling.plans.exports import fresh_folder
from starling.session import RECOMMENDED_CONF, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert folder == configured.rstrip("/")
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(folder) and not os.path.exists(a)


def test_adaptive_execution_is_on(spark):
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
