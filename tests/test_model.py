"""The arrest model ranks held-out years well and depends on its inputs."""

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import model as ML


@pytest.fixture(scope="module")
def master(spark, medium_dir):
    return jobs.master(spark, medium_dir).cache()


def test_held_out_auc(master):
    scored = ML.arrest_likelihood_model(master)
    truth = master.select("id", "arrest")
    assert scored.count() == master.where(F.col("year").isin(2017, 2018) & F.col("arrest").isNotNull()).count()
    assert scored.where((F.col("p_arrest") < 0) | (F.col("p_arrest") > 1)).count() == 0
    assert ML.roc_auc(scored.join(truth, "id")) >= 0.80


def test_model_without_signal_fails_the_bar(master):
    # Labels shuffled against the inputs: nothing to learn.
    shuffled = master.withColumn("arrest", F.rand(11) < 0.28)
    scored = ML.arrest_likelihood_model(shuffled)
    assert ML.roc_auc(scored.join(shuffled.select("id", "arrest"), "id")) < 0.65
