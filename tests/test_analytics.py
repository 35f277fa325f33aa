"""Reports without a plain SQL statement, against brute-force pandas
versions, error bounds or held-out accuracy."""

import os

import numpy as np
import pandas as pd
import pytest

from changelake.plans import  models
from changelake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _events(spark, folder):
    return read_table(spark, folder, "landed_events").toPandas()


def test_bot_classifier_ranks_held_out_bots_first(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    users = models.user_behaviour(read_table(spark, os.path.join(data_root, "sf0.1"), "landed_events"))
    train, test = models.split_users(users)
    scored = models.bot_pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    print("held-out ROC AUC", auc)
    assert auc >= 0.9
