"""Test that Poisson fold models train only on earlier rows and reports match row-level sums."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import timestamp_at
from wattloom.functions.errors import poisson_deviance
from wattloom.models.ledger import FitCheckpointStore
from wattloom.models.settings import PoissonSettings
from wattloom.queries.models import poisson_cross_validate

# Two folds split the 1,503 synthetic rows up to the cutoff into three blocks of this size.
BLOCK = 501
SETTINGS = PoissonSettings()


@pytest.fixture
def ledger(spark, tmp_path):
    return FitCheckpointStore(spark, f"{tmp_path}/fits")


def test_poisson_deviance_handles_zeros_and_nulls(spark):
    values = "(0, 0D, 0D), (1, 2D, 0D), (2, 0D, 1D), (3, 5D, 5D), (4, null, 1D), (5, 0D, null)"
    df = spark.sql(f"values {values} as t(id, p, y)")
    deviance_df = df.groupBy("id").agg(poisson_deviance("p", "y"))
    assert [value for _, value in sorted(deviance_df.collect())] == [
        0,
        4,
        math.inf,
        0,
        None,
        None,
    ]
