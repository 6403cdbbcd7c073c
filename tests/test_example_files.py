"""Aggregate columns of training examples have high cardinality, so they skip dictionary encoding."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.test_poisson import CUTOFF, make_feature_rows
from wattloom.models.training_set import TrainingSet
from wattloom.plans.sizes import SizeLimits


def iter_column_chunks(files):
    for file in files:
        for row_group in pq.read_metadata(urlparse(file).path).to_dict()["row_groups"]:
            yield from row_group["columns"]


@pytest.mark.parametrize("folds", [0, 2])
def test_only_feature_columns_are_dictionary_encoded(spark, folds):
    training = TrainingSet.of(
        make_feature_rows(spark, "7"), SizeLimits(), CUTOFF, folds
    )
    chunks = iter_column_chunks(
        file for file in training.examples.inputFiles() if "meter=" in file
    )
    dict_columns = {
        chunk["path_in_schema"] for chunk in chunks if chunk["has_dictionary_page"]
    }
    assert "air_temperature" in dict_columns and not dict_columns & {
        "label",
        "total",
        "variance",
    }
