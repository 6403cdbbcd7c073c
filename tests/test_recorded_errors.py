"""Test that the RMSLE recorded for a large fit is computed without building feature vectors."""

import pytest

from tests.test_packed_boosting import SMALL_MODEL_SETTINGS, force_packed_boosting
from tests.test_poisson import CUTOFF, TRUE_MEAN_EXPR, make_feature_rows
from wattloom.functions.errors import rmsle
from wattloom.models.inputs import InputSpec
from wattloom.models.ledger import FitCheckpointStore, TrainingPaused, resume_fits
from wattloom.models.training_set import TrainingSet
from wattloom.plans.model_inputs import holdout_rows
from wattloom.plans.sizes import SizeLimits


def test_resumed_packed_fits_record_correct_rmsle(spark, tmp_path, monkeypatch):
    force_packed_boosting(monkeypatch)
    monkeypatch.delattr(InputSpec, "with_vector")
    df = make_feature_rows(spark, TRUE_MEAN_EXPR)
    training = TrainingSet.of(df, SizeLimits(), CUTOFF)
    args = (
        training,
        {"early": 0, "final": 1},
        SMALL_MODEL_SETTINGS,
        FitCheckpointStore(spark, str(tmp_path)),
    )
    with pytest.raises(TrainingPaused):
        resume_fits(*args, max_fits=1)
    completed_fits = resume_fits(*args)
    for run, name, eval_df in [
        (1, "early", holdout_rows(df, CUTOFF)),
        (2, "final", df),
    ]:
        record, model, _ = completed_fits[0, name]
        scored_df = model.predict(eval_df).selectExpr("preds[0] as p", "meter_reading")
        assert record.run == run
        assert record.rmsle == pytest.approx(
            scored_df.agg(rmsle("p", "meter_reading")).first()[0]
        )
