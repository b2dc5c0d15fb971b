import pytest

from factorloom.jobs import training
from factorloom.operators.factors import with_factors
from tests.costs import count_shuffles
from tests.landing import write_landing_data


def test_training_uses_single_shuffle_for_bar_cleaning_and_factors(
    spark, tmp_path, monkeypatch
):
    def abort_with_shuffle_count(bars, *_):
        raise InterruptedError(count_shuffles(with_factors(bars), "close"))

    monkeypatch.setattr(training, "point_in_time_panel", abort_with_shuffle_count)
    with pytest.raises(InterruptedError) as exc_info:
        training.train_model(
            spark,
            "walk-forward",
            write_landing_data(tmp_path / "landed"),
            str(tmp_path / "model"),
        )
    assert exc_info.value.args == (1,)
