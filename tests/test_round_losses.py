"""Test the loss and prediction sums used to compute the loss curve."""

import numpy as np
import pytest

from loanloom.models.early_stopping import _sum_losses_and_predictions


@pytest.mark.parametrize("targets", [[0, 0], [0, 1], [1, 1]])
def test_losses_and_predictions_are_numerically_stable_at_extreme_log_odds(targets):
    log_odds = np.array([[-800, -40, -0.5, 0, 2, 40, 800.0]] * 2)
    targets = np.array(targets)
    loss_sums, prediction_sums = _sum_losses_and_predictions(log_odds, targets)
    expected = np.logaddexp(
        0, np.where(targets[:, None] == 1, -log_odds, log_odds)
    ).sum(axis=0)
    assert loss_sums == pytest.approx(expected, rel=1e-13, abs=0)
    assert prediction_sums == pytest.approx(
        np.exp(-np.logaddexp(0, -log_odds)).sum(axis=0), rel=1e-13, abs=0
    )
