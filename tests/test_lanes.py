"""Test core sharing between long-running LSTM tasks and short gradient boosting jobs."""

import time
from functools import partial

import numpy as np
import pytest

from joulecast import session
from joulecast.operators.series import stack_targets
from joulecast.settings import LstmSettings, WorkflowSettings
from tests.building import make_split_series_df

TINY_SETTINGS = WorkflowSettings(lstm=LstmSettings(seq_len=3, hidden_size=4, epochs=2))
N_LINKS = 8


@pytest.fixture(scope="module")
def windows(spark):
    series = {
        (f"n{n}", "hub"): np.sin(np.arange(30 + n)).tolist() for n in range(N_LINKS)
    }
    return session.materialize(make_split_series_df(spark, series))


def test_failed_action_releases_its_core_groups(spark):
    core_groups = session.CoreGroups(spark)
    with pytest.raises(ZeroDivisionError):
        core_groups.holding(core_groups.count + 1, lambda: 1 / 0)
    assert sorted(core_groups.fill(partial(int, n) for n in range(20))) == list(
        range(20)
    )
