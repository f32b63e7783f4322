import numpy as np
import pytest

from riskframe.model.trees import bin_features


def test_bin_features_matches_searchsorted_without_calling_it(monkeypatch):
    values = np.r_[np.arange(-2, 300, 0.5), -0.0, -np.inf, np.inf, np.nan]
    borders = [
        [],
        [0.0],
        [-np.inf, 1.5, np.inf],
        [2.0, np.nan],
        np.arange(255.0).tolist(),
    ]
    expected = [
        np.searchsorted(feature_borders, values).tolist() for feature_borders in borders
    ]
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("Every value was searched")
    )
    assert (
        bin_features(np.tile(values[:, None], len(borders)), borders).tolist()
        == expected
    )
