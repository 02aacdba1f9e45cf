"""Tests for the block rebalancing and array serialization used by shortest-path searches."""

import numpy as np
import pytest
from swayrank.plans import circles, parcels


def test_rebalancing_caps_block_size():
    assignments = np.zeros(1_000, np.uint8)
    circles._rebalance_blocks(
        assignments, np.ones(1_000), np.arange(1_000.0), n_blocks=10
    )
    assert np.bincount(assignments).max() == 125 and not assignments[-125:].any()


@pytest.mark.parametrize(
    "values",
    [[np.nan, 0.0, 1 / 3, -5e-324, np.inf], [np.nan], [-(2**63), 7], [True, False]],
)
def test_array_compression_is_lossless(values):
    array = np.tile(values, 1_000)
    row = parcels._serialize_array(array, compress=True)
    assert len(row["data"]) < array.nbytes
    np.testing.assert_array_equal(parcels._deserialize_array(row), array, strict=True)
