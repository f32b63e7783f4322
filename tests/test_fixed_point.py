import numpy as np

from riskframe.model.fixed_point import pack, unpack


def test_pack_uses_about_one_bit_per_empty_cell():
    rng = np.random.default_rng(0)
    is_populated = rng.random(100_000) < 0.5
    quantized_sums = (
        rng.integers(-(2**23), 2**23, (100_000, 2)) * is_populated[:, None]
    ).ravel()
    packed = pack(quantized_sums)
    assert np.array_equal(unpack(packed), quantized_sums)
    assert len(packed) < 1.01 * (6 * is_populated.sum() + len(is_populated) / 8)
