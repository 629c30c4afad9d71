"""Kernels of the networks and of the image features."""

import tracemalloc

import numpy as np

from vitrine.functions import images as K
from vitrine.functions import network as nn


def _peak_bytes(job) -> int:
    tracemalloc.start()
    job()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def _sparse(rows: int, terms: int, inputs: int) -> nn.Batch:
    rng = np.random.default_rng(3)
    return nn.Batch(rows, indptr=np.arange(rows + 1) * terms, indices=rng.integers(0, inputs, rows * terms),
                    values=rng.random(rows * terms).astype(np.float32))


def test_sparse_batch_is_scored_in_little_memory():
    spec = nn.NetSpec(5000, (128,), 27, sparse_input=True)
    params = nn.split_params(spec, nn.init_state(spec)[: spec.n_params()])
    batch = _sparse(10_000, 50, 5000)
    assert _peak_bytes(lambda: nn.forward(spec, params, batch)) < 100 << 20


def test_sparse_and_dense_rows_score_alike():
    spec = nn.NetSpec(40, (8,), 5, sparse_input=True)
    params = nn.split_params(spec, nn.init_state(spec)[: spec.n_params()])
    batch = _sparse(150, 12, 40)  # terms repeat within rows
    x = np.zeros((150, 40))
    np.add.at(x, (batch.rows(), batch.indices), batch.values)
    assert np.allclose(nn.forward(spec, params, batch)[0], nn.forward(spec, params, nn.Batch(150, x=x))[0], atol=1e-12)


def test_weights_are_updated_in_little_memory():
    spec = nn.NetSpec(20_000, (128,), 3, sparse_input=True)
    state, batch, labels = nn.init_state(spec), _sparse(96, 400, 20_000), np.arange(96) % 3
    touched = np.unique(batch.indices).size * 128 * 4
    assert _peak_bytes(lambda: nn.train_epoch(spec, state, batch, labels, np.random.default_rng(1))) < 3 * touched


def test_packed_pixels_come_back_and_are_small():
    rng = np.random.default_rng(6)
    for channels in (1, 3):
        img = K.resize(rng.integers(0, 256, (12, 10, channels)).astype(np.uint8), 224, 200)
        packed = K.pack(img)
        assert np.array_equal(K.unpack(packed, 224, 200, channels), img)
        assert len(packed) < img.nbytes / 3


def test_enlarged_pixels_take_little_more_than_their_source():
    rng = np.random.default_rng(7)
    for source in (rng.integers(0, 256, (31, 12, 3)).astype(np.uint8), np.full((9, 9, 3), 200, np.uint8)):
        img = K.resize(source, 224, 224)
        img[5, 6, 0] ^= 255  # any image comes back, also one that is not quite the enlarged source
        packed = K.pack(img, source)
        assert np.array_equal(K.unpack(packed, 224, 224, 3), img)
        assert len(packed) < source.nbytes + 1000
    small = K.resize(source, 5, 4)
    assert np.array_equal(K.unpack(K.pack(small, source), 5, 4, 3), small)


def test_colour_features_follow_their_definition_in_little_memory():
    tensor = K.model_input(np.random.default_rng(5).integers(0, 256, (12, 17, 3)).astype(np.uint8))
    found = K.colour_features(tensor)
    bins = np.clip((tensor * 4).astype(int), 0, 3)
    shares = [(bins[:, :, c] == k).mean() for c in range(3) for k in range(4)]
    cells = tensor.reshape(4, 56, 4, 56, 3).mean(axis=(1, 3)).reshape(-1)
    expected = np.concatenate([cells, tensor.mean(axis=(0, 1)), tensor.std(axis=(0, 1)), shares])
    assert np.allclose(found, expected, atol=1e-5)
    assert _peak_bytes(lambda: K.colour_features(tensor)) < 1 << 20
