import numpy as np
import pytest

from modelmill.learning.network import (
    LOGISTIC,
    SOFTMAX,
    SQUARED,
    Batch,
    Network,
    pack,
    unpack,
)
from modelmill.learning.trained import TrainedNetwork


@pytest.mark.parametrize(
    ("loss", "outputs"), [(SQUARED, 1), (LOGISTIC, 3), (SOFTMAX, 3)]
)
def test_gradients_match_finite_differences(loss, outputs):
    rng = np.random.default_rng(0)
    network = Network(
        loss,
        2,
        (4, 3),
        outputs,
        wide_slots=5,
        embedding_slots=4,
        embedded_features=2,
        embedding_size=2,
    )
    weights = {name: rng.normal(size=shape) for name, shape in network.shapes().items()}
    label = rng.integers(0, 2, (6, outputs if loss == LOGISTIC else 1))
    slots = rng.integers(0, 4, (2, 6, 2))
    batch = Batch(rng.normal(size=(6, 2)), *slots, label)

    dense_grads, sparse_grads = network.gradients(weights, batch)
    analytic_grads = {name: 6 * gradient for name, gradient in dense_grads.items()}
    for name, (indices, row_grads) in sparse_grads.items():
        analytic_grads[name] = np.zeros_like(weights[name])
        np.add.at(analytic_grads[name], indices, row_grads)

    # The training loss halves the squared error and sums, rather than averages, over multiple labels.
    loss_scale = {SQUARED: 0.5, LOGISTIC: outputs, SOFTMAX: 1}[loss]
    base_loss = network.error_sums(weights, batch)[0]
    for name, matrix in weights.items():
        for index in np.ndindex(matrix.shape):
            perturbed = matrix.copy()
            perturbed[index] += 1e-7
            numeric_grad = (
                network.error_sums({**weights, name: perturbed}, batch)[0] - base_loss
            ) / 1e-7
            assert analytic_grads[name][index] == pytest.approx(
                loss_scale * numeric_grad, rel=1e-4, abs=1e-4
            )


def test_pack_preserves_weights_and_omits_unused_slots():
    network = Network(LOGISTIC, 3, (2,), wide_slots=1_000_000)
    weights = network.initial_weights(seed=1)
    weights["wide"][123_456] = -1.5
    packed = pack(weights)
    assert len(packed) < network.size_in_bytes() / 20
    for name, matrix in unpack(network, packed).items():
        np.testing.assert_array_equal(matrix, weights[name])


def test_rejects_network_exceeding_per_task_size_limit():
    with pytest.raises(ValueError, match="bytes of weights"):
        TrainedNetwork.untrained(Network(LOGISTIC, 1, wide_slots=10**9))
