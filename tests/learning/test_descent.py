import numpy as np

from modelmill.learning.descent import Optimizer
from modelmill.learning.network import SQUARED, Batch, Network


def test_optimizer_does_not_underflow_when_input_stays_zero():
    network = Network(SQUARED, dense_width=1)
    empty_slots = np.empty((1, 0), np.int32)
    optimizer = Optimizer(network, network.initial_weights(0))
    with np.errstate(under="raise"):
        for step in range(12_000):
            dense, label = np.float32([[step == 0]]), np.array([[(-1.0) ** step]])
            optimizer.step(Batch(dense, empty_slots, empty_slots, label), 0.01)
    assert optimizer.weights["layer0"][0, 0] > 0
