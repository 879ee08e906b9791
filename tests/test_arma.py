"""Order choice of the ARMA fit on simulated series."""

import numpy as np

from tripwire.operators.anomaly import fit_arma


def simulated(seed, n=1500, phi=0.7, theta=0.5):
    noise = np.random.default_rng(seed).normal(size=n + 100)
    y = np.zeros(n + 100)
    for t in range(1, n + 100):
        y[t] = phi * y[t - 1] + noise[t] + theta * noise[t - 1]
    return y[100:]


def test_order_does_not_depend_on_the_unit():
    for seed in range(10):
        y = np.random.default_rng(seed).normal(size=300) if seed % 2 else simulated(seed, 300)
        orders = {(m["p"], m["q"]) for m in (fit_arma(y * unit + 5 * unit) for unit in (0.01, 1, 100))}
        assert len(orders) == 1


def test_simulated_series_is_recovered():
    found = [fit_arma(simulated(seed)) for seed in range(12)]
    assert sum((m["p"], m["q"]) == (1, 1) for m in found) >= 6
    best = [m for m in found if (m["p"], m["q"]) == (1, 1)]
    assert abs(np.mean([m["phi"][0] for m in best]) - 0.7) < 0.05 and abs(np.mean([m["theta"][0] for m in best]) - 0.5) < 0.08


def test_white_noise_needs_no_terms():
    found = [fit_arma(np.random.default_rng(seed).normal(size=400)) for seed in range(20)]
    assert sum((m["p"], m["q"]) == (0, 0) for m in found) >= 12
