"""Helpers for checking analytic gradients against finite differences."""

import pytest


def perturb_parameters(parameters, rng):
    """Return the parameters in double precision, with Gaussian noise added so that no gradient vanishes."""
    return {
        name: values + 0.3 * rng.standard_normal(values.shape)
        for name, values in parameters.items()
    }


def assert_gradients_match(loss_fn, parameters, gradients, rng):
    for name, gradient in gradients.items():
        direction = rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(parameters | {name: parameters[name] + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4
        ), name
