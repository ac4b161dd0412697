"""Numerical routines used by the models that NumPy does not provide."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    loss_fn: LossFunction, x0: np.ndarray, max_steps: int, tolerance: float = 1e-8
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss_fn`` returns the loss and its gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 1e-12:
            history.append((step, grad_diff))
        converged = loss - new_loss <= tolerance * abs(loss)
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF as the regularised lower incomplete gamma function's series."""
    exponents = (dof / 2 + n for n in range(1000))
    return sum(
        math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(40):
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high
