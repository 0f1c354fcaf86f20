"""Brute-force NumPy versions of the fitted models, used as independent checks."""

from __future__ import annotations

import math

import numpy as np


def svm_objective(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, lam: float) -> float:
    return float(lam * w @ w + np.mean(np.maximum(0.0, 1.0 - y * (x @ w - b))))


def svm_minimum(x: np.ndarray, y: np.ndarray, lam: float, delta: float = 1e-4, iters: int = 400) -> float:
    """Minimum of the SVM objective by damped Newton steps on a smoothed hinge.

    The smoothed loss is within ``delta / 2`` of the hinge everywhere, so the
    returned true objective at the smoothed optimum is within ``delta / 2``
    of the true minimum (on top of the solver's own accuracy).
    """
    n, d = x.shape
    xa = np.hstack([x, -np.ones((n, 1))])          # score = [w, b]·[x, −1]
    reg = np.r_[np.full(d, lam), 0.0]
    theta = np.zeros(d + 1)

    def smooth(t):
        z = 1.0 - y * (xa @ t)
        loss = np.where(z <= 0, 0.0, np.where(z < delta, z * z / (2 * delta), z - delta / 2))
        return float(reg @ (t * t) + loss.mean()), z

    f, z = smooth(theta)
    for _ in range(iters):
        slope = np.where(z <= 0, 0.0, np.where(z < delta, z / delta, 1.0))
        grad = 2 * reg * theta - (xa * (slope * y)[:, None]).mean(axis=0)
        curv = ((z > 0) & (z < delta)).astype(float) / delta
        hess = 2 * np.diag(reg) + (xa * curv[:, None]).T @ xa / n + 1e-10 * np.eye(d + 1)
        step = np.linalg.solve(hess, grad)
        if not np.all(np.isfinite(step)) or abs(grad @ step) < 1e-16:
            step = grad
        t = 1.0
        while t > 1e-12:
            cand = theta - t * step
            fc, zc = smooth(cand)
            if fc <= f - 1e-4 * t * (grad @ step):
                break
            t /= 2
        if t <= 1e-12:
            break
        theta, f, z = cand, fc, zc
    return svm_objective(x, y, theta[:d], float(theta[d]), lam)


def svm_subgradient(x: np.ndarray, y: np.ndarray, lam: float, lr: float, steps: int) -> tuple[np.ndarray, float]:
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        active = (y * (x @ w - b) < 1).astype(float)
        gw = 2 * lam * w - (x * (active * y)[:, None]).mean(axis=0)
        gb = float(np.mean(active * y))
        w, b = w - lr * gw, b - lr * gb
    return w, b


def _phi(z: np.ndarray) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc)(-z / math.sqrt(2.0))


def probit_irls(x: np.ndarray, y: np.ndarray, iters: int = 100) -> tuple[np.ndarray, float]:
    """Maximum-likelihood probit by Fisher scoring; returns (intercept then coefficients, loglik)."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xa.shape[1])
    for _ in range(iters):
        eta = xa @ beta
        p = np.clip(_phi(eta), 1e-15, 1 - 1e-15)
        dens = np.exp(-eta * eta / 2) / math.sqrt(2 * math.pi)
        wts = dens * dens / (p * (1 - p))
        score = xa.T @ (dens * (y - p) / (p * (1 - p)))
        info = xa.T @ (xa * wts[:, None])
        d = np.sqrt(np.where(np.diag(info) > 0, np.diag(info), 1.0))
        step = np.linalg.lstsq(info / np.outer(d, d), score / d, rcond=None)[0] / d
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = np.clip(_phi(xa @ beta), 1e-300, 1 - 1e-16)
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, ll
