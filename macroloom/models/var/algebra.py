"""Linear algebra helpers shared by the VAR jobs.

A history has shape (rows, variables) and coefficients have shape (regressors, equations). The
regressors are ordered as the constant, all variables at lag 1, all at lag 2, and so on. Any
leading axes are batch dimensions.
"""

import numpy as np

# Unit-norm columns are treated as linearly dependent if a singular value is below this.
_RANK_TOLERANCE = 1e-10


def build_design_matrices(
    history: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regressors and responses for the rows that have all ``order`` lags."""
    n_rows = history.shape[-2]
    responses = history[..., order:, :]
    lags = [history[..., order - lag : n_rows - lag, :] for lag in range(1, order + 1)]
    return np.concatenate([np.ones_like(responses[..., :1]), *lags], axis=-1), responses


def has_full_rank(r_factors: np.ndarray) -> np.ndarray:
    """Check from a matrix's QR factor R that its columns are finite and numerically independent."""
    norms = np.linalg.norm(r_factors, axis=-2, keepdims=True)
    is_valid = np.isfinite(norms) & (norms > _RANK_TOLERANCE)
    scaled = np.divide(r_factors, norms, out=np.zeros_like(r_factors), where=is_valid)
    rank = (np.linalg.svd(scaled, compute_uv=False) >= _RANK_TOLERANCE).sum(axis=-1)
    return rank == r_factors.shape[-1]


def compute_aic_by_order(history: np.ndarray, max_lag: int) -> np.ndarray | None:
    """Return the AIC of orders 0 to ``max_lag`` on a common sample, or None for a singular design.

    The models are nested, so one QR factorization gives the residual cross-products for all orders.
    """
    n_variables = history.shape[1]
    augmented = np.hstack(build_design_matrices(history, max_lag))
    r_factor = np.linalg.qr(augmented, mode="r")
    if not has_full_rank(r_factor):
        return None

    n_rows = len(augmented)
    regressor_counts = range(1, n_variables * max_lag + 2, n_variables)
    return np.array(
        [
            log_det(r_factor[m:, -n_variables:], n_rows) + 2 * n_variables * m / n_rows
            for m in regressor_counts
        ]
    )


def log_det(residuals: np.ndarray, n_rows: int) -> float:
    """Compute ln det(E'E / T) from the residuals E or any orthogonal transformation of them."""
    diagonal = np.linalg.qr(residuals, mode="r").diagonal()
    return np.log(np.square(diagonal) / n_rows).sum()


def solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve least squares from X'X and X'Y, scaling the columns to unit norm for accuracy."""
    scale = np.sqrt(np.einsum("...ii->...i", gram))[..., None]
    return np.linalg.solve(gram / scale / scale.mT, moments / scale) / scale


def solve_from_qr(r_factors: np.ndarray, n_regressors: int) -> np.ndarray:
    """Solve least squares from the R factor of [X Y], which avoids squaring the condition number."""
    r_xx, r_xy = np.split(r_factors[..., :n_regressors, :], [n_regressors], axis=-1)
    return np.linalg.solve(r_xx, r_xy)


def simulate_var(
    coefficients: np.ndarray, initial_rows: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    """Simulate one step per row of ``shocks``. The returned path starts with ``initial_rows``."""
    order = len(initial_rows)
    batch_shape = shocks.shape[:-2]
    path = np.concatenate(
        [np.broadcast_to(initial_rows, (*batch_shape, *initial_rows.shape)), shocks],
        axis=-2,
    )
    for step in range(order, path.shape[-2]):
        lags = np.flip(path[..., step - order : step, :], axis=-2).reshape(
            *batch_shape, initial_rows.size
        )
        path[..., step, :] += coefficients[0] + lags @ coefficients[1:]
    return path


def compute_impact_matrix(r_factor: np.ndarray, degrees_of_freedom: int) -> np.ndarray:
    """Compute the Cholesky factor of the residual covariance from the residuals' QR factor R.

    Factoring the covariance directly would square the condition number and can fail.
    """
    signs = np.copysign(1, np.einsum("...ii->...i", r_factor))
    return np.tril((r_factor * signs[..., None]).mT) / np.sqrt(degrees_of_freedom)


def compute_orthogonal_responses(
    coefficients: np.ndarray, impact: np.ndarray, horizon: int
) -> np.ndarray:
    """Compute impulse responses to unit shocks given ``impact``, shaped (horizon, response, shock)."""
    n_variables = impact.shape[-1]
    lag_weights = coefficients[..., 1:, :].mT
    order = lag_weights.shape[-1] // n_variables
    responses = [impact]
    for _ in range(horizon):
        lagged_responses = np.concatenate(responses[: -order - 2 : -1], axis=-2)[
            ..., : order * n_variables, :
        ]
        responses.append(
            lag_weights[..., : lagged_responses.shape[-2]] @ lagged_responses
        )
    return np.stack(responses, axis=-3)
