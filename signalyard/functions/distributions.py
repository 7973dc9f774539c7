"""Special functions not available in Spark SQL or NumPy."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Nodes and weights of the exp-sinh rule for integrals from 0 to infinity (Takahasi and Mori, 1974).
_QUADRATURE_STEPS = np.linspace(-4.5, 4.5, 577)
_QUADRATURE_NODES = np.exp(np.pi / 2 * np.sinh(_QUADRATURE_STEPS))
_QUADRATURE_WEIGHTS = _QUADRATURE_NODES * np.cosh(_QUADRATURE_STEPS)


def _integrate_upper_tail(lower_bound: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Integrate the t density above ``lower_bound``, up to a factor that depends on ``dof``."""
    points = lower_bound[:, None] + _QUADRATURE_NODES
    dof = dof[:, None]
    return np.exp(-(dof + 1) / 2 * np.log1p(points**2 / dof)) @ _QUADRATURE_WEIGHTS


def two_sided_p_value(
    t_statistic: Column | str, degrees_of_freedom: Column | str
) -> Column:
    """Return the two-sided p-value of a t statistic, or null if either input is null."""

    @F.pandas_udf("double")
    def compute_p_values(t_statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        abs_t = t_statistics.abs().to_numpy(float)
        dof = dofs.to_numpy(float)
        half_integral = _integrate_upper_tail(np.zeros_like(abs_t), dof)
        return pd.Series(_integrate_upper_tail(abs_t, dof) / half_integral)

    return compute_p_values(t_statistic, degrees_of_freedom)


def exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) for positive values, to within 0.1%."""
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / values - 1 / (values + 1))
