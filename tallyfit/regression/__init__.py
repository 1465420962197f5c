"""Linear regression: training, validation, scoring and model persistence.

Coefficient vectors hold the weights first and the bias last.
"""

from tallyfit.regression.descent import DivergenceError
from tallyfit.regression.estimator import GradientDescentModel, GradientDescentRegressor

__all__ = ["DivergenceError", "GradientDescentModel", "GradientDescentRegressor"]
