"""Supported model types: linear models evaluated natively in Spark, and user-defined Python predictors."""

from scoreloom.models.linear import LinearModel
from scoreloom.models.python_model import Predictor, PythonModel
from scoreloom.models.versions import Deployment, Model, ModelVersion

__all__ = [
    "Deployment",
    "LinearModel",
    "Model",
    "ModelVersion",
    "Predictor",
    "PythonModel",
]
