"""Save and load model artifacts: JSON for linear weights and tree ensembles, pickle for custom models.

Unpickling can execute arbitrary code, so only load models from trusted folders.
"""

import io
import pickle
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from scoreloom.errors import ModelError, TooLargeError
from scoreloom.features import Features
from scoreloom.models import LinearModel, Model, Predictor, PythonModel
from scoreloom.models.trees import TreeEnsemble
from scoreloom.sources.files import StorageFolder

WEIGHTS_FILE = "weights.json"
TREES_FILE = "trees.json"
PICKLE_FILE = "model.pkl"
PICKLE_SUFFIXES = (".pkl", ".pickle", ".joblib")
# A user-supplied file is treated as a model if its name contains one of these substrings.
MODEL_NAME_PARTS = ("model", "joblib", "pickle", "pkl")
# Limit the model size because every Python worker holds its own copy.
MAX_MODEL_BYTES = 512 * 2**20
_IN_PROCESS_CHUNK_ROWS = 10_000


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save a `LinearModel` or any picklable predictor (a function or an object with a `predict` method)."""
    if isinstance(model, LinearModel):
        StorageFolder(spark, folder).create(WEIGHTS_FILE, model.to_json().encode())
    elif callable(getattr(model, "predict", model)):
        StorageFolder(spark, folder).create(PICKLE_FILE, cloudpickle.dumps(model))
    else:
        raise ModelError(
            f"a {type(model).__name__} is not callable and has no predict method"
        )


def import_model(
    spark: SparkSession, source: str, features: Features, folder: str
) -> None:
    """Find the user-supplied model among the files in `source` and copy it to `folder` for loading.

    Only the first file matching `MODEL_NAME_PARTS`, ordered by URL-decoded name, is considered.
    UTF-8 content must be a `TreeEnsemble` over `features` and is never unpickled. Other content is
    treated as a pickle.
    """
    source_folder = StorageFolder(spark, source)
    names = [
        name
        for name in source_folder.glob("*")
        if any(part in unquote(name) for part in MODEL_NAME_PARTS)
    ]
    if not names:
        raise ModelError(f"no file name in {source} contains any of {MODEL_NAME_PARTS}")
    name = min(names, key=unquote)
    content = _read_with_size_limit(source_folder, name, MAX_MODEL_BYTES)
    try:
        text = content.decode()
    except UnicodeDecodeError:
        StorageFolder(spark, folder).create(
            "model.joblib" if "joblib" in name else PICKLE_FILE, content
        )
    else:
        TreeEnsemble.from_json(text).check(features)
        StorageFolder(spark, folder).create(TREES_FILE, content)


def find_model_file(spark: SparkSession, folder: str) -> str:
    """Return the name of the model file in `folder`. Raise ModelError unless there is exactly one."""
    entries = StorageFolder(spark, folder).glob("*")
    names = [
        name
        for name in entries
        if name in (WEIGHTS_FILE, TREES_FILE) or name.endswith(PICKLE_SUFFIXES)
    ]
    if len(names) != 1:
        raise ModelError(f"expected exactly one model file in {folder}, found {names}")
    return names[0]


def load_model(
    spark: SparkSession,
    folder: str,
    features: Iterable[str],
    max_bytes: int = MAX_MODEL_BYTES,
) -> Model:
    """Load the model in `folder`. Pickles are broadcast to executors and deserialized only in Python workers."""
    name = find_model_file(spark, folder)
    content = _read_with_size_limit(StorageFolder(spark, folder), name, max_bytes)
    if name == WEIGHTS_FILE:
        return LinearModel.from_json(content)
    broadcast = spark.sparkContext.broadcast(content)
    return PythonModel(
        lambda: _deserialize_predictor(name, broadcast.value),
        tuple(features),
        _IN_PROCESS_CHUNK_ROWS,
    )


def _read_with_size_limit(folder: StorageFolder, name: str, max_bytes: int) -> bytes:
    if folder.size(name) > max_bytes:
        raise TooLargeError(f"{folder.child(name)} is larger than {max_bytes} bytes")
    return folder.read_bytes(name)


def _deserialize_predictor(name: str, content: bytes) -> Predictor:
    if name == TREES_FILE:
        return TreeEnsemble.from_json(content).predict
    if name.endswith(".joblib"):
        try:
            import joblib
        except ImportError as error:
            raise ImportError(
                f"{name} needs the joblib package on the executors"
            ) from error
        model = joblib.load(io.BytesIO(content))
    else:
        model = pickle.loads(content)
    return getattr(model, "predict", model)
