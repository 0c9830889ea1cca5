"""An additive decision tree ensemble in JSON, so that users can supply a model that loads without custom code."""

import json
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pandas as pd

from scoreloom.errors import ModelError
from scoreloom.features import Features


@dataclass(frozen=True)
class TreeEnsemble:
    """Scores a row as the sigmoid of the sum of `bias` and the row's leaf value in each of the `trees`.

    A node is either a numeric leaf or a split object with a `feature` and child nodes `yes` and `no`. A row takes
    the `yes` branch if its string is in `among`, its boolean is true, or its number is <= `at_most`. Nulls take the
    branch named by `if_null`; if that is neither "yes" nor "no", the row's score is NaN.
    """

    bias: float
    trees: list

    @classmethod
    def from_json(cls, text: str | bytes) -> Self:
        try:
            parsed = json.loads(
                text, parse_int=float, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError) as error:
            raise ModelError(f"the model is not valid JSON: {error}") from error
        if not (
            isinstance(parsed, dict)
            and _has_typed_entry(parsed, "bias", float)
            and _has_typed_entry(parsed, "trees", list)
        ):
            raise ModelError(
                "the model must be an object with a number `bias` and an array `trees`"
            )
        return cls(parsed["bias"], parsed["trees"])

    def check(self, features: Features) -> None:
        """Raise ModelError unless every node is a leaf or a valid split on one of `features`."""
        stack = list(self.trees)
        while stack:
            node = stack.pop()
            if not isinstance(node, float):
                if not _is_valid_split(node, features):
                    raise ModelError(
                        f"the model has an unusable node: {json.dumps(node)[:80]}"
                    )
                stack += [node.get("yes"), node.get("no")]

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        factorized = {name: pd.factorize(pdf[name]) for name in pdf.columns}
        margins = np.full(len(pdf), self.bias)
        stack = [(tree, np.arange(len(pdf))) for tree in reversed(self.trees)]
        while stack:
            node, row_indices = stack.pop()
            if isinstance(node, float):
                margins[row_indices] += node
            elif len(row_indices):
                codes, values = factorized[node["feature"]]
                # Nulls are encoded as -1, which indexes the appended `if_null` entry.
                yes_mask = np.append(
                    _evaluate_split(node, values), node.get("if_null") == "yes"
                )[codes[row_indices]]
                if node.get("if_null") not in ("yes", "no"):
                    margins[row_indices[codes[row_indices] < 0]] = np.nan
                stack += [
                    (node["yes"], row_indices[yes_mask]),
                    (node["no"], row_indices[~yes_mask]),
                ]
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margins))


def _evaluate_split(node: dict, values: pd.Index) -> np.ndarray:
    if pd.api.types.is_bool_dtype(values.dtype):
        return values.to_numpy(dtype=bool)
    if pd.api.types.is_numeric_dtype(values.dtype):
        return values.to_numpy(dtype=float) <= node["at_most"]
    return values.isin(node["among"])


def _is_valid_split(node: Any, features: Features) -> bool:
    if not (
        isinstance(node, dict)
        and _has_typed_entry(node, "feature", str)
        and node["feature"] in features.types
    ):
        return False
    dtype = features.types[node["feature"]]
    if dtype == "string":
        return _has_typed_entry(node, "among", list) and all(
            isinstance(value, str) for value in node["among"]
        )
    return dtype == "boolean" or _has_typed_entry(node, "at_most", float)


def _has_typed_entry(entries: dict, key: str, expected_type: type) -> bool:
    return isinstance(entries.get(key), expected_type)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")
