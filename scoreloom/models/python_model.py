"""A user-defined predictor, run on Arrow batches inside Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

Predictor = Callable[[pd.DataFrame], ArrayLike]

# Rows per call; small enough for the request limit of a remote prediction service.
DEFAULT_CHUNK_ROWS = 500

# Use nullable dtypes so that a column's pandas dtype does not depend on whether a chunk contains nulls.
_NULLABLE_DTYPES = {
    pa.int64(): pd.Int64Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.bool_(): pd.BooleanDtype(),
}


@dataclass(frozen=True)
class PythonModel:
    """Wraps a predictor that takes a pandas DataFrame with columns in `features` order and returns one score per row.

    `load` is called once per task and returns the predictor, so it may open a connection or unpickle a model.
    """

    load: Callable[[], Predictor]
    features: tuple[str, ...]
    chunk_rows: int = DEFAULT_CHUNK_ROWS

    @classmethod
    def of(
        cls,
        predictor: Predictor,
        features: Iterable[str],
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
    ) -> Self:
        return cls(lambda: predictor, tuple(features), chunk_rows)

    def as_python(self) -> Self:
        return self

    def score(self) -> Column:
        """Return the score column. Only feature columns leave the JVM, and scores stay aligned with their rows."""

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictor = self.load()
            for batch in batches:
                yield pa.array(
                    self.predict_in_chunks(predictor, pa.Table.from_struct_array(batch))
                )

        return predict(struct(*self.features))

    def predict_in_chunks(self, predictor: Predictor, table: pa.Table) -> np.ndarray:
        pdf = table.to_pandas(types_mapper=_NULLABLE_DTYPES.get)
        scores = np.empty(len(pdf))
        for start in range(0, len(pdf), self.chunk_rows):
            chunk = pdf.iloc[start : start + self.chunk_rows]
            chunk_scores = np.asarray(predictor(chunk), dtype=np.float64).ravel()
            if len(chunk_scores) != len(chunk):
                raise ValueError(
                    f"the predictor returned {len(chunk_scores)} scores for {len(chunk)} rows"
                )
            scores[start : start + len(chunk)] = chunk_scores
        return scores
