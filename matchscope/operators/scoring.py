"""A fitted model as a stored table: the scaling and the archetypes that score new segments."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from matchscope.operators.archetypes import score_rows, standardize
from matchscope.schemas import FEATURES


@dataclass
class ScoringModel:
    """Mean and standard deviation of each feature, and archetypes (k x features) in those units."""

    moments: dict[str, tuple[float | None, float | None]]
    archetypes: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per feature: ``feature``, ``mean``, ``stddev`` and its value in each archetype."""
        rows = [(c, *self.moments[c], [float(v) for v in self.archetypes[:, i]]) for i, c in enumerate(FEATURES)]
        return spark.createDataFrame(rows, "feature string, mean double, stddev double, archetypes array<double>")

    @classmethod
    def load(cls, table: DataFrame) -> ScoringModel:
        rows = {r["feature"]: r for r in table.collect()}
        return cls({c: (rows[c]["mean"], rows[c]["stddev"]) for c in FEATURES}, np.array([rows[c]["archetypes"] for c in FEATURES], float).T)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Each row's ``standardized`` features, ``weights``, ``reconstruction`` and ``sse``."""
        return score_rows(standardize(matrix, self.moments), self.archetypes, with_values=True)
