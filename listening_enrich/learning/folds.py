"""K-fold cross-validation that produces an out-of-fold prediction for every row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 4

Predictor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions (`rows`) and its metrics on held-out data (`quality`)."""

    rows: DataFrame
    quality: dict[str, float | None]


def with_fold(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `fold` column by hashing `keys`, so rows with equal keys share a fold."""
    return df.withColumn("fold", F.pmod(F.xxhash64(*keys), F.lit(NUM_FOLDS)))


def predict_out_of_fold(
    df: DataFrame, fit: Callable[[DataFrame], Predictor]
) -> DataFrame:
    """Predict each fold with a model fitted on the other folds. Models are trained in parallel."""

    def predict_fold(fold: int) -> DataFrame:
        return fit(df.filter(f"fold != {fold}"))(df.filter(f"fold = {fold}"))

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        # Each thread needs its own copy of the session's job properties.
        targets = [
            inheritable_thread_target(df.sparkSession)(predict_fold)
            for _ in range(NUM_FOLDS)
        ]
        futures = [pool.submit(target, fold) for fold, target in enumerate(targets)]
    return reduce(DataFrame.union, [future.result() for future in futures])
