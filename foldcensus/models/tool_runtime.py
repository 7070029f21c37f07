"""Predict the tool's runtime for a protein from its length."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    when,
)

from foldcensus.functions.numbers import finite_or_null
from foldcensus.models.holdout import assign_split

_BINS_PER_DOUBLING = 4
_POLYNOMIAL_DEGREE = 2
_MAX_LOG_SECONDS = 700.0


def build_runtime_examples(segments: DataFrame) -> DataFrame:
    """Return one row per segmentation of known length, with its ``split`` and ``runtime_s``.

    Runtimes that are not finite and positive are set to null.
    """
    runtime = when(finite_or_null("runtime_s") > 0, col("runtime_s"))
    return (
        segments.filter(col("nres") > 0)
        .select("segment_id", "nres", runtime.alias("runtime_s"))
        .distinct()
        .withColumn("split", assign_split("segment_id", "runtime_s"))
    )


def compute_test_errors(predictions: DataFrame) -> DataFrame:
    """Return the test mean absolute error of the model and of a training-median baseline."""
    train_df = predictions.filter(col("split") == "train")
    median = train_df.agg(percentile_approx("runtime_s", 0.5)).first()[0]
    return predictions.filter(col("split") == "test").agg(
        count("*").alias("n_test"),
        avg(F.abs(col("runtime_s") - col("predicted_s"))).alias("model_error_s"),
        avg(F.abs(col("runtime_s") - lit(median))).alias("baseline_error_s"),
    )


@dataclass(frozen=True)
class RuntimeModel:
    """Polynomial regression of log runtime on log length, with the highest power first.

    Outside the training range, runtime is extrapolated in proportion to length.
    """

    coefficients: list[float]
    shortest: float
    longest: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "RuntimeModel":
        """Fit the model on the median runtime of the ``train`` rows in each length bin.

        Medians are robust to outliers caused by busy workers. All possible lengths fall into
        fewer than 130 bins, which bounds the number of rows collected to the driver.
        """
        bins = (
            examples.filter(col("split") == "train")
            .groupBy(floor(log2("nres") * _BINS_PER_DOUBLING))
            .agg(
                *(percentile_approx(name, 0.5) for name in ("nres", "runtime_s")),
                count("*")
            )
            .collect()
        )
        if not bins:
            return cls([], 1.0, 1.0)
        _, lengths, runtimes, counts = np.array(sorted(bins), float).T
        degree = min(_POLYNOMIAL_DEGREE, len(bins) - 1)
        coefficients = np.polyfit(
            np.log(lengths), np.log(runtimes), degree, w=np.sqrt(counts)
        )
        return cls(coefficients.tolist(), float(lengths[0]), float(lengths[-1]))

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> "RuntimeModel":
        """Load a model serialized by :meth:`to_rows`."""
        return cls(**model_df.first().asDict())

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single row."""
        return spark.range(1, numPartitions=1).select(
            lit(self.coefficients).cast("array<double>").alias("coefficients"),
            lit(self.shortest).alias("shortest"),
            lit(self.longest).alias("longest"),
        )

    def seconds(self, nres: Column | str) -> Column:
        """Predict the runtime for a positive length, or null if the model had no training data."""
        if not self.coefficients:
            return lit(None).cast("double")
        log_length = log(nres)
        clamped = _clamp(log_length, math.log(self.shortest), math.log(self.longest))
        fitted = lit(0.0)
        for coefficient in self.coefficients:
            fitted = fitted * clamped + coefficient
        return exp(
            _clamp(fitted + log_length - clamped, -_MAX_LOG_SECONDS, _MAX_LOG_SECONDS)
        )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
