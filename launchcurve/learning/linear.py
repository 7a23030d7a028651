"""Least-squares linear regression, used as the baseline for evaluating networks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.errors import NoFilmsError
from launchcurve.functions.forecast import to_admissions
from launchcurve.learning.vectors import as_matrix
from launchcurve.schemas import FEATURES

# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-10

# The per-task R factors (18 x 18 each) are merged into this many before being collected to the driver.
MERGED_FACTORS = 8

_TERMS = ("1", *[f"features[{index}]" for index in range(len(FEATURES))])
_EQUATION_SCHEMA = "equation ARRAY<DOUBLE>"


def linear_forecasts(matrix_df: DataFrame) -> DataFrame:
    """Fit a linear model on the train split of a training matrix and add ``pred_log`` and ``forecast`` to all rows.

    The weekly total is the sum of seven other features, so the problem is singular and Spark ML would
    fall back to an iterative solver. A distributed QR factorisation (Demmel et al., 2012) solves
    it exactly in one pass.
    """
    equations_df = matrix_df.filter("split_name = 'train'").selectExpr(
        "concat(array(1D), features, array(label)) AS equation"
    )
    partition_factors_df = equations_df.mapInArrow(_reduce_equations, _EQUATION_SCHEMA)
    r_factors = (
        partition_factors_df.repartition(MERGED_FACTORS)
        .mapInArrow(_reduce_equations, _EQUATION_SCHEMA)
        .toArrow()
    )
    if not len(r_factors):
        raise NoFilmsError("there are no usable films to train on")
    augmented_matrix = as_matrix(r_factors["equation"], len(_TERMS) + 1)
    weights = np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=RANK_TOLERANCE
    )[0]
    # If a feature is constant in training, any other value scales to a huge number, so its weight must be exactly 0.
    weights[~augmented_matrix[:, :-1].any(axis=0)] = 0
    prediction_sql = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), _TERMS)
    )
    return matrix_df.withColumn("pred_log", F.expr(prediction_sql)).withColumn(
        "forecast", to_admissions("pred_log")
    )


def _reduce_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of equations to one upper-triangular R factor with the same least-squares solutions."""
    r_factor = np.empty((0, len(_TERMS) + 1))
    for batch in batches:
        r_factor = np.linalg.qr(
            np.vstack([r_factor, as_matrix(batch["equation"], r_factor.shape[1])]),
            mode="r",
        )
    if len(r_factor):
        yield pa.record_batch({"equation": list(r_factor)})
