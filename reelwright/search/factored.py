"""Factored encoding of sparse vectors: weights are stored and shuffled as the ``factors`` they are computed from.

A TF-IDF weight is a raw value divided by its vector's norm (``length``). Weights are almost all distinct, but the raw
values (``raws``) have low cardinality, so they compress several times better. The weights can be reconstructed bit for
bit from ``raws``, ``length`` and ``scale``.
The ``factors`` column is optional. Code that modifies ``weights`` must also update or drop it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwright.schemas import DOUBLE, record

FACTORS = record(raws=ArrayType(DOUBLE), length=DOUBLE, scale=DOUBLE)


def build_factors(raw_weights: Column, length: Column) -> Column:
    return F.struct(
        raw_weights.alias("raws"), length.alias("length"), F.lit(1.0).alias("scale")
    )


def with_weights(vectors: DataFrame) -> DataFrame:
    """Recompute ``weights`` from ``factors``, if present, so that upstream shuffles only need to carry the factors."""
    weights = F.expr(
        "transform(factors.raws, raw -> raw / factors.length * factors.scale)"
    )
    return (
        vectors.withColumn("weights", weights)
        if "factors" in vectors.columns
        else vectors
    )


def without_weights(vectors: DataFrame) -> DataFrame:
    """Drop ``weights`` if ``with_weights`` can reconstruct it from ``factors``."""
    return vectors.drop("weights") if "factors" in vectors.columns else vectors
