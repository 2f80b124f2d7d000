"""Similarity metrics for sparse vectors, built as SQL expressions over query and item columns.

Every metric is a monotonically increasing function of one sum: a ``base`` that is independent of which terms the pair
shares, plus a ``gain`` for each shared term. Gains are non-negative, so a partial sum over shared terms is a lower bound.
Query columns are prefixed with ``asked``. A vector's ``size`` is the total mass of its terms (L1 or squared L2 norm).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.search.factored import with_weights

_POSITIVE_SIZE_SQL = "greatest(size, 1e-300)"


@dataclass(frozen=True)
class Metric:
    """A similarity score where higher is closer: the inner product or, if ``power`` is set, a negated Lp distance.

    Scores are rounded to ``decimals`` before comparison, so floating-point error never breaks a tie. If ``steered`` is
    set, the fraction ``steer`` of each query weight is scored against the item's term weights normalized to unit length,
    excluding its dense values.
    """

    power: int | None
    decimals: int
    steered: bool = False

    def mass(self, weight: str) -> str:
        """Return SQL for one weight's contribution to a vector's size."""
        return weight if self.power == 1 else f"{weight} * {weight}"

    def size(self) -> str:
        return (
            f"aggregate(weights, 0D, (total, weight) -> total + {self.mass('weight')})"
        )

    def reach(self, col_prefix: str = "") -> str:
        """Return SQL for the cumulative mass of a posting's term and the common terms preceding it (``before``)."""
        return f"({col_prefix}before + {self.mass(f'{col_prefix}weight')})"

    def gain(
        self,
        query_weight: str = "asked_weight",
        item_weight: str = "weight",
        steer: str = "steer",
    ) -> str:
        if self.power == 1:
            return f"least({query_weight}, {item_weight})"
        return f"{query_weight} * {item_weight}" + (
            f" * (1 + {steer} * (1 / sqrt({_POSITIVE_SIZE_SQL}) - 1))"
            if self.steered
            else ""
        )

    def most_gain(self, query_mass: str, item_mass: str) -> str:
        """Return SQL for an upper bound on the gain from terms with the given query and item masses."""
        if self.power == 1:
            return f"least({query_mass}, {item_mass})"
        return f"sqrt({query_mass} * {f'least({item_mass} / {_POSITIVE_SIZE_SQL}, 1D)' if self.steered else item_mass})"

    def base(self, dimensions: int, lower: str = "dense", upper: str = "dense") -> str:
        """Return SQL for a pair's base or, given a bounding box, the maximum base of an item with dense values inside it."""
        axes = [
            (f"asked_dense[{axis}]", f"{lower}[{axis}]", f"{upper}[{axis}]")
            for axis in range(dimensions)
        ]
        if not self.power:
            return " + ".join(
                [
                    "0D",
                    *(
                        f"greatest({query} * {lo}, {query} * {hi})"
                        for query, lo, hi in axes
                    ),
                ]
            )
        axis_distances = (
            self.mass(f"greatest({lo} - {query}, {query} - {hi}, 0D)")
            for query, lo, hi in axes
        )
        return f"-({' + '.join(['asked_size + size', *axis_distances])}) / 2"

    def ticks(self, total: str) -> str:
        """Return SQL that converts a sum of base and gains to a quantized score, in units of ``10 ** -decimals``."""
        score_by_power = {
            None: f"({total})",
            1: f"least(2 * ({total}), 0D)",
            2: f"-sqrt(greatest(-2 * ({total}), 0D))",
        }
        return f"rint({score_by_power[self.power]} * 1e{self.decimals})"

    def score(self, quantized_score: str) -> str:
        return f"({quantized_score}) / 1e{self.decimals} + 0D"

    def total(self, quantized_score: str) -> str:
        """Return SQL that converts a quantized score back to a sum of base and gains."""
        score = self.score(quantized_score)
        return (
            f"-pow(greatest(-({score}), 0D), {self.power}) / 2" if self.power else score
        )


INNER_PRODUCT = Metric(power=None, decimals=9)
STEERED_PRODUCT = Metric(power=None, decimals=9, steered=True)
MANHATTAN = Metric(power=1, decimals=6)
EUCLIDEAN = Metric(power=2, decimals=6)


def scale_vectors(vectors: DataFrame, factor: Column) -> DataFrame:
    """Multiply the sparse weights and dense values of ``vectors`` by ``factor``."""
    scaled_cols = {
        name: F.expr(f"transform({name}, value -> value * factor)")
        for name in ("weights", "dense")
    }
    if "factors" in vectors.columns:
        scaled_cols["factors"] = F.col("factors").withField(
            "scale", F.expr("factors.scale * factor")
        )
    return with_weights(
        vectors.withColumn("factor", factor).withColumns(scaled_cols).drop("factor")
    )
