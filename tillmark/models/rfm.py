"""RFM scoring model: fit quartile edges on the members and use them to score any customer."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tillmark.frames import collect_bounded, require_columns
from tillmark.names import MEASURES
from tillmark.operators.quartiles import Quartiles, compute_exact_quartiles
from tillmark.operators.scoring import (
    DuplicateEdgesError,
    describe_duplicate_edges,
    quartile_code_exprs,
    with_scores,
)


@dataclass(frozen=True)
class RfmModel:
    """Quartile edges for recency, frequency, monetary value and the total `rfm_score`."""

    edges: Mapping[str, Quartiles]

    @classmethod
    def fit(cls, members: DataFrame) -> "RfmModel":
        """Compute exact quartile edges. Raise DuplicateEdgesError naming any measure without four distinct bins."""
        require_columns(members, MEASURES, "members")
        edges = _validate_edges(compute_exact_quartiles(members, MEASURES))
        scored_df = with_scores(members, quartile_code_exprs(members, edges))
        return cls(
            edges | _validate_edges(compute_exact_quartiles(scored_df, ["rfm_score"]))
        )

    @classmethod
    def from_table(cls, edges_df: DataFrame) -> "RfmModel":
        """Load a model from the output of `operators.scoring.build_edge_table`."""
        rows = collect_bounded(edges_df, len(MEASURES) + 1, "sets of quartile edges")
        return cls(
            {
                row.measure: Quartiles(tuple(map(Decimal, row.exact_edges)))
                for row in rows
            }
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add r, f, m, `rfm_score`, `tier` and `cluster_rfm` (the quartile of the total score).

        If a measure is null, NaN or infinite, its score and all columns derived from the total are null.
        """
        require_columns(df, MEASURES, "customers")
        scored_df = with_scores(df, quartile_code_exprs(df, self.edges))
        return scored_df.withColumn(
            "cluster_rfm", *quartile_code_exprs(scored_df, self.edges, ["rfm_score"])
        )


def _validate_edges(edges: dict[str, Quartiles]) -> dict[str, Quartiles]:
    if error_message := describe_duplicate_edges(edges):
        raise DuplicateEdgesError(error_message)
    return edges


def score_members(members: DataFrame) -> DataFrame:
    """Score members against their own quartiles."""
    return RfmModel.fit(members).predict(members)
