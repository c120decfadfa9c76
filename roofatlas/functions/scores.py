"""Roof scores and their five bands. Higher scores mean better roofs, so band 1 is the worst."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, when

from roofatlas.functions.documents import get_number_at_path
from roofatlas.functions.numbers import percentage

# Upper bounds of bands 1 to 5. All are exclusive except the last.
BAND_EDGES = (0.6, 0.74, 0.83, 0.94, 1.0)
BAND_COLUMNS = ("score_1", "score_2", "score_3", "score_4", "score_5")
BAND_SCHEMA = ", ".join(f"{name} bigint" for name in BAND_COLUMNS)

# Insurers deliver scores as bins from 0 to 4; bins at or below this threshold count as low.
LOW_BIN_THRESHOLD = 1


def extract_roof_score(predictions: Column) -> Column:
    """Extract the number at ``score.value`` from a JSON prediction."""
    return get_number_at_path(predictions, "score", "value")


def score_band(score: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Map a score to a band from 1 to 5. Negative scores fall in band 1; scores above the last edge yield null."""
    if len(edges) != len(BAND_COLUMNS) or list(edges) != sorted(edges):
        raise ValueError(
            f"Expected {len(BAND_COLUMNS)} rising band edges, got {list(edges)}"
        )
    band = when(score < edges[0], 1)
    for band_number, edge in enumerate(edges[1:-1], start=2):
        band = band.when(score < edge, band_number)
    return band.when(score <= edges[-1], len(edges))


def band_counts(edges: Sequence[float] = BAND_EDGES) -> list[Column]:
    """Return aggregates ``score_1`` to ``score_5``, which count the ``score`` values in each band."""
    band = score_band(col("score"), edges)
    return [
        count_if(band == band_number).alias(name)
        for band_number, name in enumerate(BAND_COLUMNS, start=1)
    ]


def score_statistics(edges: Sequence[float] = BAND_EDGES) -> list[Column]:
    """Return aggregates for the mean ``score`` (as ``avg``) and the `band_counts`."""
    return [avg("score").alias("avg"), *band_counts(edges)]


def total_band_count(data_type: str = "bigint") -> Column:
    """Sum a row's five band counts."""
    return expr(" + ".join(f"CAST({name} AS {data_type})" for name in BAND_COLUMNS))


def worst_band_percentage() -> Column:
    """Return band 1 as a percentage of a row's total band count, or null if the total is 0."""
    return percentage(col("score_1"), total_band_count("double"))


def is_low_bin(threshold: int = LOW_BIN_THRESHOLD) -> Column:
    """Check whether ``score_binned`` is at or below `threshold`. A null bin yields false."""
    return coalesce(col("score_binned") <= threshold, lit(False))
