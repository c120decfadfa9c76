"""Hexagon maps of the fraction of each carrier's roofs that have a low score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, try_divide, when

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.colors import Palette, channels
from roofatlas.functions.scores import LOW_BIN_THRESHOLD
from roofatlas.functions.text import fill_template
from roofatlas.operators.coloring import ColorScale, with_scaled
from roofatlas.operators.hexgrid import with_cells
from roofatlas.operators.lookup import with_group_aggregates
from roofatlas.operators.rates import (
    MIN_SUPPORT,
    with_ring_sums,
    compute_supported_rates,
)
from roofatlas.plans.units import (
    filter_countable_units,
    list_carriers,
    read_units,
    unit_count_aggregates,
    count_units_per_cell,
)
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.layers import hexagon_records, write_layers
from roofatlas.sinks.tables import write_table
from roofatlas.sinks.versioned import VersionedTable

LOW_SCORE_PALETTE = "RdYlGn_r"
LOW_SCORE_TOOLTIP = "Fraction Low Roof Score: {pct}\nTotal Number of Properties {count}"


def build_low_score_layer(
    counts: DataFrame, scale: ColorScale, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Build coloured hexagons from `count_units_per_cell` output by carrier, scaling the colours per carrier."""
    rates = compute_supported_rates(
        counts.withColumn("hex", to_hex()), "n_low", "pct", min_support
    )
    return scale.apply(rates, "pct", ["carrier"]).withColumn(
        "tooltip", fill_template(LOW_SCORE_TOOLTIP, rates.schema)
    )


def low_score_hexes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    carrier: str | None = None,
    palette: Palette = LOW_SCORE_PALETTE,
    vmin: float | None = None,
    vmax: float | None = None,
    resolution: int = DEFAULT_RESOLUTION,
    highest_low_bin: int = LOW_BIN_THRESHOLD,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Map each carrier's fraction of low roof scores per hexagon. Overwrites its layers in ``{output}/layers``."""
    scale = ColorScale(palette, vmin, vmax)
    counts = count_units_per_cell(
        read_units(spark, source, carrier), ["carrier"], resolution, highest_low_bin
    )
    layer = build_low_score_layer(counts, scale, min_support)
    records = hexagon_records(layer, "carrier", ["count", "pct"])
    folder = f"{resolve_output_folder(spark, output)}/layers"
    write_layers(records, folder, "carrier", list_carriers(spark, source, carrier))
    return layer.select(
        "carrier",
        "hex",
        "count",
        "n_low",
        "pct",
        "pct_scaled",
        "color_index",
        *channels(),
        "tooltip",
    )


def republish_carrier_maps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    carriers: Sequence[str] = (),
) -> DataFrame:
    """Rebuild carriers' low-score maps from a delivery of score files and return a per-hexagon diff.

    Atomically overwrites the layer in ``{output}/layers`` of every delivered carrier, or only of those in `carriers`,
    even if the new layer is empty. Both sides of the diff are read from the published layers.
    """
    folder = f"{resolve_output_folder(spark, output)}/layers"
    target_carriers = [
        name
        for name in list_carriers(spark, source)
        if name in carriers or not carriers
    ]
    counts = count_units_per_cell(
        read_units(spark, source).where(col("carrier").isin(target_carriers)),
        ["carrier"],
    )
    records = hexagon_records(
        build_low_score_layer(counts, ColorScale(LOW_SCORE_PALETTE)),
        "carrier",
        ["count", "pct"],
    )
    before = VersionedTable.like(records, folder, "carrier", "json").read()
    after = write_layers(records, folder, "carrier", target_carriers)

    color = format_string("%02x%02x%02x", *channels())
    old = before.select("carrier", "hex", "count", "pct", color).toDF(
        "carrier", "hex", *_side_column_names("old")
    )
    new = after.select("carrier", "hex", "count", "pct", color).toDF(
        "carrier", "hex", *_side_column_names("new")
    )
    change_type = (
        when(col("old_count").isNull(), "added")
        .when(col("new_count").isNull(), "removed")
        .when(expr("old_color != new_color"), "recolored")
        .when(expr("old_count != new_count OR old_pct != new_pct"), "updated")
        .otherwise("same")
    )
    joined = old.join(new, ["carrier", "hex"], "full")
    return joined.select(
        "carrier",
        "hex",
        change_type.alias("change"),
        *_side_column_names("old"),
        *_side_column_names("new"),
    )


def _side_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in ("count", "pct", "color")]


def low_score_hex_pyramid(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    resolutions: Sequence[int] = (3, 4, 5, 6, 7, 8),
) -> DataFrame:
    """Compute each carrier's low-score hexagons at several resolutions in a single scan, for a zoomable map.

    H3 cells do not nest exactly, so each resolution is indexed from the raw coordinates. Writes ``{output}/cells``,
    partitioned by resolution.
    """
    cells = with_cells(filter_countable_units(read_units(spark, source)), resolutions)
    rates = compute_supported_rates(
        cells.groupBy("carrier", "resolution", "cell").agg(*unit_count_aggregates()),
        "n_low",
        "pct",
    )
    scaled = with_scaled(rates, "pct", ["carrier", "resolution"])
    pyramid = scaled.select(
        "carrier",
        "resolution",
        to_hex().alias("hex"),
        "count",
        "n_low",
        "pct",
        "pct_scaled",
    )
    return write_table(
        pyramid, f"{resolve_output_folder(spark, output)}/cells", "resolution"
    )


def smoothed_low_score_hexes(
    spark: SparkSession, source: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Smooth each hexagon's low-score fraction by pooling it with its neighbours, so that sparse cells can be shown."""
    counts = materialize(
        count_units_per_cell(read_units(spark, source), [], resolution)
    )
    ring_sums = with_ring_sums(counts, ["count", "n_low"], resolution=resolution)
    return ring_sums.where(col("ring_count") > MIN_SUPPORT).select(
        to_hex().alias("hex"),
        "count",
        "n_low",
        "ring_count",
        col("ring_n_low").alias("ring_low"),
        (col("ring_n_low") / col("ring_count")).alias("smoothed"),
    )


def carrier_against_market(
    spark: SparkSession, source: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Compare each carrier's low-score count with the count expected at other carriers' rates in the same hexagons."""
    counts = materialize(
        count_units_per_cell(read_units(spark, source), ["carrier"], resolution)
    )
    market = with_group_aggregates(
        counts, ["cell"], all_count=F.sum("count"), all_low=F.sum("n_low")
    )
    peer_count = col("all_count") - col("count")
    peer_low_count = col("all_low") - col("n_low")
    comparable_cells = market.where(peer_count > MIN_SUPPORT)
    totals = comparable_cells.groupBy("carrier").agg(
        count("*").alias("n_cells"),
        F.sum("count").alias("count"),
        F.sum("n_low").alias("n_low"),
        F.sum(col("count") * (peer_low_count / peer_count)).alias("expected_low"),
    )
    return totals.withColumn("ratio", try_divide("n_low", "expected_low"))
