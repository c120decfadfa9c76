"""Point maps of insured units, coloured by roof score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.colors import Palette, channels
from roofatlas.functions.numbers import finite_or_null
from roofatlas.functions.positions import (
    MERCATOR_LATITUDE_LIMIT,
    mercator_x,
    mercator_y,
    tile_index,
)
from roofatlas.functions.scores import is_low_bin
from roofatlas.functions.text import fill_template
from roofatlas.operators.coloring import ColorScale
from roofatlas.operators.hexgrid import with_cell
from roofatlas.plans.units import (
    POSITION_RENAMES,
    list_carriers,
    filter_geolocated_units,
    read_units,
)
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.layers import point_records, write_layers
from roofatlas.sinks.tables import read_output, write_table

SCORE_PALETTE = "RdYlGn"
SCORE_TOOLTIP = "Roof score: {score_binned}"

# Points are stored with their tile indices at this zoom; a tile at any lower zoom maps to a range of these indices.
STORED_ZOOM = 20


def build_score_point_layer(units: DataFrame, scale: ColorScale) -> DataFrame:
    """Build a coloured point for each row, scaling the colours per carrier. Scans rows twice without shuffling them."""
    points = units.withColumns(
        {
            new_name: finite_or_null(col(old_name))
            for old_name, new_name in POSITION_RENAMES.items()
        }
    )
    colored = scale.apply(points, "score_binned", ["carrier"])
    return colored.withColumn("tooltip", fill_template(SCORE_TOOLTIP, units.schema))


def score_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    carrier: str | None = None,
    palette: Palette = SCORE_PALETTE,
    vmin: float | None = None,
    vmax: float | None = None,
) -> DataFrame:
    """Export every insured unit as a point coloured by score. Overwrites the carriers' layers in ``{output}/layers``."""
    layer = build_score_point_layer(
        read_units(spark, source, carrier), ColorScale(palette, vmin, vmax)
    )
    records = point_records(layer, "carrier", ["unit_id", "score_binned"])
    folder = f"{resolve_output_folder(spark, output)}/layers"
    write_layers(records, folder, "carrier", list_carriers(spark, source, carrier))
    return layer.select(
        "carrier",
        "unit_id",
        "longitude",
        "latitude",
        "score_binned",
        "score_binned_scaled",
        *channels(),
        "tooltip",
    )


def score_point_legend(
    spark: SparkSession,
    source: str,
    palette: Palette = SCORE_PALETTE,
    vmin: int | None = 0,
    vmax: int | None = 4,
) -> DataFrame:
    """Build each carrier's point-map legend, clamping out-of-range scores so they do not distort the colour scale."""
    bin_counts = (
        read_units(spark, source)
        .groupBy("carrier", "score_binned")
        .agg(count("*").alias("n_rows"))
    )
    legend = ColorScale(palette, vmin, vmax).apply(
        materialize(bin_counts), "score_binned", ["carrier"]
    )
    scale_cols = (
        col(f"score_binned_{suffix}").alias(suffix) for suffix in ("clamped", "scaled")
    )
    return legend.select(*bin_counts.columns, *scale_cols, *channels())


def score_point_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zooms: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Cluster the point layers by web map tile, so a viewer loads only visible points, and return per-tile statistics.

    Each point is written once to ``{output}/points``, partitioned by carrier and sorted by tile, so that
    `read_point_tile` can skip nearly all of the data.
    """
    if not zooms or not all(0 <= zoom <= STORED_ZOOM for zoom in zooms):
        raise ValueError(
            f"Zooms must lie between 0 and {STORED_ZOOM}, got {list(zooms)}"
        )
    zooms = sorted(set(zooms))
    layer = build_score_point_layer(
        read_units(spark, source), ColorScale(SCORE_PALETTE)
    )
    tiled_points = layer.where(
        (F.abs("latitude") <= MERCATOR_LATITUDE_LIMIT) & (F.abs("longitude") <= 180)
    ).withColumns(
        {
            "tile_x": tile_index(mercator_x(col("longitude")), lit(STORED_ZOOM)),
            "tile_y": tile_index(mercator_y(col("latitude")), lit(STORED_ZOOM)),
        }
    )
    tile_cols = ("tile_x", "tile_y")
    records = point_records(
        tiled_points, "carrier", [*tile_cols, "unit_id", "score_binned"]
    )
    sort_keys = [
        "carrier",
        *(shiftright(axis, STORED_ZOOM - zoom) for zoom in zooms for axis in tile_cols),
        *tile_cols,
    ]
    # Salt the range key with the input partition ID, so points with identical coordinates still spread across tasks.
    repartitioned = records.withColumn(
        "split", spark_partition_id()
    ).repartitionByRange(*sort_keys, "split")
    sorted_points = repartitioned.drop("split").sortWithinPartitions(*sort_keys)
    stored_points = write_table(
        sorted_points, f"{resolve_output_folder(spark, output)}/points", "carrier"
    )

    points_per_zoom = stored_points.withColumn("zoom", explode(lit(zooms)))
    tiles = points_per_zoom.withColumns(
        {axis: expr(f"shiftright({axis}, {STORED_ZOOM} - zoom)") for axis in tile_cols}
    )
    return tiles.groupBy("carrier", "zoom", *tile_cols).agg(
        count("*").alias("n_points"),
        count_if(is_low_bin()).alias("n_low"),
        avg("score_binned").alias("mean_bin"),
    )


def read_point_tile(
    spark: SparkSession, output: str, carrier: str, zoom: int, tile_x: int, tile_y: int
) -> DataFrame:
    """Read one carrier's points in one tile from the `output` of `score_point_tiles`."""
    width = 1 << (STORED_ZOOM - zoom)
    points = read_output(spark, f"{output}/points")
    for axis, index in (("tile_x", tile_x), ("tile_y", tile_y)):
        points = points.where(col(axis).between(index * width, (index + 1) * width - 1))
    return points.where(col("carrier") == carrier).drop("tile_x", "tile_y")


def thinned_score_points(
    spark: SparkSession,
    source: str,
    per_cell: int = 20,
    resolution: int = DEFAULT_RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Downsample the point layers for browser rendering: a uniform sample per carrier and hexagon, with weights.

    Each row gets an exponential random sort key (``time``) from a hash of its content, and the smallest keys are kept,
    so the sample does not depend on partitioning or row order. Duplicate rows are counted, and only their smallest keys
    are generated: each is the previous key plus an exponential variate divided by the number of remaining copies
    (Rényi, 1953).
    """
    point_cols = ["carrier", "unit_id", "longitude", "latitude", "score_binned"]
    distinct_points = (
        filter_geolocated_units(read_units(spark, source))
        .groupBy(*point_cols)
        .agg(count("*").alias("copies"))
    )
    distinct_points = materialize(with_cell(distinct_points, resolution))
    uniform_expr = f"(shiftrightunsigned(xxhash64({', '.join(point_cols)}, {seed:d}, n), 11) + 1) / {2.0**53}D"
    candidates = distinct_points.selectExpr(
        "*", f"explode(sequence(1, least(copies, {per_cell:d}))) AS copy"
    ).selectExpr(
        "*",
        f"aggregate(sequence(1, copy), 0D, (time, n) -> time - ln({uniform_expr}) / (copies - n + 1)) AS time",
    )
    rank = row_number().over(
        Window.partitionBy("carrier", "cell").orderBy("time", *point_cols)
    )
    sampled = candidates.withColumn("place", rank).where(col("place") <= per_cell)
    cell_counts = distinct_points.groupBy("carrier", "cell").agg(
        F.sum("copies").alias("n_cell")
    )
    weight = col("n_cell") / least("n_cell", lit(per_cell))
    return sampled.join(cell_counts, ["carrier", "cell"]).select(
        "carrier",
        to_hex().alias("hex"),
        "n_cell",
        weight.alias("weight"),
        *point_cols[1:],
    )
