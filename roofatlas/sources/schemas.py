"""Explicit schemas for all input tables. Schemas are never inferred, so ZIP codes keep their leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roofatlas.functions.geometry import GEOMETRY_TYPE

SCHEMAS = {
    "footprints": (
        f"footprint_id bigint, property_id bigint, survey_id bigint, geom {GEOMETRY_TYPE}, predictions string, "
        "scored_at timestamp"
    ),
    "zones": f"gid bigint, zcta5ce10 string, geom {GEOMETRY_TYPE}",
    "zone_shapes": "gid bigint, st_asgeojson string",
    "zone_files": "file_name string, file_text string",
    "unit_scores": (
        "unit_id bigint, carrier string, unit_latitude double, unit_longitude double, score_binned int, "
        "scored_at timestamp"
    ),
    "point_lines": "file_name string, line_no bigint, line_text string",
    "hex_tallies": "hex string, malady string, is_total boolean, count bigint",
    "annotation": (
        "annotation_id bigint, gtu_id bigint, vision_classifier_id bigint, data_points string, created_at timestamp"
    ),
    "gtu": "id bigint, property_id bigint, latitude double, longitude double",
    "auto_ingest_predict": "vision_classifier_id bigint, annotation_type_id bigint",
    "annotation_type": "id bigint, name string",
    "defect_keys": "malady string, data_key string",
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that unions and joins with it are optimized away."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).where(lit(False))
