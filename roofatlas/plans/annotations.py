"""Annotations: a classifier's reading of one location, with the area of the defect (``malady``) that it detects."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, substr

from roofatlas.functions.cells import DEFAULT_RESOLUTION, to_hex
from roofatlas.functions.documents import to_json_text, get_number_by_key
from roofatlas.functions.numbers import finite_or_null
from roofatlas.functions.positions import is_valid_position
from roofatlas.operators.computed import with_computed_columns
from roofatlas.operators.hexgrid import with_cell
from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize, resolve_output_folder
from roofatlas.sinks.tables import rebalance_for_write
from roofatlas.sources.tables import read_table

# Length of the prefix that precedes the defect name in an annotation type's name.
_TYPE_PREFIX_LENGTH = 6


def map_classifiers_to_defects(
    reported_types: DataFrame, annotation_types: DataFrame, defect_keys: DataFrame
) -> DataFrame:
    """Map each classifier with a known type to its lowest ``annotation_type_id``, with ``malady`` and ``data_key``."""
    defect_types = annotation_types.select(
        col("id").alias("annotation_type_id"),
        substr("name", lit(_TYPE_PREFIX_LENGTH + 1)).alias("malady"),
    )
    by_classifier = reported_types.join(defect_types, "annotation_type_id").groupBy(
        "vision_classifier_id"
    )
    classifier_types = by_classifier.agg(
        F.min(struct("annotation_type_id", "malady")).alias("type")
    )
    return classifier_types.select("vision_classifier_id", "type.*").join(
        defect_keys, "malady", "left"
    )


def _read_classifier_defects(spark: SparkSession, source: str) -> DataFrame:
    table_names = ("auto_ingest_predict", "annotation_type", "defect_keys")
    return map_classifiers_to_defects(
        *(read_table(spark, source, name) for name in table_names)
    )


def reading_count_aggregates() -> list[Column]:
    """Return the aggregates ``count`` (all readings, including null areas) and ``n_pos`` (those with area above 0)."""
    return [count("*").alias("count"), count_if(col("area") > 0).alias("n_pos")]


@dataclass(frozen=True)
class Annotations:
    """Annotation rows with their location and classifier dimension tables.

    A location can have thousands of readings, so readings are pre-aggregated per location before joining to locations.
    """

    rows: DataFrame
    locations: DataFrame
    classifiers: Lookup

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, classifier: int | None = None
    ) -> "Annotations":
        """Read the annotations, optionally filtered to one classifier."""
        rows = read_table(spark, source, "annotation")
        if classifier is not None:
            rows = rows.where(col("vision_classifier_id") == classifier)
        classifier_defects = (
            _read_classifier_defects(spark, source)
            .where("data_key IS NOT NULL")
            .drop("annotation_type_id")
        )
        return cls(
            rows,
            read_table(spark, source, "gtu").withColumnRenamed("id", "gtu_id"),
            Lookup.of(classifier_defects),
        )

    def with_rows(self, rows: DataFrame) -> "Annotations":
        return replace(self, rows=rows)

    def readings(self) -> DataFrame:
        """Return rows whose classifier has a data key, adding ``malady`` and the ``area`` under that key, if any."""
        joined = self.classifiers.join(
            self.rows.where("gtu_id IS NOT NULL"), ["vision_classifier_id"]
        )
        area = get_number_by_key(
            to_json_text(joined.schema, "data_points"), col("data_key")
        )
        return with_computed_columns(joined, area=area).drop("data_points", "data_key")

    def properties(self) -> DataFrame:
        """Return ``gtu_id`` and ``property_id`` for the locations that belong to a property."""
        return self.locations.where("property_id IS NOT NULL").select(
            "gtu_id", "property_id"
        )

    def mapped_locations(self) -> DataFrame:
        """Return the locations included in maps: those with a property and valid coordinates."""
        return self.locations.where(
            col("property_id").isNotNull() & is_valid_position()
        )

    def per_location_cell(
        self,
        group_cols: Sequence[str],
        resolution: int,
        readings: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `reading_count_aggregates` per group and mapped location, adding ``property_id`` and ``cell``."""
        location_cells = with_cell(self.mapped_locations(), resolution).select(
            "gtu_id", "property_id", "cell"
        )
        readings = self.readings() if readings is None else readings
        return (
            readings.groupBy(*group_cols, "gtu_id")
            .agg(*reading_count_aggregates())
            .join(location_cells, "gtu_id")
        )

    def per_hex(
        self,
        group_cols: Sequence[str],
        resolution: int = DEFAULT_RESOLUTION,
        readings: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `reading_count_aggregates` per group and ``hex`` over `readings`, which defaults to all readings."""
        by_cell = self.per_location_cell(group_cols, resolution, readings).groupBy(
            *group_cols, "cell"
        )
        counts = by_cell.agg(
            F.sum("count").alias("count"), F.sum("n_pos").alias("n_pos")
        )
        return counts.select(*group_cols, to_hex().alias("hex"), "count", "n_pos")

    def current_readings(self) -> DataFrame:
        """Return the latest non-null ``area`` for each ``property_id`` and ``malady``."""
        latest = F.max(struct("created_at", "annotation_id", "area")).alias("last")
        by_location = (
            self.readings()
            .where("area IS NOT NULL")
            .groupBy("gtu_id", "malady")
            .agg(latest)
        )
        by_property = by_location.join(self.properties(), "gtu_id").groupBy(
            "property_id", "malady"
        )
        return by_property.agg(F.max("last")["area"].alias("area"))

    def per_property(self) -> DataFrame:
        """Compute `reading_count_aggregates` and ``largest_area`` per ``property_id`` and ``malady`` with readings."""
        by_location = (
            self.readings()
            .groupBy("gtu_id", "malady")
            .agg(*reading_count_aggregates(), F.max("area").alias("area"))
        )
        by_property = by_location.join(self.properties(), "gtu_id").groupBy(
            "property_id", "malady"
        )
        return by_property.agg(
            *(F.sum(name).alias(name) for name in ("count", "n_pos")),
            F.max("area").alias("largest_area"),
        )


def classifier_defect_lookup(spark: SparkSession, source: str) -> DataFrame:
    """List each classifier in use with its defect, data key and annotation count, to expose unmapped annotations."""
    annotations = read_table(spark, source, "annotation").where(
        "vision_classifier_id IS NOT NULL"
    )
    annotation_counts = annotations.groupBy("vision_classifier_id").agg(
        count("*").alias("n_annotations")
    )
    joined = annotation_counts.join(
        _read_classifier_defects(spark, source), "vision_classifier_id", "left"
    )
    return joined.select(
        "vision_classifier_id",
        "annotation_type_id",
        "malady",
        "data_key",
        "n_annotations",
    )


def location_hex_index(
    spark: SparkSession, source: str, resolutions: Sequence[int] = (5, 6, 9)
) -> DataFrame:
    """Return every annotated location with its H3 cell at each resolution, as ``hex_{resolution}``."""
    locations = read_table(spark, source, "gtu")
    hex_cols = {f"hex_{resolution}": resolution for resolution in resolutions}
    for name, resolution in hex_cols.items():
        locations = with_cell(locations, resolution, name=name)
    return locations.select(
        "id", "property_id", *(to_hex(name).alias(name) for name in hex_cols)
    )


def defect_area_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    classifier: int | None = None,
) -> DataFrame:
    """Return every positive defect finding with its area and coordinates.

    Writes one CSV export per defect, with a header, to ``{output}/exports/malady={name}`` in the format that
    `hex_counts` reads.
    """
    annotations = Annotations.read(spark, source, classifier)
    positive_readings = Lookup.of_stored(annotations.locations).join(
        annotations.readings().where("area > 0"), ["gtu_id"]
    )
    findings = positive_readings.select(
        "annotation_id",
        "vision_classifier_id",
        "malady",
        col("area").alias("area_malady"),
        "property_id",
        *(finite_or_null(col(axis)).alias(axis) for axis in ("latitude", "longitude")),
    )
    findings = materialize(rebalance_for_write(findings, "malady"))
    exports = findings.select(
        "malady", "area_malady", "latitude", "longitude", "property_id"
    )
    exports.write.partitionBy("malady").csv(
        f"{resolve_output_folder(spark, output)}/exports", header=True
    )
    return findings
