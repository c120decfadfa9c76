import numpy as np
import pytest
from pyspark.sql.functions import col, lit, posexplode
from roofatlas.functions.numbers import round_to_hundredths
from roofatlas.functions.scores import score_band, score_statistics
from roofatlas.functions.text import fill_template, unescape_file_name, escape_file_name
from roofatlas.plans.footprints import with_score


def values(spark, data_type, *items):
    return spark.range(1).select(
        posexplode(lit(list(items)).cast(f"array<{data_type}>")).alias("n", "x")
    )


def test_round_to_hundredths_matches_numpy(spark):
    fractions_df = (
        spark.range(11, 401)
        .selectExpr("id AS n", "explode(sequence(0, id)) AS k")
        .selectExpr("k / n AS x")
    )
    table = fractions_df.withColumn("y", round_to_hundredths(col("x"))).toArrow()
    assert np.array_equal(table["y"], table["x"].to_numpy().round(2))


@pytest.mark.parametrize(
    "predictions",
    ["""parse_json('{"score": {"value": 0.5}}')""", "map('score', map('value', '.5'))"],
)
def test_with_score_accepts_variant_and_map_predictions(spark, predictions):
    assert (
        with_score(spark.sql(f"SELECT {predictions} AS predictions")).first().score
        == 0.5
    )


def test_score_band_boundaries(spark):
    scores_df = values(
        spark, "double", -0.1, 0.59, 0.6, 0.74, 0.83, 0.94, 1.0, 1.2, None
    ).toDF("n", "score")
    assert scores_df.agg(*score_statistics()).first() == (
        pytest.approx(0.725),
        2,
        1,
        1,
        1,
        2,
    )
    assert scores_df.agg(*score_statistics([0, 0.7, 0.8, 0.9, 2])).first()[1:] == (
        1,
        2,
        1,
        1,
        3,
    )
    with pytest.raises(ValueError, match="rising"):
        score_band(col("score"), [0.5, 0.4, 0.6, 0.7, 1])


def test_fill_template_formats_numbers_as_plain_decimals(spark):
    df = values(spark, "double", 0.0, -0.0, 0.1, 0.25, 1.0, 100.0, 12345678.5, None)
    tooltips = [
        text for (text,) in df.select(fill_template("{{{x}}}", df.schema)).collect()
    ]
    assert tooltips == [
        "{0}",
        "{0}",
        "{0.1}",
        "{0.25}",
        "{1}",
        "{100}",
        "{12345678.5}",
        None,
    ]
    with pytest.raises(ValueError, match="'y'"):
        fill_template("{y}", df.schema)


def test_escape_file_name_prevents_path_traversal(spark):
    names_df = values(
        spark, "string", "../up", "..", "a:b\\c", "%2F", "_hidden", "Two words_é"
    ).withColumn("name", escape_file_name(col("x")))
    for row in names_df.withColumn("again", unescape_file_name(col("name"))).collect():
        assert row.again == row.x and "/" not in row.name and row.name[0] not in "._"
