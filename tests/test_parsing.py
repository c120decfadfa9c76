"""Fuzz tests comparing Spark's parsers with Python's on thousands of deliberately corrupted inputs."""

import json
import random
import re

import pytest

from roofatlas.jobs import JOBS
from tests.brute import zones
from tests.helpers import write_tables
from tests.odd_rows import HEADER

JSON_FRAGMENTS = [
    *'{}[],:"',
    " ",
    "\n",
    "'",
    "null",
    "true",
    "NaN",
    "7",
    "-",
    '"1"',
    '""',
    "[]",
    "{}",
    "[1, 2]",
    '{"value": 3}',
]
CSV_FRAGMENTS = [*',,,"" ', '""', "x", "7", "-", ".", "e"]
TRIANGLE = [[0, 0], [1, 0.5], [1e-1, 1], [0, 0]]


def generate_corrupted_texts(seed_texts, fragments, n_texts=6000):
    rng = random.Random(9)
    for n in range(n_texts):
        tokens = re.findall(r'"\w*"|[\w.]+|.', rng.choice(seed_texts))
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.choice([0, 1, 1, 2, 6])] = rng.choices(
                fragments, k=rng.choice([0, 1, 1, 2])
            )
        yield n, "".join(tokens)


def predictions():
    documents = [
        {"score": {"value": 0.5}},
        {"a": [1], "score": {"b": 2, "value": "0.7"}, "value": 0.9},
        {"score": 1, "x": {"value": 1}},
    ]
    texts = generate_corrupted_texts(list(map(json.dumps, documents)), JSON_FRAGMENTS)
    return {"footprints": [(n, None, None, None, text, None) for n, text in texts]}


def data_points():
    texts = generate_corrupted_texts(
        [
            json.dumps({"a": [1, {"key": 2}], "key": 3.5, "b": {"key": 4}}),
            '{"key": "5"}',
        ],
        JSON_FRAGMENTS,
    )
    return {
        "annotation": [(n, 1, 1, text, None) for n, text in texts],
        "gtu": [(1, 1, 0.0, 0.0)],
        "auto_ingest_predict": [(1, 1)],
        "annotation_type": [(1, "label_tarp")],
        "defect_keys": [("tarp", "key")],
    }


def corrupted_shape_tables():
    geometries = [
        {"type": "Point", "coordinates": [1, 2]},
        {"coordinates": [TRIANGLE, TRIANGLE], "type": "Polygon"},
        {"coordinates": [TRIANGLE, 0], "type": "Polygon"},
        {"type": "MultiPolygon", "coordinates": [[0, TRIANGLE], 0, [TRIANGLE]]},
        {"type": "MultiPolygon", "coordinates": [[TRIANGLE]], "bbox": [0, 0, 1, 1]},
    ]
    return {
        "zone_shapes": list(
            generate_corrupted_texts(list(map(json.dumps, geometries)), JSON_FRAGMENTS)
        )
    }


def corrupted_csv_tables():
    lines = generate_corrupted_texts(
        ['12,"a, ""b""",1.5,-2', ' "3" ,plain, 4e1 ,"5"'], CSV_FRAGMENTS
    )
    header = ("export/1.csv", 1, "property_id,remark,latitude,longitude")
    return {
        "point_lines": [header, *(("export/1.csv", n + 2, line) for n, line in lines)]
    }


def test_json_with_trailing_content_is_malformed(spark, tmp_path):
    suffixes = [
        "",
        ',"model":"roof-2"',
        ',"crs":null',
        ',"complete":true} junk',
        ",{}",
        ",null",
        '],"x":[{}',
        "]}",
        "}",
    ]
    source = write_tables(
        tmp_path / "in",
        footprints=[
            (n, None, None, None, '{"score":{"value":0.9}}' + suffix, None)
            for n, suffix in enumerate(suffixes)
        ],
        zone_shapes=[
            (1, '{"type":"Point","coordinates":[1,2]}' + suffix) for suffix in suffixes
        ],
        zone_files=[("1_00601.csv", f"{HEADER}\n1,00601,0.5,1,0,0,0,0\n")],
        **data_points()
        | {
            "annotation": [
                (n, 1, 1, '{"key":12.5}' + suffix, None)
                for n, suffix in enumerate(suffixes)
            ]
        },
    )
    assert [
        row[0]
        for row in JOBS["footprint_score_bands"](spark, source)
        .where("score IS NOT NULL")
        .collect()
    ] == [0]
    assert [row[0] for row in JOBS["defect_area_points"](spark, source).collect()] == [
        0
    ]
    statuses = sorted(
        row.status for row in JOBS["ingest_zone_shapes"](spark, source).collect()
    )
    assert statuses == ["malformed"] * (len(suffixes) - 1) + ["ok"]
    JOBS["zone_features"](spark, source, str(tmp_path))
    documents = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("documents/*"))
    ]
    assert [len(document["features"]) for document in documents] == [1] + [0] * 9
