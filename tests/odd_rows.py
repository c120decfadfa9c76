"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.brute import hexes

NAN, INF = float("nan"), float("inf")
# Shapes use a 1/1024-degree grid (exactly representable as doubles) that straddles a corner of the coarsest tiles.
STEP = 1 / 1024
TOWN_CENTERS = [
    (39.93, -96.07),
    (39.95, -95.93),
    (40.06, -96.05),
    (0.0, 0.0),
    (52.0, 179.9995),
    (89.9995, 10.0),
]
INVALID_POSITIONS = [
    (None, None),
    (NAN, NAN),
    (-999.0, -999.0),
    (-96.0, 40.0),
    (40.0, None),
    (INF, 0.0),
]
HEADER = "gid,zcta5ce10,avg,score_1,score_2,score_3,score_4,score_5"


def at(x, y):
    return [-96.125 + x * STEP, 39.875 + y * STEP]


def ring(*vertices):
    return [at(*vertex) for vertex in (*vertices, vertices[0])]


def box(x, y, width, height=None):
    height = height or width
    return ring((x, y), (x + width, y), (x + width, y + height), (x, y + height))


def square(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def polygon(*rings):
    return {"type": "Polygon", "coordinates": [list(rings)]}


def multipolygon(*polygons):
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


def point(vertex):
    return {"type": "Point", "coordinates": [[[vertex]]]}


def flower_ring(x, y, radius, n_vertices):
    angles = (math.tau * n / n_vertices for n in range(n_vertices))
    return ring(
        *(
            (x + r * math.cos(a), y + r * math.sin(a))
            for a in angles
            for r in [radius * (1 + math.sin(9 * a) / 4)]
        )
    )


INVALID_GEOMETRIES = [
    None,
    {"type": "Polygon", "coordinates": None},
    {"type": "Polygon", "coordinates": []},
    multipolygon([box(5, 5, 1)], None),
    multipolygon([box(5, 5, 1)], []),
    polygon(box(5, 5, 1), []),
    polygon(None),
    polygon([at(1, 1), None, at(2, 2), at(1, 1)]),
    polygon([at(1, 1), [None, 40.0], at(2, 2), at(1, 1)]),
    polygon([[*vertex, 0.0] for vertex in box(5, 5, 1)]),
    polygon([vertex[::-1] for vertex in box(5, 5, 1)]),
    point([NAN, 40.0]),
    point([]),
    polygon(box(5, 5, 1)[:-1]),
    polygon([at(1, 1), at(2, 2), at(1, 1)]),
    {"type": "Point", "coordinates": [[box(5, 5, 1)]]},
    {"type": "polygon", "coordinates": [[box(5, 5, 1)]]},
    {"type": None, "coordinates": [[box(5, 5, 1)]]},
]

EDGE_CASE_NUMBERS = [
    '"0.7"',
    '" 8e-1 "',
    '".5"',
    '"+1."',
    "6.000e-01",
    "-1",
    "1.2",
    "1",
    "0",
    "-0.0",
    "null",
    "true",
    "1e999",
]
EDGE_CASE_NUMBERS += [
    '"NaN"',
    '"n/a"',
    '"0.5d"',
    '"0x1p-1"',
    '"Infinity"',
    '""',
    "[0.5]",
    '{"value": 0.5}',
    "NaN",
    "01",
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "{}",
    "null",
    "[]",
    "7",
    '{"score": 0.5}',
    '{"Score": {"value": 0.5}}',
    "{'score': {'value': 0.5}}",
]
EDGE_CASE_DOCUMENTS += [
    '{"score": {"value": 0.5}',
    '{"score": {"value": 0.5}} x',
    '{"score": {"value": 0.5}}}',
]
EDGE_CASE_DOCUMENTS += [
    '[{"score": {"value": 0.5}}]',
    '{"facets": [{"score": {"value": 0.1}}], "score": {"value": 0.9}}',
]
EDGE_CASE_DOCUMENTS += [
    '{"score": {"value": 0.1, "value": 0.9}}',
    '{"score": {"value": 0.1}, "score": {}}',
]


def zones():
    shapes = [
        ("37001", polygon(box(0, 0, 128))),
        ("37002", polygon(box(128, 0, 128)[::-1], box(160, 32, 64))),
        ("37003", polygon(box(160, 32, 32, 64))),
        ("00601", polygon(ring((64, 128), (128, 192), (64, 256), (0, 192)))),
        ("602", multipolygon([box(128, 128, 48, 128)], [box(208, 128, 48, 128)])),
        ("37004", polygon(ring((100, -40), (150, 10), (90, 30)))),
        ("74001", polygon(ring((256, 0), (384, 128), (384, 0), (256, 100)))),
        (
            "74002",
            polygon(flower_ring(320, 200, 40, 900), flower_ring(320, 200, 10, 60)),
        ),
        ("74003", point(at(64, 64))),
        ("74004", polygon(box(20.25, 20.25, 0.25))),
        (
            "99501",
            multipolygon(
                [square(179.875, 51.9375, 0.125)], [square(-180.0, 51.9375, 0.125)]
            ),
        ),
        ("123456", multipolygon([box(0, 300, 60)], [box(30, 330, 60)])),
        ("41001", polygon(ring((0, 500), (10, 510), (20, 520)))),
        *(
            (f"550{n:02}", polygon(box(-64 * n - 64, -64 * n - 64, 64)))
            for n in range(4)
        ),
        *(
            (f"880{n:02}", geom)
            for n, geom in enumerate(INVALID_GEOMETRIES[:4] + INVALID_GEOMETRIES[-5:])
        ),
    ]
    return [(gid, *shape) for gid, shape in enumerate(shapes, start=1)]


def _random_timestamp(rng):
    return rng.choice(
        [
            None,
            *(
                datetime(2023, 12, 20, tzinfo=UTC) + timedelta(hours=23 * n)
                for n in range(30)
            ),
        ]
    )


def _random_geometry(rng):
    x, y = (
        16 * rng.randrange(0, limit) + rng.choice([-2, -1, 0, 0, 1, 5])
        for limit in (25, 18)
    )
    size = rng.choice([0.25, 1, 1, 2, 2, 3, 40])
    return rng.choice(
        [
            point(at(x, y)),
            polygon(box(x, y, size)),
            polygon(box(x, y, size, 0.5)[::-1]),
            polygon(ring((x, y), (x + size, y + size), (x - size, y + size))),
            polygon(box(x, y, size), box(x + size / 4, y + size / 4, size / 2)),
            polygon(ring((x, y), (x + size, y + size), (x + size, y), (x, y + size))),
            multipolygon([box(x, y, 0.5)], [box(x + size + 0.5, y, 0.5)]),
        ]
    )


def _random_position_near(rng, center, max_offset_degrees):
    latitude, longitude = (
        value + rng.uniform(-max_offset_degrees, max_offset_degrees) for value in center
    )
    return min(latitude, 90.0), (longitude + 180) % 360 - 180


def _random_position(rng):
    if rng.random() < 0.06:
        return rng.choice(INVALID_POSITIONS)
    if rng.random() < 0.1:
        return tuple(at(32 * rng.randrange(9), 32 * rng.randrange(9))[::-1])
    return _random_position_near(
        rng, rng.choice(TOWN_CENTERS), rng.choice([0, 0.0006, 0.002, 0.02, 0.06])
    )


def footprints(rng):
    geoms = [_random_geometry(rng) for _ in range(700)] + INVALID_GEOMETRIES
    geoms += [
        polygon(box(-10, 60, 500, 1)),
        polygon(box(20, 20, 1)),
        polygon(box(200, 40, 8)),
        point([-60.0, 10.0]),
    ]
    geoms += [
        polygon(ring((1, 1), (2, 2), (3, 3))),
        multipolygon([box(-8, 310, 1)], [box(70, 310, 1)]),
        polygon(flower_ring(64, 128, 1, 90)),
    ]
    geoms += [polygon(box(40 + n / 4, 90, 1)) for n in range(12)] + [
        polygon(box(10, 10, 1)),
        point(at(9, 9)),
    ] * 4
    positions = (
        _random_position_near(rng, center, 0.0004)
        for center in TOWN_CENTERS
        for _ in range(25)
    )
    geoms += [
        polygon(square(longitude, latitude, rng.uniform(0.00004, 0.00009)))
        for latitude, longitude in positions
    ]
    scores = (
        EDGE_CASE_NUMBERS
        + [0.6, 0.74, 0.83, 0.94] * 3
        + [round(rng.uniform(0.45, 1), 3) for _ in range(60)]
    )
    documents = EDGE_CASE_DOCUMENTS + [
        f'{{"model": "é", "score": {{"value": {score}}}}}' for score in scores
    ]
    return [
        (
            n,
            rng.choice([None, *range(120)]),
            rng.choice([None, 1, 1, 1, 2, 3, 100 + n]),
            geom,
            documents[n % len(documents)],
            _random_timestamp(rng),
        )
        for n, geom in zip(rng.sample(range(-50, 5000), len(geoms)), geoms)
    ]


def zone_shapes():
    rows = []
    for gid, _, geom in zones()[:12]:
        depth = {"Point": 3, "Polygon": 1, "MultiPolygon": 0}[geom["type"]]
        coordinates = geom["coordinates"]
        for _ in range(depth):
            coordinates = coordinates[0]
        rows.append(
            (
                gid,
                json.dumps(
                    {"coordinates": coordinates, "type": geom["type"]},
                    indent=gid % 2 or None,
                ),
            )
        )
    rings_json = json.dumps([box(0, 0, 4)])
    invalid_geojson = [
        None,
        "",
        "  ",
        "null",
        "[]",
        '"Polygon"',
        "{}",
        rows[0][1][:40],
        rows[0][1] + "}",
        "__import__('os')",
    ]
    invalid_geojson += [
        f'{{"type": {geom_type}, "coordinates": {rings_json}}}'
        for geom_type in ('"MultiPolygon"', '"Point"', '"polygon"', "7", "null")
    ]
    invalid_geojson += [
        f'{{"type": "Polygon", "coordinates": {coordinates}}}'
        for coordinates in (
            "[]",
            "[[]]",
            "null",
            json.dumps(rings_json),
            json.dumps([box(0, 0, 4)[:-1]]),
            '[[["1", "2"]]]',
        )
    ]
    invalid_geojson += [
        '{"type": "Point"}',
        '{"type": "Point", "coordinates": [1, 2, 3]}',
        '{"type": "Point", "coordinates": [1, 91]}',
    ]
    invalid_geojson += [
        '{"type": "Point", "coordinates": ["1", "2"]}',
        '{"type": "Point", "coordinates": [true, 2]}',
        f"[{rows[1][1]}]",
    ]
    extra_rows = [rows[0], (2, rows[2][1]), (None, rows[0][1]), (999, rows[0][1])]
    return [*rows[:5], *rows[7:], *extra_rows, *((6, text) for text in invalid_geojson)]


def zone_files():
    return [
        ("1_37001.csv", f"{HEADER}\n1,37001,0.8,1,2,3,4,5\n"),
        (
            "01_37001.csv",
            f"{HEADER}\r\n1,37001,7e-1,5,4,3,2,1\r\n1,37001,0.5,0,0,0,0,0",
        ),
        ("2_37002.csv", f"{HEADER}\n"),
        ("2_99999.csv", f"{HEADER}\n2,37002,-1,3,0,0,0,0\n\n"),
        ("3_37003.csv", ""),
        ("4_601.csv", f"{HEADER}\n4,601,0.75,0,1,1,0,0"),
        ("6_37004.csv", f"{HEADER}\n6,37004,.5,1,0,0,0,0\n"),
        ("7_74001.csv", f"{HEADER}\n7,74001,0.5,1,0,0,0,0\n"),
        ("9_74003.csv", f"{HEADER}\n9,74003,,0,0,0,0,0\n"),
        ("10_74004.csv", f"{HEADER}\n10,740"),
        ("11_740.csv", HEADER[:20]),
        ("13_41001.csv", HEADER),
        (
            "14_55000.csv",
            f'{HEADER}\n14,55000,NaN,1,1,1,1,1\n14,55000,1e999,1,1,1,1,1\n"14",55000,1,1,1,1,1,1\n',
        ),
        (
            "15_55001.csv",
            f"{HEADER}\n15,55001,1,{2**63},0,0,0,0\n15,55001,1,-1,0,0,0,0\n15,55001, 1,1,0,0,0,0\n",
        ),
        (
            "16_55002.csv",
            f"{HEADER}\n12,123456,0.9,0,0,0,7,0\n16,55002,1,1,1,1,1,1,1\n16,55002,1,1,1,1,1,1\r",
        ),
        ("999_37999.csv", f"{HEADER}\n999,37999,0.6,0,1,0,0,0\n"),
        ("998_37998.csv", ""),
        *(
            (file_name, f"{HEADER}\n5,602,0.5,1,0,0,0,0\n")
            for file_name in (
                "5_602.csv.tmp",
                "5_602.CSV",
                "notes.txt",
                ".5_602.csv",
                "5_602.csv\n",
            )
        ),
        (f"{'0' * 18}5_602.csv", ""),
    ]


def unit_scores(rng):
    carriers = ["large"] * 5 + ["Large", "two words ", "007", "a/b=c%2F [é]*"]
    rows = [
        (
            rng.choice([None, *range(400)]),
            rng.choice(carriers),
            *_random_position(rng),
            rng.choice([None, -1, 9, *range(5), *range(5)]),
            _random_timestamp(rng),
        )
        for _ in range(1500)
    ]
    rows += [(n, "one_bin", *TOWN_CENTERS[0], 3, None) for n in range(12)] + [
        (1, "no_bin", *TOWN_CENTERS[0], None, None),
        (None, "", 1.0, 1.0, 2, None),
    ]
    rows += [
        (n, "tie", *TOWN_CENTERS[1], int(n >= 23) * 4, None) for n in range(40)
    ] + [(1, "large", -0.0, 0.0, 1, None)]
    rows += [
        (7, "ends", latitude, longitude, 1, None)
        for latitude in (85.0511, -85.0511, 90.0)
        for longitude in (180.0, -180.0)
    ]
    return rows + rng.sample(rows, 80)


def point_lines(rng):
    headers = [
        "property_id,latitude,longitude",
        ',area_malady, longitude ,"latitude",property_id',
        "remark,latitude,longitude,property_id,area_malady",
    ]
    export_dirs = ["all_tarp_area"] * 3 + [
        "tarp_area",
        "all_rust é_area",
        "hail_area",
        "all_all_x_area",
        "all_x_area",
        "all_area",
        "all__area",
        "other",
    ]
    lines_by_path = {}
    for n, export_dir in enumerate(export_dirs):
        header = headers[n % len(headers)]
        lines = lines_by_path[f"{export_dir}/{n}.csv"] = [header]
        for _ in range(150 if export_dir.startswith("all_") else 50):
            latitude, longitude = (
                (
                    ""
                    if value is None
                    else rng.choice(["{}", '"{}"', " {} ", "{:e}"]).format(value)
                )
                for value in _random_position(rng)
            )
            values = {
                "property_id": rng.choice(
                    [
                        "",
                        "pending",
                        "1.5",
                        str(2**63),
                        "-4",
                        ' "12" ',
                        *map(str, range(30)),
                    ]
                ),
                "area_malady": rng.choice(["", "0.0", "12.5", "NaN", "1e999", "big"]),
                "remark": rng.choice(
                    [
                        "",
                        "屋根",
                        '"gate locked, seen from road"',
                        '"a ""barn"""',
                        '5" pipe',
                        f'"{"x, " * 3000}"',
                    ]
                ),
            }
            values |= {"latitude": latitude, "longitude": longitude, "": "7"}
            lines.append(
                ",".join(values[column.strip(' "')] for column in header.split(","))
            )
        lines += [
            header,
            "",
            "   ",
            lines[1],
            lines[2] + ",0",
            "1,2",
            '"open,40,-96,1,1',
            '1,40,"-96""',
        ]
    lines_by_path["flat.csv"] = [headers[0], ",10.0,10.0"]
    lines_by_path["other/twice.csv"] = [
        "property_id,latitude,latitude,longitude",
        "1,1,1,1",
    ]
    lines_by_path["other/cased.csv"] = ["Property_id,latitude,longitude", "1,1,1"]
    lines_by_path["other/headless.csv"] = ["", headers[0], "1,1,1"]
    lines_by_path["empty/header.csv"] = [headers[0]]
    return [
        (path, n, line)
        for path, lines in lines_by_path.items()
        for n, line in enumerate(lines, start=1)
    ]


def hex_tallies(rng):
    # Seed cells: a town center, an H3 pentagon and a cell on the antimeridian.
    cells = {
        hexes.hex_of(*TOWN_CENTERS[0]),
        "860800007ffffff",
        hexes.hex_of(52.0, 180.0),
    }
    for _ in range(3):
        cells |= {neighbor for cell in cells for neighbor in hexes.neighbours(cell)}
    invalid_cells = [
        "",
        "nonsense",
        "85283473fffffff",
        "86283472FFFFFFF",
        "86283473fffffff",
        "86080000fffffff",
        "86f600007ffffff",
    ]
    rows = []
    for malady in ("tarp", "Tarp", "grêle/2"):
        for cell in sorted(cells) + invalid_cells:
            total = rng.choice([0, 3, 10, 11, 16, 40, 40, 400, 2_000_000])
            rows += [(cell, malady, True, total)] * (rng.random() < 0.9)
            rows += [
                (
                    cell,
                    malady,
                    False,
                    int(total * rng.choice([0, 0.125, 0.25, 0.575, 0.625, 1.5])),
                )
            ] * (rng.random() < 0.8)
    constant_rate_rows = [
        (cell, "flat", is_total, 30 if is_total else 3)
        for cell in sorted(cells)[:9]
        for is_total in (True, False)
    ]
    return [
        *rows,
        *constant_rate_rows,
        (min(cells), "single", True, 20),
        (min(cells), "unchecked", False, 20),
    ]


def gtu(rng):
    return [
        (n, rng.choice([None, *range(140)]), *_random_position(rng)) for n in range(260)
    ]


def annotation(rng):
    key_by_classifier = {
        1: "area_tarp",
        2: "area_tarp",
        3: "area.grêle x",
        4: "area_rust",
        9: "area_tarp",
        10: "area_none",
    }
    rows = []
    for _ in range(2600):
        classifier_id = rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9, 10, None])
        key = json.dumps(
            key_by_classifier.get(classifier_id, "area_tarp"),
            ensure_ascii=rng.random() < 0.5,
        )
        document = f'{{"area_roof": 100, {key}: {rng.choice([0, 0, 0, 12.5, 3, rng.choice(EDGE_CASE_NUMBERS)])}}}'
        malformed_documents = [
            None,
            "{}",
            document[:-1],
            document + ",",
            document.upper(),
            f'{{"draft": {document}}}',
            f"[{document}]",
        ]
        malformed_documents += [
            f"{document[:-1]}, {key}: 7}}",
            f"{document[:-1]}, {key}: null}}",
        ]
        large_document = f'{document[:-1]}, "mask": "{"🏠 " * 9000}"}} '
        text = rng.choices(
            [document, rng.choice(malformed_documents), large_document], [300, 30, 1]
        )[0]
        rows.append(
            (
                rng.choice([None, 999, 5, 5, 5, *rng.sample(range(260), 30)]),
                classifier_id,
                text,
                _random_timestamp(rng),
            )
        )
    return [(n, *row) for n, row in enumerate(rows + rng.sample(rows, 150))]


def generate_all_tables(seed=0):
    rng = random.Random(seed)
    return {
        "zones": zones(),
        "footprints": footprints(rng),
        "zone_shapes": zone_shapes(),
        "zone_files": zone_files(),
        "unit_scores": unit_scores(rng),
        "point_lines": point_lines(rng),
        "hex_tallies": hex_tallies(rng),
        "gtu": gtu(rng),
        "annotation": annotation(rng),
        "auto_ingest_predict": [
            (1, 11),
            (1, 11),
            (2, 12),
            (3, 13),
            (3, 5),
            (4, 17),
            (4, 14),
            (5, 15),
            (5, 17),
            (6, 16),
            (7, None),
            (None, 11),
            (9, 11),
            (10, 18),
        ],
        "annotation_type": list(
            enumerate(
                [
                    "label_tarp",
                    "model_tarp",
                    "dégâ🏠_hail",
                    "label_rust",
                    "label_Tarp",
                    None,
                    "label_rust",
                    "misc",
                ],
                start=11,
            )
        ),
        "defect_keys": [
            ("tarp", "area_tarp"),
            ("hail", "area.grêle x"),
            ("rust", "area_rust"),
            ("", "area_none"),
            ("moss", "area_moss"),
        ],
    }
