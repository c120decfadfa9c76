"""Reference implementations of the jobs that process annotations and precomputed hexagon counts."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np

from tests.brute import hexes
from tests.brute.geometry import valid_position


def count_defects_per_cell(tables):
    """Return (malady, hex, total, positives) for every cell that has a total."""
    positives = {
        (row.malady, row.hex): row.count
        for row in tables.hex_tallies
        if not row.is_total
    }
    return [
        (row.malady, row.hex, row.count, positives.get((row.malady, row.hex), 0))
        for row in tables.hex_tallies
        if row.is_total
    ]


def _valid_cells(tables):
    return [cell for cell in count_defects_per_cell(tables) if hexes.is_hex(cell[1])]


def location_hex_index(tables):
    return [
        (
            gtu.id,
            gtu.property_id,
            *(
                (
                    hexes.hex_of(gtu.latitude, gtu.longitude, resolution)
                    if is_valid
                    else None
                )
                for resolution in (5, 6, 9)
            ),
        )
        for gtu in tables.gtu
        for is_valid in [valid_position(gtu.latitude, gtu.longitude)]
    ]


def classifier_defect_lookup(tables):
    type_names = {row.id: row.name for row in tables.annotation_type}
    data_keys = {row.malady: row.data_key for row in tables.defect_keys}
    rows = []
    for classifier_id, n_annotations in Counter(
        annotation.vision_classifier_id
        for annotation in tables.annotation
        if annotation.vision_classifier_id is not None
    ).items():
        type_ids = (
            row.annotation_type_id
            for row in tables.auto_ingest_predict
            if row.vision_classifier_id == classifier_id
        )
        min_type_id = min(
            (type_id for type_id in type_ids if type_id in type_names), default=None
        )
        malady = (
            None if type_names.get(min_type_id) is None else type_names[min_type_id][6:]
        )
        rows.append(
            (classifier_id, min_type_id, malady, data_keys.get(malady), n_annotations)
        )
    return rows
