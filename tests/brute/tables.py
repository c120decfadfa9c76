"""Lazily load a folder of Parquet input tables as lists of rows."""

from types import SimpleNamespace

import pyarrow.parquet as pq


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows
