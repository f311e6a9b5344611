"""Load a dataset directory into memory and decode it without Spark."""

from functools import cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from pixelframe.sources.tables import SCHEMAS
from tests.support import plain


class Row(dict):
    __getattr__ = dict.__getitem__


class DataSet:
    def __init__(self, path):
        self.path = path

    def table(self, name):
        return [
            Row(row) for row in pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        ]

    def sql(self, query):
        """Run a DuckDB query against the tables and return the column names and rows."""
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()

    @cached_property
    def files(self):
        rows = self.table("batch_files")
        for row in rows:
            row["status"], row["images"] = plain.read_batch(row.file_data)
        return rows

    @cached_property
    def batch_images(self):
        return [
            Row(
                file_id=f.file_id,
                file_path=f.file_path,
                pos=pos,
                label=label,
                picture=image,
            )
            for f in self.files
            for pos, (image, label) in enumerate(f.images)
        ]

    @cached_property
    def raw(self):
        rows = self.table("planar_images")
        for row in rows:
            row["picture"] = plain.decode_planar(
                row.pixels, row.height, row.width, row.channels
            )
        return rows

    @cached_property
    def examples(self):
        labelled = [row for row in self.raw if row.label in range(10)]
        return [row for row in labelled if plain.shape(row.picture) == (32, 32, 3)]

    @cached_property
    def gray_examples(self):
        """The examples as a grayscale feature matrix and a label vector."""
        matrix = np.array(
            [plain.extract_model_features(row.picture, "gray") for row in self.examples]
        )
        return matrix.reshape(-1, 1024), np.array([row.label for row in self.examples])

    @cached_property
    def uploads(self):
        rows = self.table("png_images")
        decoded = {
            data: plain.read_png(data) for data in {row.image_data for row in rows}
        }
        for row in rows:
            row["status"], row["picture"] = decoded[row.image_data]
        return rows

    @cached_property
    def distinct_uploads(self):
        return list({row.image_id: row for row in self.uploads}.values())

    @cached_property
    def forests(self):
        nodes = self.table("forest_nodes")
        names = {node.model_name for node in nodes}
        return {
            n: plain.Forest([node for node in nodes if node.model_name == n])
            for n in names
        }
