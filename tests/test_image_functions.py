"""Test the image column functions on an image small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from pixelframe.functions import features, images
from pixelframe.functions.sql import SQL_FUNCTIONS, register_sql_functions
from pixelframe.functions.stacks import luma
from pixelframe.operators.image_tables import (
    append_gray_features,
    as_labelled_images,
    union_all,
)
from pixelframe.sources.tables import literal_table
from tests.support import made_up, plain
from tests.support.compare import get_query_plan

# Top row: red, green, blue. Bottom row: white, black, dark blue. Green detects truncation of the
# gray value, and dark blue detects the use of decimal instead of fixed-point luma weights.
PLANAR = [255, 0, 0, 255, 0, 0] + [0, 255, 0, 255, 0, 0] + [0, 0, 255, 255, 0, 250]
INTERLEAVED = [255, 0, 0, 0, 255, 0, 0, 0, 255, 255, 255, 255, 0, 0, 0, 0, 0, 250]
GRAY = [76, 150, 29, 255, 0, 28]


@pytest.fixture
def raw(spark):
    schema = "height int, width int, channels int, pixels binary"
    return literal_table(spark, [(2, 3, 3, bytes(PLANAR))], schema)


def create_files_df(spark, *contents):
    return literal_table(
        spark, [(content,) for content in contents], "image_data binary"
    ).coalesce(1)


@pytest.mark.parametrize(
    "form", [lambda image: image, images.to_image, images.encode_png]
)
def test_results_match_across_image_representations(raw, form):
    df = raw.select(form(images.planar_to_image()).alias("image"))
    image, gray, samples, rgb_vector, gray_vector = df.select(
        images.to_image("image"),
        images.to_gray(images.to_gray("image")),
        features.flat_samples("image"),
        features.feature_vector("image"),
        features.gray_vector("image"),
    ).collect()[0]
    assert tuple(image) == (2, 3, 3, bytes(INTERLEAVED))
    assert tuple(gray) == (2, 3, 1, bytes(GRAY))
    assert samples == INTERLEAVED
    assert isinstance(rgb_vector, DenseVector) and isinstance(gray_vector, DenseVector)
    assert list(rgb_vector) == [sample / 255 for sample in INTERLEAVED]
    assert list(gray_vector) == [sample / 255 for sample in GRAY]


def test_luma_matches_reference_for_all_colours():
    colours = np.indices((256, 256, 256), np.uint8).transpose(1, 2, 3, 0)
    for plane in colours:
        np.testing.assert_array_equal(luma(plane[None])[0], plain.to_grayscale(plane))


def test_nested_udfs_run_in_one_python_stage(raw):
    nested_expr = features.feature_vector(
        images.to_gray(images.encode_png(images.planar_to_image()))
    )
    assert get_query_plan(raw.select(nested_expr)).count("ArrowEvalPython") == 1


def test_spark_image_source_reads_encoded_png(spark, raw, tmp_path):
    png_bytes = raw.select(images.encode_png(images.planar_to_image())).collect()[0][0]
    (tmp_path / "picture.png").write_bytes(png_bytes)
    image = spark.read.format("image").load(str(tmp_path)).first().image
    bgr_pixels = np.frombuffer(image.data, np.uint8).reshape(
        image.height, image.width, 3
    )
    assert bgr_pixels[..., ::-1].ravel().tolist() == INTERLEAVED


def test_strict_decoding_propagates_null_and_raises_on_corrupt_png(spark):
    valid_png = plain.write_png(np.zeros((1, 1, 1), np.uint8))
    decoded = (
        create_files_df(spark, valid_png, None)
        .select(images.decode_png("image_data"))
        .collect()
    )
    assert [row[0] and row[0].pixels for row in decoded] == [b"\0", None]
    # The second file is deliberately truncated.
    with pytest.raises(PythonException, match="corrupt PNG"):
        create_files_df(spark, valid_png, valid_png[:-1]).select(
            images.decode_png("image_data")
        ).collect()


def test_map_image_allows_in_place_mutation_and_shape_changes(spark):
    def darken_and_crop(image):
        image //= 2
        return image[:1, :, 0]

    rng = np.random.default_rng(0)
    input_images = [
        made_up.picture(rng, shape=shape) for shape in made_up.EDGE_CASE_SHAPES
    ]
    df = create_files_df(spark, *map(plain.write_png, input_images), None)
    mapped = df.select(images.map_image("image_data", darken_and_crop)).collect()
    expected = [
        (1, image.shape[1], 1, (image[0, :, 0] // 2).tobytes())
        for image in input_images
    ]
    assert [row[0] and tuple(row[0]) for row in mapped] == [*expected, None]


def test_map_image_rejects_non_uint8_result(raw):
    with pytest.raises(PythonException, match="must return a uint8 array"):
        raw.select(
            images.map_image(images.planar_to_image(), lambda image: image / 2)
        ).collect()


def test_extract_vector_supports_variable_lengths(spark):
    input_images = [np.full((1, 2, 1), intensity, np.uint8) for intensity in (0, 3)]
    df = create_files_df(spark, *map(plain.write_png, input_images), b"")
    vector = features.extract_vector("image_data", lambda image: range(image.max()))
    assert [row[0] for row in df.select(features.dense_values(vector)).collect()] == [
        [],
        [0.0, 1.0, 2.0],
        None,
    ]


@pytest.fixture(params=["false", "true"], ids=["32-bit offsets", "64-bit offsets"])
def either_arrow_layout(spark, request):
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")


def test_append_gray_features_preserves_rows_and_columns(spark, either_arrow_layout):
    png_bytes = plain.write_png(np.array(INTERLEAVED, np.uint8).reshape(2, 3, 3))
    df = create_files_df(spark, png_bytes, None).withColumn("note", F.lit("kept"))
    valid_row, null_row = append_gray_features(df).collect()
    assert (valid_row.image_data, valid_row.note) == (png_bytes, "kept")
    assert plain.read_png(valid_row.grayscale_data)[1].ravel().tolist() == GRAY
    assert list(valid_row.features) == [sample / 255 for sample in GRAY]
    assert tuple(null_row) == (None, "kept", None, None)


def test_registered_functions_are_callable_from_sql(spark, raw):
    register_sql_functions(spark)
    df = create_files_df(
        spark, raw.select(images.encode_png(images.planar_to_image())).collect()[0][0]
    )
    select_list = ", ".join(f"{name}(image_data) AS {name}" for name in SQL_FUNCTIONS)
    row = spark.sql(f"SELECT {select_list} FROM {{table}}", table=df).collect()[0]
    assert None not in row
    assert (row.flat_samples, row.to_gray.pixels) == (INTERLEAVED, bytes(GRAY))


def test_as_labelled_images_renames_and_casts_positional_columns(spark):
    df = as_labelled_images(literal_table(spark, [(b"x", 3)], "_1 binary, _2 int"))
    assert df.dtypes == [("image_data", "binary"), ("label", "bigint")]
    assert df.collect() == [(b"x", 3)]


def test_union_all_preserves_duplicates(spark):
    df = literal_table(spark, [(1, 2)], "a int, b int")
    reordered_df = df.select("b", "a")
    assert union_all([df, df, reordered_df]).collect() == [(1, 2)] * 3
    assert union_all([df, reordered_df], by_name=False).collect() == [(1, 2), (2, 1)]
    with pytest.raises(ValueError, match="no tables"):
        union_all([])
