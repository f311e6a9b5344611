"""Test the batch file ingestion jobs against the reference reader."""

import pytest

from pixelframe.plans.modelling.classification import classify_gray_batches
from pixelframe.plans.preparation import ingest
from tests.support import plain
from tests.support.compare import assert_rows_equal, group_rows


def compute_decoded_md5(png_bytes):
    return plain.compute_md5(plain.read_png(png_bytes)[1])


def test_scan_image_batches(spark, data):
    expected = []
    for file in data.files:
        n_labelled = sum(label in range(10) for _, label in file.images)
        stats = (
            len(file.images),
            n_labelled,
            sum(plain.total(image) for image, _ in file.images),
        )
        expected_stats = stats if file.status == "ok" else (None,) * 3
        expected.append((file.file_id, file.file_path, file.status, *expected_stats))
    assert_rows_equal(ingest.scan_image_batches(spark, data.path), expected)


def test_explode_batches(spark, data):
    expected = [
        (
            r.file_id,
            r.pos,
            r.file_path,
            r.label,
            plain.compute_md5(r.picture.transpose(2, 0, 1)),
        )
        for r in data.batch_images
    ]
    assert_rows_equal(ingest.explode_batches(spark, data.path), expected)


def test_ingest_image_table(spark, data):
    actual = [
        (r.file_id, r.pos, r.label, compute_decoded_md5(r.image_data), r.pixel_md5)
        for r in ingest.ingest_image_table(spark, data.path).collect()
    ]
    expected = [
        (r.file_id, r.pos, r.label, *[plain.compute_md5(r.picture)] * 2)
        for r in data.batch_images
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    "job, table", [(ingest.ingest_image_table, "."), (classify_gray_batches, "records")]
)
def test_invalid_files_are_quarantined_with_path_and_error(
    spark, awkward, output, job, table
):
    job(spark, awkward.path, output)
    quarantined_rows = spark.read.parquet(f"{output}/{table}/part=quarantine").collect()
    rejected_files = [file for file in awkward.files if file.status != "ok"]
    assert_rows_equal(
        [(row.file_path, row.outcome.status) for row in quarantined_rows],
        [(file.file_path, file.status) for file in rejected_files],
    )
    assert "1 labels for 2 images" in {row.outcome.fault for row in quarantined_rows}


def test_project_labelled_images(spark, data):
    result_df = ingest.project_labelled_images(spark, data.path)
    assert result_df.dtypes == [("image_data", "binary"), ("label", "bigint")]
    actual = [
        (compute_decoded_md5(png_bytes), label)
        for png_bytes, label in result_df.collect()
    ]
    assert_rows_equal(
        actual, [(plain.compute_md5(r.picture), r.label) for r in data.batch_images]
    )


def test_union_batches(spark, data):
    expected = [
        (r.file_id, r.pos, r.label, plain.compute_md5(r.picture))
        for r in data.batch_images
    ]
    assert_rows_equal(ingest.union_batches(spark, data.path), expected)


def test_build_gray_feature_table(spark, data):
    expected = [
        (
            r.file_id,
            r.pos,
            r.label,
            plain.compute_md5(gray),
            *plain.compute_feature_digest(gray),
        )
        for r in data.batch_images
        for gray in [plain.to_grayscale(r.picture)]
    ]
    assert_rows_equal(ingest.build_gray_feature_table(spark, data.path), expected)


def test_feature_table_contains_colour_png_and_gray_features(spark, awkward, output):
    ingest.build_gray_feature_table(spark, awkward.path, output)
    features_df = spark.read.parquet(f"{output}/part=images")
    assert dict(features_df.dtypes)["features"] == "vector"
    assert_rows_equal(
        [
            (
                r.file_id,
                r.pos,
                compute_decoded_md5(r.image_data),
                r.features.toArray().tolist(),
            )
            for r in features_df.collect()
        ],
        [
            (
                r.file_id,
                r.pos,
                plain.compute_md5(r.picture),
                plain.features(plain.to_grayscale(r.picture)).tolist(),
            )
            for r in awkward.batch_images
        ],
    )


def test_union_image_tables(spark, data):
    sources = [("batch", r.file_id, r.pos, r) for r in data.batch_images]
    sources += [("planar", r.image_id, 0, r) for r in data.raw]
    sources += [("png", r.image_id, 0, r) for r in data.uploads]
    expected = [
        (*key, r.label, *r.picture.shape, plain.compute_md5(r.picture))
        for *key, r in sources
        if r.picture is not None
    ]
    assert_rows_equal(ingest.union_image_tables(spark, data.path), expected)


def test_resume_batch_ingest(spark, data):
    actual = ingest.resume_batch_ingest(spark, data.path).collect()
    expected = [
        (
            file.file_id,
            "loaded" if file.status == "ok" else "rejected",
            len(file.images),
            sum(plain.total(image) for image, _ in file.images),
        )
        for file in data.files
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert {row.run_no for row in actual} == set([1, 2][: len(expected)])


def test_upsert_redelivered_batches(spark, data):
    versions_by_path = group_rows(
        (f for f in data.files if f.status == "ok"), lambda f: f.file_path
    )
    latest_files = [
        max(files, key=lambda f: (f.modified_at, f.file_id))
        for files in versions_by_path.values()
    ]
    expected = [
        (file.file_path, pos, file.file_id, label, plain.compute_md5(image))
        for file in latest_files
        for pos, (image, label) in enumerate(file.images)
    ]
    assert_rows_equal(ingest.upsert_redelivered_batches(spark, data.path), expected)
