"""Tests for the Spark configuration that a streaming query captures at startup."""

from pixelframe.streaming.appends import BatchFileIngest

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_ingest_limits_arrow_batch_size_in_stream_session_only(spark, tmp_path, output):
    query = BatchFileIngest(spark, str(tmp_path / "inbox"), output).catch_up()
    assert (
        query._jsq.streamingQuery()
        .sparkSessionForStream()
        .conf()
        .get(MAX_BATCH_BYTES_KEY)
        == "2m"
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
