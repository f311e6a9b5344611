"""Test the CLI on a directory of batch files with ordinary file names."""

import numpy as np
import pytest

from pixelframe.catalog import get_table_jobs
from pixelframe.cli import main
from tests.support import made_up


@pytest.fixture
def batch_folder(tmp_path):
    rng = np.random.default_rng(0)
    batch_dir = tmp_path / "batches"
    batch_dir.mkdir()
    for batch_no in range(3):
        (batch_dir / f"batch_{batch_no}").write_bytes(
            made_up.make_batch_file(rng, [0, 4, 9] * 20)
        )
    (batch_dir / "notes.txt").write_text("not a batch file")
    return str(batch_dir)


def test_classify_reports_accuracy_and_rejected_files(
    spark, batch_folder, output, capsys
):
    main(["classify", batch_folder, "--output", output])
    (report,) = spark.read.parquet(f"{output}/report").collect()
    assert (report.n_images, report.n_rejected_files) == (180, 1)
    assert report.accuracy > 0.9
    assert report.report in capsys.readouterr().out


def test_ingest_accepts_glob_patterns(spark, batch_folder, output):
    main(["ingest", f"{batch_folder}/batch_[01]", "--output", output])
    images_df = spark.read.parquet(f"{output}/part=images")
    assert dict(images_df.groupBy("file_path").count().collect()) == {
        "batch_0": 60,
        "batch_1": 60,
    }


def test_run_writes_result_and_job_tables(spark, awkward, output):
    main(["run", "accuracy_report", awkward.path, "--output", output])
    rows = spark.read.parquet(f"{output}/result").dropna().collect()
    lines = {row.value for row in spark.read.text(f"{output}/stored/report").collect()}
    assert lines == {f"{row.scenario_name}\t{row.report}" for row in rows} != set()


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_table_jobs())


def test_classify_requires_input_paths():
    with pytest.raises(SystemExit):
        main(["classify"])


def test_invalid_paths_exit_with_one_line_error(spark, batch_folder):
    with pytest.raises(SystemExit, match="^pixelframe: no file or folder matches"):
        main(["classify", f"{batch_folder}/nowhere"])
    with pytest.raises(SystemExit, match="exists already; name a new folder$"):
        main(["ingest", batch_folder, "--output", batch_folder])
