"""Check that each job with a companion ``.sql`` file returns the same result as that query."""

from pathlib import Path

import pytest

import pixelframe
from pixelframe.catalog import get_table_jobs
from tests.support.compare import assert_rows_equal

SQL_FILES = sorted(Path(pixelframe.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data, statement):
    columns, expected = data.sql(statement.read_text(encoding="utf-8"))
    result = get_table_jobs()[statement.stem](spark, data.path)
    assert result.columns == columns
    assert_rows_equal(result, expected)
