"""Each job against its independently written DuckDB reference SQL."""

from __future__ import annotations

import pytest

from doclabel.plans import  reference_sql, stored_jobs
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_quarantined_lines_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = stored_jobs.quarantine_count_lines(spark, folder).select("file_path", "line_no", "line")
    assert_same_rows(got, duck_rows(folder, reference_sql.QUARANTINED_LINES_SQL))
