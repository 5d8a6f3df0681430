"""Every job with a plain-SQL statement of its result matches it exactly on
the smallest table set and on the odd-row copy (nulls, repeats, dirty
keys)."""

from __future__ import annotations

import os

import pytest

from forecourt import jobs
from forecourt.plans.reference_sql import BY_NAME
from tests.conftest import data_root, duck_for, duck_rows, spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_NAME))
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    ours = getattr(jobs, name)(spark, folder)
    con = duck_for(folder)
    expected = duck_rows(con, BY_NAME[name])
    got = spark_rows(ours)
    assert len(got) == len(expected)
    assert got == expected
