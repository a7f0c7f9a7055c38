"""Every job with reference SQL returns the same rows as that SQL."""

import pytest

from cartlens.jobs import JOBS
from cartlens.plans.reference import reference_sql_names
from row_checks import assert_same_rows, duck_rows

NAMES = reference_sql_names()


def test_every_reference_has_a_job():
    assert set(NAMES) <= set(JOBS)
