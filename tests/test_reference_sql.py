"""Every query with a reference statement returns exactly its rows, on clean and on odd tables."""

from __future__ import annotations

import pytest

from quire.plans import jobs
from quire.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, REFERENCE_SQL[name])
