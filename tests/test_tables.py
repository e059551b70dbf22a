"""Tests that a data folder reads tables the same way regardless of their size."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans.cleaning import normalize_company_names
from tests.support import get_physical_plan


@pytest.mark.parametrize("rows", [10, 6000])
def test_table_read_does_not_shuffle_regardless_of_size(spark, tmp_path, rows):
    rng = random.Random(6)
    table = pa.table(
        {
            "arrival_no": range(rows),
            "description": [rng.randbytes(500).hex() for _ in range(rows)],
        }
    )
    pq.write_table(table, tmp_path / "raw_events.parquet")
    assert "Exchange" not in get_physical_plan(
        normalize_company_names(spark, str(tmp_path))
    )
