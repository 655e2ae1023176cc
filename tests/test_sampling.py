"""Test exact sampling against a sort-based reference implementation."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tillhouse.operators import sampling
from tillhouse.schemas import LONG, TEXT, schema_of
from tillhouse.sources.inputs import create_inline_table

SCHEMA = schema_of(sale_id=LONG, note=TEXT)


@pytest.mark.parametrize(
    ("ids", "fraction"),
    [
        pytest.param(range(25), 0.1, id="a half goes down to even"),
        pytest.param(range(35), 0.1, id="a half goes up to even"),
        pytest.param(range(4), 0.1, id="nothing"),
        pytest.param(range(-3, 4), 1.0, id="everything"),
        pytest.param(range(30_000), 0.1, id="several passes"),
        pytest.param(
            [*range(2_000), *[7] * 3_000], 0.1, id="many copies beyond the cut"
        ),
        pytest.param([*range(2_000), *[7] * 3_000], 0.5, id="many copies at the cut"),
    ],
)
def test_sample_matches_first_rows_in_hash_order(spark, ids, fraction):
    rows = [(sale_id, None if sale_id % 2 else "even") for sale_id in ids]
    sorted_rows = sorted(
        rows, key=lambda row: hashlib.md5(f"42:{row[0]}".encode()).hexdigest()
    )
    sample_df = sampling.exact_sample(
        create_inline_table(spark, rows, SCHEMA).repartition(3), fraction=fraction
    )
    assert_same_rows(
        sample_df, sorted_rows[: round(Fraction(str(fraction)) * len(rows))]
    )


def test_hash_ties_are_broken_by_key(spark, monkeypatch):
    monkeypatch.setattr(sampling, "sample_digest", lambda key, seed: lit("0" * 32))
    assert_same_rows(sampling.exact_sample(spark.range(30), "id"), [(0,), (1,), (2,)])


def test_fraction_above_one_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.exact_sample(spark.range(3), "id", 1.5)
