"""Samples of stated size from tables of any length."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.llm.corpus import in_sample, refuse_empty


@pytest.mark.parametrize("rows, least, most", [(10**12, 0, 0), (200_000, 700, 1300), (500, 200_000, 200_000), (0, 200_000, 200_000)])
def test_share_follows_the_length_and_never_rounds_to_nothing(spark, rows, least, most):
    chosen = spark.range(200_000).where(in_sample(F.xxhash64("id"), 1000, rows)).count()
    assert least <= chosen <= most
    smallest = spark.createDataFrame([(0,), (2**32,), (-1,)], "hash long")
    assert smallest.where(in_sample(F.col("hash"), 1000, 10**12)).count() == 2


def test_an_empty_sample_of_a_long_table_is_refused():
    with pytest.raises(ValueError, match="labels"):
        refuse_empty([], 10, 11, "labels")
    refuse_empty([], 10, 10, "labels")
    refuse_empty([1], 10, 11, "labels")
