import pytest

from tallyworks.llm.screening import approx_is_in


@pytest.mark.parametrize("key", ["id", "unhex(md5(string(id)))"])
def test_no_false_negatives_and_low_false_positive_rate(spark, key):
    predicate = approx_is_in(spark.range(0, 50_000, 10).selectExpr(key), key)
    matched_ids = [row.id for row in spark.range(50_000).where(predicate).collect()]
    assert set(matched_ids) >= set(range(0, 50_000, 10))
    assert len(matched_ids) - 5_000 < 0.04 * 45_000


def test_saturated_bitmap_has_no_false_negatives(spark):
    predicate = approx_is_in(spark.range(100_000), "id", max_bytes=8_192)
    assert spark.range(100_000).where(predicate).count() == 100_000


def test_null_key_matches_and_empty_key_set_matches_nothing(spark):
    df = spark.createDataFrame([(None,), (1,)], "id long")
    assert df.where(approx_is_in(df.where("id IS NULL"), "id")).collect() == [(None,)]
    assert df.where(~approx_is_in(df.where("false"), "id")).count() == 2
