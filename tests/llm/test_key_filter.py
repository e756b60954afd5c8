"""The filter that keeps rows without a partner out of a join."""

from creditwh.llm import key_filter


def test_no_row_with_a_partner_is_missed(spark):
    rows = spark.range(0, 20_000).selectExpr("IF(id % 1000 = 7, NULL, id) AS id", "id AS bits")
    keys = spark.range(0, 40_000, 13)
    perhaps, others = (set(part.toPandas()["bits"]) for part in key_filter.split_by_keys(rows, keys, "id"))
    wanted = {n for n in range(0, 20_000, 13) if n % 1000 != 7}
    assert wanted <= perhaps and len(perhaps) < len(wanted) + 20
    assert not perhaps & others and len(perhaps) + len(others) == 20_000


def test_no_keys_match_nothing(spark):
    perhaps, others = key_filter.split_by_keys(spark.range(5), spark.range(0), "id")
    assert perhaps.count() == 0 and others.count() == 5
