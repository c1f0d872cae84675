"""Joins against a written side give the same rows whichever way Spark joins them."""

from policyflow.operators.joins import join_checked


def test_join_paths_agree(spark):
    big = spark.range(0, 5000).selectExpr("id % 50 AS k", "id AS v")
    small = spark.range(0, 40).selectExpr("id AS k", "id * 10 AS w")
    broadcast = join_checked(big, small, "k", "left")
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(join_checked(big, small, "k", "left").collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(broadcast.collect(), key=str) == shuffled
    assert broadcast.filter("w IS NULL").count() == 1000


def test_null_keys_match_in_key_join(spark):
    from policyflow.operators.joins import join_on_keys

    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w int")
    got = {(r["k"], r["v"], r["w"]) for r in join_on_keys(left, right, ["k"]).collect()}
    assert got == {(None, 1, 10), ("a", 2, 20)}
    checked = join_checked(left, right, "k", "left", null_safe=True)
    assert checked.filter("k IS NULL").first()["w"] == 10
