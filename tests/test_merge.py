from touchline.operators import merge


def test_few_incoming_keys_leave_other_rows_unshuffled(spark):
    stored = spark.range(50_000).selectExpr("if(id = 7, null, id) key", "id % 5 value", "'old' name")
    stored = stored.union(stored.where("key = 20"))
    incoming = spark.range(10, 60_010, 60).selectExpr("id key", "cast(null as bigint) value", "'new' name")
    near, far = merge.split_by_keys(stored, incoming, "key")
    assert near.count() + far.count() == stored.count()
    assert near.count() < 6_000
    assert far.join(incoming, "key").count() == 0
    merged, plain = (f(stored, incoming, "key") for f in (merge.upsert_few, merge.upsert))
    assert merged.columns == plain.columns
    assert merged.exceptAll(plain).count() == plain.exceptAll(merged).count() == 0


def test_large_snapshots_are_joined_whole(spark):
    stored = spark.range(10).selectExpr("id key")
    assert merge.split_by_keys(stored, stored, "key") == (stored, None)
    near, far = merge.split_by_keys(stored, stored.limit(0), "key")
    assert near.count() == 0 and far.count() == 10
