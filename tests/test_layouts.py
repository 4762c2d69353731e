from pyspark.sql import functions as F

from revlens.operators.layout import partition_profile, repartition_by_prefix
from revlens.plans import layouts as L
from revlens.plans.common import reviews_table
from tests.compare import assert_same, spark_rows


def test_partition_profile_matches_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same(L.partition_profile_from_tables(spark, root), root, L.PARTITION_PROFILE_SQL, ordered=True)


def test_planned_profile_equals_actual_layout(spark, sf01):
    reviews = reviews_table(spark, sf01)
    planned = spark_rows(L.prefix_layout_profile(reviews))
    actual = spark_rows(partition_profile(repartition_by_prefix(reviews, 40, "business_id"), 40))
    assert planned == actual
    assert len(planned) == 40
    assert sum(n for _, n in planned) == reviews.count()


def test_compare_layouts_laws(spark, sf01):
    reviews = reviews_table(spark, sf01)
    rows = {r["layout"]: r for r in L.compare_layouts_from_tables(spark, sf01).collect()}
    total = reviews.count()
    assert set(rows) == {"default", "customized"}
    for r in rows.values():
        assert len(r["n_items"]) == r["n_partition"]
        assert sum(r["n_items"]) == total
    assert rows["customized"]["n_partition"] == 40
    planned = [n for _, n in spark_rows(L.prefix_layout_profile(reviews))]
    assert list(rows["customized"]["n_items"]) == planned
    a, b = L.top_businesses_by_layout(reviews)
    assert a.collect() == b.collect()


def test_business_placement_laws(spark, sf01):
    reviews = reviews_table(spark, sf01)
    placed = L.repartition_by_key_from_tables(spark, sf01)
    rows = placed.collect()
    assert len({r["business_id"] for r in rows}) == len(rows)
    assert all(0 <= r["partition_id"] < 40 for r in rows)
    assert sum(r["n_rows"] for r in rows) == reviews.count()
    top = placed.orderBy(F.desc("n_rows"), "business_id").limit(10)
    want = reviews.groupBy("business_id").count().orderBy(F.desc("count"), "business_id").limit(10)
    assert [tuple(r) for r in top.select("business_id", "n_rows").collect()] == [tuple(r) for r in want.collect()]


def test_empty_key_goes_to_partition_zero(spark):
    df = spark.createDataFrame([("",), ("A",), ("a",)], "business_id string")
    prof = dict(spark_rows(L.prefix_layout_profile(df, 4)))
    assert prof == {0: 1, 1: 2, 2: 0, 3: 0}


def test_hash_placement_equals_actual_repartition(spark, sf01, odd):
    for root in (sf01, odd):
        reviews = reviews_table(spark, root)
        computed = sorted(spark_rows(L.business_placement(reviews)), key=repr)
        actual = sorted(spark_rows(L.placed_business_layout(reviews)), key=repr)
        assert computed == actual


def test_customized_profile_equals_actual_layout(spark, sf01):
    reviews = reviews_table(spark, sf01)
    row = [r for r in L.compare_layouts(reviews).collect() if r["layout"] == "customized"][0]
    actual = [n for _, n in spark_rows(partition_profile(repartition_by_prefix(reviews, 40, "business_id"), 40))]
    assert list(row["n_items"]) == actual


def test_hash_layout_profile_equals_actual(spark, sf01):
    from revlens.operators.layout import repartition_by_key

    reviews = reviews_table(spark, sf01)
    row = [r for r in L.compare_layouts(reviews, by="key").collect() if r["layout"] == "customized"][0]
    actual = [n for _, n in spark_rows(partition_profile(repartition_by_key(reviews, 40, "business_id"), 40))]
    assert list(row["n_items"]) == actual
