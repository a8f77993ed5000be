import pytest

from laneflow.llm import tables


@pytest.mark.parametrize("most", [0, tables.MOST_BITMAPS])
def test_only_rows_keeps_exactly_the_named_rows(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "MOST_BITMAPS", most)
    keyed = tables.with_row_keys(spark.range(100_000).repartition(2), "rows")
    wanted = keyed.where("row.id % 7 = 3")
    found = tables.only_rows(keyed, wanted.select("row_key"))
    assert found.columns == ["row_key", "row"]
    assert sorted(r.id for r in found.select("row.id").collect()) == [i for i in range(100_000) if i % 7 == 3]
    assert tables.only_rows(keyed, wanted.select("row_key").limit(0)).count() == 0


def test_row_keys_are_unique_and_stable(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(5000).selectExpr("id % 10 as row_index", "'x' as file_path").repartition(7).write.parquet(path)
    table = spark.read.parquet(path)
    for source in (table, table.limit(4000), table.unionByName(table), table.select("row_index")):
        keyed = tables.with_row_keys(source, "rows")
        assert keyed.columns == ["row_key", "row"]
        assert keyed.select("row_key").distinct().count() == keyed.count() == source.count()
        assert sorted(keyed.select("row_key").collect()) == sorted(keyed.select("row_key", "row").drop("row").collect())
        assert keyed.select("row.*").columns == source.columns
    assert tables.with_row_keys(table.limit(0), "rows").count() == 0
