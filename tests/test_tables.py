"""Typed catalog tables, stacking by name and row previews."""

import pytest

from martkit.operators.cleaning import union_by_name
from martkit.operators.ranking import preview_rows
from martkit.sources.tables import create_typed_table, truncate_reload


def test_truncate_reload_keeps_declared_types(spark, tmp_path):
    create_typed_table(spark, "staging_products_t", "product_id int, product_name string, unit_price decimal(10,2)",
                       str(tmp_path / "products"))
    first = spark.createDataFrame([(1, "Lamp", "2.50"), (2, "Desk", "10")], "product_id long, product_name string, unit_price string")
    truncate_reload(first, "staging_products_t")
    truncate_reload(first.limit(1), "staging_products_t")
    got = spark.table("staging_products_t").collect()
    assert [(r["product_id"], str(r["unit_price"])) for r in got] == [(1, "2.50")]
    assert dict(spark.table("staging_products_t").dtypes)["unit_price"] == "decimal(10,2)"
    with pytest.raises(Exception):
        truncate_reload(spark.createDataFrame([(3, "X", "abc")], first.schema), "staging_products_t")
    spark.sql("DROP TABLE staging_products_t")


def test_union_by_name_and_preview(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "name string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    stacked = union_by_name(a, b, c)
    assert sorted((r["id"], r["name"]) for r in stacked.collect()) == [(1, "x"), (2, "y"), (2, "y"), (3, None)]
    assert [r["id"] for r in preview_rows(stacked, ["id"], 2).collect()] == [1, 2]
    assert [r["id"] for r in preview_rows(stacked, ["id"], 2, last=True).collect()] == [3, 2]
