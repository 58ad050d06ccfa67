"""Loading files into tables (all names, addresses and amounts are made up)."""

import datetime as dt
import json
import os

import pytest

from martkit.operators.cleaning import MissingColumnsError
from martkit.plans import export, retail, shop
from martkit.sources import landing

CUSTOMERS = "customer_id,first_name,last_name,email,signup_date,country\n"
PRODUCTS = "product_id,product_name,category,unit_price\n"
ORDER = {"order_id": 7, "order_timestamp": "2025-01-01T08:00:00", "customer_id": 1, "product_id": 100, "quantity": 2,
         "total_amount": 10.5, "currency": "USD", "status": "PLACED"}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def landed(root, amount=2.5, orders=None):
    write(f"{root}/customers/customers_20250101.csv", CUSTOMERS + '1,"Zoë ""Z""\r\nAnn"," Lee, Jr ",,2024-12-01,IN\n')
    write(f"{root}/products/products_20250101.csv", PRODUCTS + f"100,Lamp,,{amount}\n")
    write(f"{root}/orders/orders_20250101.json", orders or json.dumps([ORDER, {**ORDER, "order_id": 8}], indent=1))
    write(f"{root}/orders/orders_20250102.json", "\n" + json.dumps({**ORDER, "order_id": 9, "order_timestamp": None}) + "\n")


def contents(spark, database):
    return {t: sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in shop.STAGING_TABLES.values()}


def test_landing_files_fill_typed_tables_once(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    landed(source)
    report = sorted(map(tuple, shop.load_files(spark, source, root, "loads_a").collect()), key=str)
    day = dt.date(2025, 1, 1)
    assert [(r[0], r[1], r[2], r[3], r[4] and float(r[4])) for r in report] == [
        ("customers", day, 1, 5, None), ("orders", day, 2, 16, 21.0), ("orders", dt.date(2025, 1, 2), 1, 7, 10.5), ("products", day, 1, 3, 2.5)]
    first = contents(spark, "loads_a")
    customer = spark.table("loads_a.staging_customers").first()
    assert (customer.first_name, customer.last_name, customer.email) == ('Zoë "Z"\r\nAnn', " Lee, Jr ", None)
    assert dict(spark.table("loads_a.staging_orders").dtypes)["order_timestamp"] == "timestamp_ntz"
    shop.load_files(spark, source, root, "loads_a")
    assert contents(spark, "loads_a") == first
    staged = [spark.table(f"loads_a.{t}") for t in shop.STAGING_TABLES.values()]
    gates = shop.daily_load(*staged, day, str(tmp_path / "warehouse"))
    assert all(r.passed for r in gates.collect())
    assert shop.backfill_facts(staged[2]).count() == 3
    for number, change in enumerate([{"amount": "2.505"}, {"amount": "cheap"}, {"orders": '[{"order_id": 1'}]):
        bad = str(tmp_path / f"bad{number}")
        landed(bad, **change)
        with pytest.raises(Exception, match="products_20250101.csv" if "amount" in change else "orders_20250101.json"):
            shop.load_files(spark, bad, root, "loads_a")
        assert contents(spark, "loads_a") == first
    spark.sql("DROP DATABASE loads_a CASCADE")


@pytest.mark.parametrize("indent", [None, 1])
def test_arrays_are_split_over_tasks_unless_their_texts_hold_braces(spark, tmp_path, indent):
    orders = [{**ORDER, "order_id": n, "currency": 'U"S\\ [D],\n é'} for n in range(2000)]
    odd = [{**ORDER, "order_id": n, "currency": "{a}, {", "status": "x}"} for n in range(2000, 2003)]
    write(f"{tmp_path}/orders/orders_20250101.json", json.dumps(orders, indent=indent))
    write(f"{tmp_path}/orders/orders_20250102.json", json.dumps(odd, indent=indent))
    write(f"{tmp_path}/orders/orders_20250103.json", "[]")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = landing.read_landing(spark, str(tmp_path), "orders")
        assert rows.rdd.getNumPartitions() > 20
        found = {r.order_id: (r.currency, r.status, r.load_date.day) for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {o["order_id"]: (o["currency"], o["status"], day) for day, part in ((1, orders), (2, odd)) for o in part}
    write(f"{tmp_path}/orders/orders_20250101.json", json.dumps(orders)[:-1])
    with pytest.raises(Exception, match="orders_20250101.json"):
        landing.read_landing(spark, str(tmp_path), "orders").collect()


def test_export_files_keep_every_value_and_name_what_is_missing(spark, tmp_path):
    fact = {c: "x" for c in reversed(export.FACT_COLUMNS)} | {"Month": "03", "Product_Name": 'a "b",\nc ', "Region": "", "Extra": "1"}
    quoted = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values) + "\n"
    paths = {name: str(tmp_path / f"{name}.csv") for name in ("export_records", "export_countries", "export_products")}
    write(paths["export_records"], quoted(fact) + quoted(fact.values()) * 2)
    write(paths["export_countries"], quoted(export.COUNTRY_COLUMNS) + quoted(["Norway", "x", "North"]))
    write(paths["export_products"], quoted(export.PRODUCT_COLUMNS) + quoted(["P1", "Lamp", "Home"]))
    root = str(tmp_path / "tables")
    report = export.export_load_files(spark, paths, root).collect()
    assert tuple(report[0])[1:] == (2, 0, 2)
    rows = export.read_bronze(spark, root)[0].collect()
    assert [r.asDict() for r in rows] == [{**fact, "Region": None}] * 2
    write(paths["export_products"], "Product_Code,product_name,Product_Category\nP1,Lamp,Home\n")
    with pytest.raises(MissingColumnsError, match="export_products.csv.*Product_Name"):
        export.export_load_files(spark, paths, root)
    assert export.read_bronze(spark, root)[2].first().Product_Name == "Lamp"


def test_column_types_come_from_all_values(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write(path, "id,price,code,day,none,big,late\n1,2.50,007,2025-01-01,,12345678901234567890,1\n-2,,8,2025-01-02,,1,2\n,1e3,9,,,2,x\n")
    found = retail.retail_load_file(spark, path)
    assert dict(found.dtypes) == {"id": "bigint", "price": "double", "code": "string", "day": "string", "none": "string",
                                  "big": "string", "late": "string"}
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 2.5, "007"), (-2, None, "8"), (None, 1000.0, "9")]


def test_rows_that_do_not_fit_the_header_fail(spark, tmp_path):
    write(str(tmp_path / "c.csv"), "a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="c.csv"):
        landing.read_csv_text(spark, str(tmp_path / "c.csv")).collect()
