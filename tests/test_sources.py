"""File sources on small files written by the tests (names and emails are made up)."""

import datetime as dt
import json
import os

import pytest

from martkit.operators.cleaning import MissingColumnsError
from martkit.plans import shop
from martkit.sources import landing


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_validated_csv_names_missing_columns(spark, tmp_path):
    write(str(tmp_path / "c.csv"), "Country_Name,Country_Code,Extra\nAland,AAA,x\n")
    df = landing.read_csv_validated(spark, str(tmp_path / "c.csv"), ["Country_Name", "Country_Code"])
    assert df.first()["Country_Code"] == "AAA"
    with pytest.raises(MissingColumnsError, match="Region"):
        landing.read_csv_validated(spark, str(tmp_path / "c.csv"), ["Country_Name", "Region"])


def test_landing_files_load_with_dates_from_names(spark, tmp_path):
    root = str(tmp_path / "landing")
    header = "customer_id,first_name,last_name,email,signup_date,country\n"
    write(f"{root}/customers/customers_20250101.csv", header + "1,Ana,Lee,ana@example.test,2024-12-01,IN\n"
          "2,\"O'Neil, Jo\",Park,,2024-12-02,\n")
    write(f"{root}/customers/customers_20250102.csv", header + "1,Ana,Lee,ANA@example.test ,2024-12-01,IN\n")
    write(f"{root}/customers/notes.txt", "not a landing file\n")
    orders = [{"order_id": 7, "order_timestamp": "2025-01-01T08:00:00", "customer_id": 1, "product_id": 100,
               "quantity": 2, "total_amount": 10.5, "currency": "USD", "status": "PLACED"},
              {"order_id": 8, "order_timestamp": "2025-01-01 09:00:00", "customer_id": None, "product_id": 100,
               "quantity": 1, "total_amount": 3.75, "currency": "INR", "status": "PAID"}]
    write(f"{root}/orders/orders_20250101.json", json.dumps(orders, indent=2))
    customers = landing.read_landing(spark, root, "customers")
    got = sorted((r["customer_id"], r["first_name"], r["email"], r["load_date"]) for r in customers.collect())
    assert got == [(1, "Ana", "ANA@example.test ", dt.date(2025, 1, 2)),
                   (1, "Ana", "ana@example.test", dt.date(2025, 1, 1)),
                   (2, "O'Neil, Jo", None, dt.date(2025, 1, 1))]
    facts = shop.fact_orders_for_day(shop.staged_orders(landing.read_landing(spark, root, "orders")),
                                     dt.date(2025, 1, 1))
    assert sorted(r["order_id"] for r in facts.collect()) == [7, 8]
    dates = sorted(r["load_date"] for r in landing.landing_dates(spark, root, "customers").collect())
    assert dates == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]


def test_csv_with_wrong_header_fails(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(f"{root}/products/products_20250101.csv", "id,name,category,unit_price\n100,Lamp,Home,2.50\n")
    with pytest.raises(Exception):
        landing.read_landing(spark, root, "products").collect()
    write(f"{root}/other/products/products_20250101.csv", "100,Lamp,Home,2.50\n")
    rows = landing.read_landing(spark, f"{root}/other", "products", header=False).collect()
    assert [(r["product_id"], str(r["unit_price"])) for r in rows] == [(100, "2.50")]
