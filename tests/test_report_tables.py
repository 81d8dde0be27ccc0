"""Datasets that the report and planning jobs write."""

from __future__ import annotations

import os

import pytest

from stockplan.plans import planning, reporting


def table(spark, base, name):
    return sorted((tuple(r) for r in spark.read.parquet(os.path.join(str(base), name)).collect()), key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_inventory_report(spark, sf0001, tmp_path):
    stock = reporting.inventory_report(spark, sf0001, out_dir=str(tmp_path))
    assert rows(stock.select("row_id", "sku", "product", "current_stock", "minimum_stock", "stock_status")) == rows(
        planning.stock_status(spark, sf0001))
    for name, job in (("inventory_kpis", planning.inventory_kpis), ("risk_distribution", planning.risk_distribution),
                      ("risk", planning.stockout_risk_run), ("replenishment", planning.replenishment)):
        assert table(spark, tmp_path, name) == rows(job(spark, sf0001)), name


def test_sales_report(spark, sf0001, tmp_path):
    start, end = "2023-11-01 00:00:00", "2024-02-29 23:59:59"
    detail = reporting.sales_report(spark, sf0001, start, end, str(tmp_path)).toPandas()
    assert set(detail["row_id"]) == {r["row_id"] for r in planning.filter_sales(spark, sf0001, start, end).collect()}
    assert detail["row_id"].is_unique
    monthly = spark.read.parquet(str(tmp_path / "monthly_sales")).toPandas()
    products = spark.read.parquet(str(tmp_path / "product_sales")).toPandas()
    assert len(monthly) == 4
    named = detail.dropna(subset=["sku", "product_name"])
    assert products.set_index(["sku", "product_name"])["revenue"].to_dict() == named.groupby(
        ["sku", "product_name"])["total"].sum().to_dict()


def test_forecast_report(spark, sf0001, tmp_path):
    forecast = reporting.forecast_report(spark, sf0001, out_dir=str(tmp_path))
    assert table(spark, tmp_path, "forecast") == rows(forecast)
    assert table(spark, tmp_path, "forecast_by_period") == rows(reporting.forecast_by_period(spark, sf0001))
    assert table(spark, tmp_path, "forecast_coverage") == rows(planning.forecast_coverage(spark, sf0001))


def test_replenishment_run(spark, sf0001, tmp_path):
    plan = planning.replenishment_run(spark, sf0001, out_dir=str(tmp_path))
    assert rows(plan) == rows(planning.replenishment(spark, sf0001))
    for name in ("stockout_alerts", "replenishment_alerts", "low_rotation_alerts", "alert_digest"):
        assert table(spark, tmp_path, name) == rows(getattr(planning, name)(spark, sf0001)), name


def test_empty_input_writes_nothing(spark, sf0001, tmp_path):
    for name in ("stock_sheet", "invoice_lines"):
        (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).where("false")
         .write.parquet(str(tmp_path / f"{name}.parquet")))
    for job in (reporting.inventory_report, reporting.sales_report, reporting.forecast_report):
        out = tmp_path / job.__name__
        with pytest.raises(ValueError, match="no report written"):
            job(spark, str(tmp_path), out_dir=str(out))
        assert not out.exists()
