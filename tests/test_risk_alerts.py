"""Risk classes, replenishment decisions, alerts and the digest on hand-made rows."""

from __future__ import annotations

import datetime as dt

from stockplan.operators import aggregates, alerts, ranking, risk

AS_OF = "2024-10-01 00:00:00"
INV = "row_id bigint, sku string, product string, current_stock bigint, minimum_stock bigint"
FC = "sku string, step int, forecast_date date, forecast_units bigint"


def _inputs(spark):
    inventory = spark.createDataFrame([
        (1, "K1", "Kettle", 10, 20), (2, "K2", "Knob", 50, 20), (3, "K3", "Key", 60, 20), (4, "K4", "Kit", 0, 0),
        (5, "K5", "Knife", 10, 20), (6, "K6", "Keg", 5, 5), (7, "K7", "Kiln", 1000, 10),
    ], INV)
    d = dt.date(2024, 10, 31)
    forecast = spark.createDataFrame([
        ("K1", 1, d, 10), ("K1", 2, d, 10), ("K1", 3, d, 10), ("K2", 1, d, 30), ("K3", 1, d, 30), ("K5", 1, d, 3),
    ], FC)
    low = spark.createDataFrame([("K5", 1, "Knife", "Low", "Last 3 months")],
                                "sku string, units_sold bigint, product_name string, rotation_status string, "
                                "analysis_period string")
    return inventory, forecast, low


def test_risk_classes_and_days(spark):
    inventory, forecast, _ = _inputs(spark)
    rows = {r["sku"]: r for r in risk.stockout_risk(inventory, forecast).collect()}
    expected = {"K1": ("High", 30.0, -20, 30.0), "K2": ("Medium", 30.0, 20, 150.0), "K3": ("Low", 30.0, 30, 180.0),
                "K4": ("None", 0.0, 0, 999.0), "K5": ("High", 30.0, 7, 300.0), "K6": ("Medium", 7.5, 5, 999.0),
                "K7": ("Low", 15.0, 1000, 999.0)}
    for sku, (cls, safety, projected, days) in expected.items():
        r = rows[sku]
        assert (r["risk"], r["safety_stock"], r["projected_stock"], r["days_until_stockout"]) == \
               (cls, safety, projected, days), sku
    order = [r["sku"] for r in risk.stockout_risk(inventory, forecast).collect()]
    assert order == ["K1", "K5", "K2", "K6", "K3", "K7", "K4"]


def test_replenishment_decisions(spark):
    inventory, forecast, low = _inputs(spark)
    plan = {r["sku"]: r for r in risk.replenishment(risk.stockout_risk(inventory, forecast, sort=False), low)
            .collect()}
    expected = {"K1": ("High", 50, "Immediate replenishment"), "K2": ("Medium", 10, "Plan replenishment within 2 weeks"),
                "K3": ("Low", 0, "No replenishment needed"), "K4": ("None", 0, "No replenishment needed"),
                "K5": ("Low-Rotation", 13, "Evaluate before replenishing"),
                "K6": ("Medium", 0, "No replenishment needed"), "K7": ("Low", 0, "No replenishment needed")}
    for sku, (priority, qty, action) in expected.items():
        assert (plan[sku]["priority"], plan[sku]["order_quantity"], plan[sku]["action"]) == (priority, qty, action)
    assert all(r["order_quantity"] == 0 or r["order_quantity"] >= 3 for r in plan.values())


def test_alert_orders_and_messages(spark):
    inventory, forecast, low = _inputs(spark)
    risk_rows = risk.stockout_risk(inventory, forecast, sort=False)
    stock = alerts.stockout_alerts(risk_rows, AS_OF).collect()
    assert [r["sku"] for r in stock] == ["K1", "K5", "K2", "K6", "K3", "K7"]
    assert stock[0]["severity"] == "CRITICAL" and stock[0]["alert_ts"] == dt.datetime(2024, 10, 1)
    assert stock[0]["message"] == ("Kettle (SKU: K1) has High stockout risk. Current stock: 10 units. "
                                   "Projected to run out in 30 days. Forecasted demand: 30 units. "
                                   "Projected remaining: 0 units.")
    assert "No immediate stockout risk" in stock[2]["message"]
    plan = risk.replenishment(risk_rows, low, sort=False)
    reorder = alerts.replenishment_alerts(plan, AS_OF).collect()
    assert [r["sku"] for r in reorder] == ["K1", "K2", "K5"]
    assert [r["severity"] for r in reorder] == ["CRITICAL", "WARNING", "INFO"]
    slow = alerts.low_rotation_alerts(low, AS_OF).collect()
    assert slow[0]["message"] == ("Knife (SKU: K5) is a low rotation item. Only 1 units sold in Last 3 months. "
                                  "Consider evaluating inventory strategy for this product.")
    assert len(alerts.stockout_alerts(risk_rows, AS_OF, limit=2).collect()) == 2


def test_digest_groups_and_orders(spark):
    inventory, forecast, low = _inputs(spark)
    risk_rows = risk.stockout_risk(inventory, forecast, sort=False)
    plan = risk.replenishment(risk_rows, low, sort=False)
    text = alerts.alert_digest(alerts.stockout_alerts(risk_rows, AS_OF, numbered=True),
                               alerts.replenishment_alerts(plan, AS_OF, numbered=True),
                               alerts.low_rotation_alerts(low, AS_OF, numbered=True)).first()["digest"]
    lines = text.split("\n")
    assert lines[0] == "" and lines[1] == "=== STOCKOUT RISK ALERTS ==="
    assert lines[2].startswith("\U0001F534 Kettle (SKU: K1)") and lines[3].startswith("\U0001F534 Knife")
    assert "=== REPLENISHMENT NEEDED ALERTS ===" in lines and "=== LOW ROTATION ALERTS ===" in lines
    empty = alerts.alert_digest(alerts.stockout_alerts(risk_rows.limit(0), AS_OF, numbered=True)).first()["digest"]
    assert empty == "No alerts to display."


def test_low_rotation_window_has_no_upper_bound(spark):
    sales = spark.createDataFrame([
        (1, "A", dt.datetime(2024, 7, 1), 2, None), (2, "A", dt.datetime(2025, 1, 1), 1, "Anvil"),
        (3, "B", dt.datetime(2024, 6, 30, 23, 59), 1, "Bolt"), (4, "C", dt.datetime(2024, 8, 1), 9, "Cap"),
        (5, "D", dt.datetime(2024, 8, 1), -5, "Drill"),
    ], "row_id bigint, sku string, sale_ts timestamp_ntz, units_sold bigint, product_name string")
    rows = {r["sku"]: r for r in risk.low_rotation(sales, AS_OF).collect()}
    assert sorted(rows) == ["A", "D"]
    assert rows["A"]["units_sold"] == 3 and rows["A"]["product_name"] == "Anvil"
    share = risk.low_rotation_share(sales, AS_OF).first()
    assert (share["skus_in_window"], share["low_rotation_skus"]) == (3, 2)


def test_coverage_and_rankings(spark):
    inventory, forecast, _ = _inputs(spark)
    cov = risk.forecast_coverage(inventory, forecast).collect()
    assert cov[0]["status"] == "Out of Stock"
    by_sku = {r["sku"]: r for r in cov}
    assert by_sku["K4"]["coverage_ratio"] is None and by_sku["K1"]["status"] == "Insufficient"
    crit = ranking.critical_coverage(risk.forecast_coverage(inventory, forecast, sort=False)).collect()
    assert [r["sku"] for r in crit] == ["K1"] and [r["rank"] for r in crit] == [1]
    low = ranking.lowest_stock(inventory, 3).collect()
    assert [r["sku"] for r in low] == ["K4", "K6", "K1"]
    dist = {r["risk_class"]: r["items"] for r in aggregates.risk_distribution(
        risk.stockout_risk(inventory, forecast, sort=False)).collect()}
    assert dist == {"High": 2, "Medium": 2, "Low": 2, "No Risk": 1}
