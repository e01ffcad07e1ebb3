"""Totals of menu items over repeated rows, several lines of an item, and orders of all kinds."""

from __future__ import annotations

from decimal import Decimal

from tiffin.operators.menu import item_totals, popular_menu_items

ITEMS = "order_id bigint, line_number int, menu_item string, quantity int, unit_price decimal(8,2)"


def test_lines_count_once_and_are_not_kept_in_memory(spark):
    soup, price = "Soup", Decimal("2.50")
    lines = [
        (1, 1, soup, 2, price), (1, 1, soup, 2, price),  # a repeated row
        (1, 1, " soup ", 2, price), (1, 2, soup, None, price),  # further lines of the same order
        (2, 1, soup, 1, None), (2, 2, "Rice", None, price), (2, 2, "Rice", None, price),
        (3, 1, soup, 9, price),  # cancelled
        (4, 1, soup, 9, price),  # unknown order
        (5, 1, "Rice", 3, price), (5, 2, " ", 3, price), (5, 3, None, 3, price),
    ]
    items = spark.createDataFrame(lines, ITEMS)
    orders = [(1, "Delivered"), (1, "Processing"), (2, None), (3, " CANCELLED"), (5, "Delivered"), (5, "Cancelled")]
    fact = spark.createDataFrame(orders, "order_id bigint, order_status string")
    got = {tuple(row) for row in popular_menu_items(items, fact).collect()}
    assert got == {("rice", 2, 3, Decimal("7.50"), 1), ("soup", 2, 5, Decimal("10.00"), 2)}
    plan = item_totals(items, fact)._jdf.queryExecution().executedPlan().toString()
    by_line = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line and "order_id" in line.split("]")[0]]
    assert "HashAggregate(keys=[item" in plan and not by_line
