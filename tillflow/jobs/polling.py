"""Serve the dashboard by polling the gold table that other jobs write."""

from pyspark.sql import DataFrame

from tillflow.menu import Menu
from tillflow.operators.dashboard import totals_by_payment_mode, build_panels
from tillflow.sources.scratch import materialize
from tillflow.sources.warehouse import Table


def poll_dashboard(gold: Table, menu: Menu) -> DataFrame:
    """Build the revenue, item and payment panels from the currently published gold table.

    Gold is scanned once, so the panels share a consistent snapshot that later writes do not affect.
    Raises an error if the table is missing or unreadable.
    """
    gold.attach()
    return build_panels(
        materialize(totals_by_payment_mode(gold.spark.table(gold.name), menu)), menu
    )
