"""PySpark pipelines for restaurant orders, from point of sale to dashboard."""

from tillflow.menu import DEFAULT_MENU, Menu, MenuItem
from tillflow.rules import DEFAULT_RULES, FormRules

__all__ = ["DEFAULT_MENU", "DEFAULT_RULES", "FormRules", "Menu", "MenuItem"]
