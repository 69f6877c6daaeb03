"""Allowed values for order form fields."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FormRules:
    """Allowed values and inclusive ranges for the form's fields. The first value of each is the default."""

    tables: tuple[str, ...] = (
        "T1",
        "T2",
        "T3",
        "T4",
        "T5",
        "T6",
        "T7",
        "T8",
        "T9",
        "T10",
    )
    payment_modes: tuple[str, ...] = ("CASH", "CARD", "UPI")
    party_range: tuple[int, int] = (1, 10)
    quantity_range: tuple[int, int] = (0, 50)

    @property
    def header_defaults(self) -> dict[str, str | int]:
        return {
            "table_id": self.tables[0],
            "customer_per_order": self.party_range[0],
            "payment_mode": self.payment_modes[0],
        }


DEFAULT_RULES = FormRules()

# The restaurant's local time zone, used to determine meal times.
LOCAL_TIME_ZONE = "Asia/Kolkata"
