"""Length and range limits for star schema columns, enforced only when passed to a load."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.operators.rows import first_matching_reason


@dataclass(frozen=True)
class Limits:
    """Maximum string lengths (in code points) and inclusive ranges for measures, in order of precedence.

    A row that violates a limit is quarantined with the column name as its reason. If `strict`, the load fails instead.
    """

    lengths: Mapping[str, int]
    ranges: Mapping[str, tuple[int | Decimal, int | Decimal]]
    strict: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.lengths, *self.ranges]

    def first_broken(self, column_names: Collection[str]) -> Column:
        """Return the name of the highest-precedence column in `column_names` that violates its limit, or null."""
        violations = {
            name: F.length(name) > max_length
            for name, max_length in self.lengths.items()
        }
        violations |= {
            name: ~F.col(name).between(*bounds) for name, bounds in self.ranges.items()
        }
        violations = {
            name: condition
            for name, condition in violations.items()
            if name in column_names
        }
        return (
            first_matching_reason(violations)
            if violations
            else F.lit(None).cast("string")
        )


NO_LIMITS = Limits({}, {})

# String column widths, plus the ranges of a 16-bit quantity and a 64-bit amount with four decimal places.
STAR_LIMITS = Limits(
    lengths={
        "customer_name": 100,
        "city": 30,
        "product_name": 50,
        "product_number": 25,
        "product_category": 50,
        "product_subcategory": 50,
    },
    ranges={
        "order_qty": (-32768, 32767),
        "line_total": (
            Decimal("-922337203685477.5808"),
            Decimal("922337203685477.5807"),
        ),
    },
)
