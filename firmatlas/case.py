"""The business case that parameterizes reports and scenarios."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Case:
    """A proposed business, defined by its activity, town and supplier activities."""

    activity: str
    town_key: int
    state: str
    supplier_codes: tuple[str, ...]
    radius_km: float = 100.0

    def __post_init__(self) -> None:
        if not self.supplier_codes:
            raise ValueError("a case needs at least one supplier code")
        for code in (self.activity, *self.supplier_codes):
            if not (len(code) == 7 and code.isascii() and code.isdigit()):
                raise ValueError(f"an activity code has seven digits, not {code!r}")
        if self.radius_km < 0:
            raise ValueError("the radius cannot be negative")

    @property
    def activity_key(self) -> int:
        return int(self.activity)

    @property
    def class_code(self) -> str:
        return self.activity[:5]


# The default case: a paint shop in Valdourão, supplied by paint makers and two kinds of wholesaler.
PAINT_SHOP = Case(
    "4741500",
    town_key=6604806,
    state="VD",
    supplier_codes=("2071100", "4679601", "4679699"),
)
