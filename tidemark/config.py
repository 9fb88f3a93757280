"""Parameters shared by the jobs: scope, clock, scenario and link templates."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Scope:
    """A business unit and its first region level; every scoped job filters on both."""

    unit: str
    region_1: str


@dataclass(frozen=True)
class Scenario:
    """Confidence per health bucket, growth multipliers and flat adjustments."""

    confidence: dict = field(
        default_factory=lambda: {
            "green": Decimal("0.9"),
            "yellow": Decimal("0.6"),
            "red": Decimal("0.3"),
            "unknown": Decimal("0.1"),
        }
    )
    best_growth: Decimal = Decimal("1.05")
    worst_growth: Decimal = Decimal("1.00")
    best_adjustment: Decimal = Decimal("0")
    worst_adjustment: Decimal = Decimal("0")


@dataclass(frozen=True)
class Links:
    """URL prefixes of the systems records link to in dashboards."""

    idea: str = "https://ideas.example.net/ideas/"
    issue: str = "https://issues.example.net/issues/"
    use_case: str = "https://crm.example.net/usecase/"
    account: str = "https://crm.example.net/account/"
    approval: str = "https://crm.example.net/approval/"


@dataclass(frozen=True)
class Settings:
    """Everything a refresh needs besides the tables.

    ``as_of`` is the wall-clock date of the refresh (quarter state, countdowns,
    staleness). The newest usage date, which drives days left and ramp baselines,
    is always read from the data. The fiscal calendar covers the fiscal year
    holding ``as_of`` and the ``history_years`` before it.
    """

    scope: Scope = Scope("Mediterranean", "Med West")
    as_of: date = date(2026, 9, 15)
    fy_start_month: int = 2
    history_years: int = 1
    min_fiscal_year: int = 2026
    viewer: str = ""
    change_period: str = "week"
    scenario: Scenario = field(default_factory=Scenario)
    links: Links = field(default_factory=Links)

    @property
    def fiscal_year(self) -> int:
        """Fiscal year holding ``as_of`` (named for the calendar year it ends in)."""
        return self.as_of.year + (1 if self.as_of.month >= self.fy_start_month else 0)

    @property
    def first_fiscal_year(self) -> int:
        return self.fiscal_year - self.history_years

    @property
    def calendar_months(self) -> int:
        return 12 * (self.history_years + 1)


DEFAULT = Settings()
