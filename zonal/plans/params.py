"""Default run parameters of the standard zone price map flow."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunParams:
    """Survey years (inclusive), base year of the price index, and the target
    state and counties.  ``null_values`` lists estimate codes to treat as
    missing (empty: keep every numeral, as the landed data says)."""

    first_year: int = 2009
    last_year: int = 2023
    base_year: int = 2025
    state: str = "17"
    counties: tuple[str, ...] = ("031", "043", "089", "097", "111")
    null_values: tuple[float, ...] = field(default_factory=tuple)

    @property
    def years(self) -> tuple[int, int]:
        return (self.first_year, self.last_year)

    @property
    def year_list(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def county_pairs(self) -> list[tuple[str, str]]:
        return [(self.state, c) for c in self.counties]


DEFAULT = RunParams()
