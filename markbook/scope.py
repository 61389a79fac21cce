"""Job scope: season lists, all-time lists or both, optionally filtered to one year."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASONS = "seasons"
ALL_TIME = "all-time"
BOTH = "both"
MODES = (SEASONS, ALL_TIME, BOTH)

_OTHER = "other"


def list_section() -> Column:
    """The storage section of a row: ``seasons-2024``, ``all-time``, or ``other`` for odd modes."""
    mode = F.col("mode")
    return (
        F.when(mode == SEASONS, F.concat_ws("-", mode, "list_year"))
        .when(mode == ALL_TIME, mode)
        .otherwise(_OTHER)
    )


def section_year(section: str) -> int | None:
    """Return the list year of a season section, or None for any other section."""
    year = section.removeprefix(f"{SEASONS}-")
    return None if year == section else int(year)


@dataclass(frozen=True)
class Scope:
    """A filter on lists. ``year`` applies only to season lists, as all-time lists have no year.

    ``sections`` further restricts the scope to the given `list_section` values.
    """

    mode: str = BOTH
    year: int | None = None
    sections: frozenset[str] | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``mode`` and ``list_year`` are in scope."""
        if self.mode != BOTH:
            df = df.where(F.col("mode") == self.mode)
        if self.year is not None:
            df = df.where(
                (F.col("mode") != SEASONS) | (F.col("list_year") == self.year)
            )
        if self.sections is not None:
            df = df.where(list_section().isin(sorted(self.sections)))
        return df

    def covers(self, section: str) -> bool:
        """Return whether rows with this `list_section` value are in scope."""
        if self.sections is not None and section not in self.sections:
            return False
        if section.startswith(SEASONS):
            return self.mode != ALL_TIME and self.year in (None, section_year(section))
        return self.mode in (BOTH, section)


EVERYTHING = Scope()
