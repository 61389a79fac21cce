"""Column expressions for standard file and dataset names, size labels and page URLs."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.scope import SEASONS

# Names of the published datasets.
YEARLY_SUFFIX = "_track_field_performances.csv"
COMBINED_DATASET = "combined_track_field_performances_{min_year}_{max_year}.csv"
COMBINED_PATTERN = COMBINED_DATASET.format(min_year="(-?[0-9]+)", max_year="(-?[0-9]+)")
ALL_TIME_DATASET = "top_track_field_performances_all_time.csv"

# URL templates for list pages on a results site.
SITE_URL = "https://s{source_id}.example"
SEASON_PAGE_URL = (
    "/records/toplists/{type}/{discipline}/all/{sex}/{age_cat}/{list_year}"
    "?regionType=world&timing=all&windReading=all&page={page}"
    "&bestResultsOnly=false&maxResultsByCountry=all&ageCategory={age_cat}"
)
ALL_TIME_PAGE_URL = (
    "/records/all-time-toplists/{type}/{discipline}/all/{sex}/{age_cat}"
    "?regionType=world&page={page}&bestResultsOnly=false&firstDay=1900-01-01&lastDay={day}"
    "&maxResultsByCountry=all&ageCategory={age_cat}"
)

MEBIBYTE = 1 << 20
GIBIBYTE = 1 << 30


def render_template(template: str, **values: Column) -> Column:
    """Substitute each ``{name}`` from ``values`` or the named column; null if any value is null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field_name:
            parts.append(
                (
                    values[field_name] if field_name in values else F.col(field_name)
                ).cast("string")
            )
    return F.concat(*parts)


def _select_by_mode(season_value: Column, default: Column) -> Column:
    return F.when(F.col("mode") == SEASONS, season_value).otherwise(default)


def _render_with_season_prefix(template: str, **values: Column) -> Column:
    return _select_by_mode(
        render_template("{list_year}_" + template, **values),
        render_template(template, **values),
    )


def list_folder(**values: Column) -> Column:
    """Build a raw list's directory under its source root. See `render_template` for ``values``."""
    return _select_by_mode(
        render_template("{mode}/{list_year}/{sex}", **values),
        render_template("{mode}/{sex}", **values),
    )


def list_file_name() -> Column:
    """Build a raw list's file name, replacing spaces and slashes."""
    return F.translate(
        _render_with_season_prefix("{type}_{discipline}_{age_cat}.csv"), " /", "_-"
    )


def group_file_name(sex_col: str = "sex", event_type_col: str = "type") -> Column:
    """Build a cleaned discipline group's file name using the given sex and event type columns."""
    values = {"sex": F.col(sex_col), "type": F.col(event_type_col)}
    return _render_with_season_prefix(
        "{sex}_{type}_{normalized_discipline}.csv", **values
    )


def yearly_dataset_name() -> Column:
    """Build the dataset name for a row's ``list_year``."""
    return render_template("{list_year}" + YEARLY_SUFFIX)


def year_range_label(first_year: Column, last_year: Column) -> Column:
    """Format a year range as ``_2024`` or ``_2021-2024``; empty if either year is null."""
    label = F.when(
        first_year == last_year, render_template("_{first}", first=first_year)
    )
    return F.coalesce(
        label,
        render_template("_{first}-{last}", first=first_year, last=last_year),
        F.lit(""),
    )


def get_basename(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def size_label(size_bytes: Column) -> Column:
    """Format bytes as binary MB, or GB above 1024 MB, rounded half-even to two decimals."""
    in_gigabytes = size_bytes > GIBIBYTE
    unit = F.when(in_gigabytes, GIBIBYTE).otherwise(MEBIBYTE)
    # Only the remainder is rounded, which keeps the arithmetic exact for every 64-bit size.
    remainder = size_bytes % unit
    hundredths = (size_bytes - remainder) / unit * 100 + F.rint(remainder / unit * 100)
    amount = (hundredths / 100).cast("decimal(20,2)")
    unit_name = F.when(in_gigabytes, "GB").otherwise("MB")
    return F.when(
        size_bytes >= 0,
        render_template("{amount} {unit}", amount=amount, unit=unit_name),
    )


def to_whole_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to decimal megabytes, rounding down; null for a negative size."""
    return F.when(size_bytes >= 0, F.call_function("div", size_bytes, F.lit(1_000_000)))


def page_url(base_url: str = SITE_URL) -> Column:
    """Build a stored page's source URL. ``base_url`` may contain ``{column}`` placeholders."""
    all_time_url = render_template(
        base_url + ALL_TIME_PAGE_URL, day=F.col("fetched_at").cast("date")
    )
    return _select_by_mode(render_template(base_url + SEASON_PAGE_URL), all_time_url)
