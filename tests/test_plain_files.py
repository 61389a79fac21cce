"""Tests for importing and publishing from a user's existing CSV files. The files are synthetic."""

from markbook.plans import importing
from tests.support import (
    ALL_TIME_LIST,
    make_cleaned_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_import_overwrites_matching_years_and_reports_column_stats(warehouse):
    folder = warehouse.root / "tree"
    warehouse.cleaned.overwrite(
        make_cleaned_df({}, ALL_TIME_LIST | {"competitor": "Kept"})
    )
    assert importing.import_cleaned_files(warehouse, folder).isEmpty()
    records = "None,A,NWI\n,B,NWI\nNA,C,1.5\n,D,nan\n,E,-\n"
    folder.add_file("seasons/2024/_a.csv", f"sex,competitor,wind\n{records}")
    folder.add_file("seasons/2024/open.csv", 'wind,competitor\nNWI,"F\n')
    for _ in range(2):
        summary_df = importing.import_cleaned_files(warehouse, folder)
    assert collect_sorted_rows(summary_df.where("column_name IN ('dob', 'wind')")) == [
        ("seasons", 2024, None, "dob", 5, 0, 5, 0, []),
        ("seasons", 2024, None, "wind", 5, 1, 1, 3, ["-", "NWI"]),
    ]
    assert collect_sorted_values(warehouse.cleaned.read(), "competitor") == [
        *"ABCDE",
        "Kept",
    ]
