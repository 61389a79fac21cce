import json

import pytest
from pyspark.sql import functions as F

from markbook.functions.disciplines import BUILT_IN_ALIASES, normalize_discipline
from markbook.schema import CONFIG_FILES, EXTRA_ALIASES
from markbook.sources import configuration
from tests.support import collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("spark")


def files(body, file_name="options.json"):
    text = body if isinstance(body, str) else json.dumps(body)
    return table(CONFIG_FILES, [{"file_name": file_name, "body": text}])


def make_discipline_option(discipline, event_type="sprints"):
    return {"disciplineNameUrlSlug": discipline, "typeNameUrlSlug": event_type}


def test_catalog_keeps_only_last_case_per_sex_and_age_category():
    men, boys = ({"gender": "male", "ageCategory": age} for age in ("senior", "u18"))
    earlier_case = {"values": [make_discipline_option("100")]}
    null_key_case = {"values": [make_discipline_option("60")]}
    later_values = [
        make_discipline_option("200"),
        make_discipline_option("200"),
        make_discipline_option("400", None),
        {"typeNameUrlSlug": "jumps"},
    ]
    options = [
        {"name": "disciplineCode", "cases": [men | earlier_case, boys | earlier_case]},
        {"name": "limit", "cases": "of another shape", "values": [{"value": 10}]},
        {
            "name": "other",
            "cases": [men | {"values": [make_discipline_option("ignored")]}],
        },
        {
            "name": "disciplineCode",
            "cases": [men | {"values": later_values}, boys, null_key_case],
        },
    ]
    assert collect_sorted_rows(configuration.discipline_catalog(files(options))) == [
        ("male", "senior", "200", "sprints"),
        (None, None, "60", "sprints"),
    ]


def test_country_registry_keeps_last_label_per_code_without_normalizing():
    pairs = [
        ("aaa", "Old"),
        ("AAA", "Upper"),
        ("aaa", "New "),
        ("aaa", ""),
        ("", "No code"),
    ]
    values = [{"value": code, "label": label} for code, label in pairs]
    cases = [
        {"regionType": "countries", "values": values},
        {"regionType": "area", "values": [{"value": "eur", "label": "Europe"}]},
    ]
    registry_df = configuration.country_registry(
        files([{"name": "region", "cases": cases}])
    )
    assert collect_sorted_rows(registry_df) == [("AAA", "Upper"), ("aaa", "New ")]


ENTRY = json.dumps(
    {"name": "disciplineCode", "cases": [{"values": [make_discipline_option("100")]}]}
)


@pytest.mark.parametrize(
    "body", ["", f"[{ENTRY}", ENTRY, f"[{ENTRY}] more", f"[{ENTRY},]"]
)
def test_malformed_config_is_logged_and_returns_no_rows(body, caplog):
    assert configuration.discipline_catalog(files(body)).isEmpty()
    assert "options.json is unparsable" in caplog.text


def test_missing_config_is_logged_and_returns_no_rows(caplog):
    assert configuration.country_registry(files("[]", "other.json")).isEmpty()
    assert "options.json is absent" in caplog.text


def test_finished_seasons_apply_to_all_sources():
    config_df = files([2020, 2018, 2020, None], "completed_seasons.json")
    seasons_df = configuration.finished_seasons(config_df)
    assert collect_sorted_rows(seasons_df) == [(None, 2018), (None, 2020)]


def test_redefined_alias_keeps_position_and_uses_last_target():
    declared = [
        (9, "x", "last"),
        (1, "x", "first"),
        (2, "-5kg", ""),
        (3, "100m-hurdles", "new"),
    ]
    ignored = [(4, None, "a"), (5, "", "a"), (6, "y", None)]
    rows = (dict(zip(EXTRA_ALIASES.names, row)) for row in declared + ignored)
    aliases = configuration.merge_aliases(table(EXTRA_ALIASES, rows))
    assert list(aliases) == [*BUILT_IN_ALIASES, "x", "-5kg"]
    assert (aliases["x"], aliases["-5kg"], aliases["100m-hurdles"]) == (
        "last",
        "",
        "new",
    )


def test_applies_1000_aliases_in_order(spark):
    chained_aliases = [(i, f"<{i}>", f"<{i + 1}>") for i in range(1000)]
    rows = (dict(zip(EXTRA_ALIASES.names, row)) for row in reversed(chained_aliases))
    aliases = configuration.merge_aliases(table(EXTRA_ALIASES, rows))
    slugs = ["400m-hurdles<0>-u18", "<7>", None]
    columns = (
        normalize_discipline(F.lit(slug).cast("string"), aliases) for slug in slugs
    )
    assert spark.range(1).select(*columns).first() == (
        "400-metres-hurdles<1000>",
        "<8>",
        None,
    )


def test_non_object_config_entries_are_skipped():
    case = {"regionType": "countries", "values": [{"value": "aaa", "label": "Aland"}]}
    options = [7, "note", None, [1], {"name": "region", "cases": [case]}]
    assert collect_sorted_rows(configuration.country_registry(files(options))) == [
        ("aaa", "Aland")
    ]
