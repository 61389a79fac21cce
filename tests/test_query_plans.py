"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from markbook.analytics.performances import valid_performances
from markbook.analytics.rankings import season_top_lists
from markbook.operators.cleaning import clean
from markbook.operators.coverage import expand_targets_to_lists
from markbook.operators.datasets import season_rows
from markbook.queries.inputs import Inputs
from markbook.scope import SEASONS, Scope
from markbook.session import temporary_setting
from markbook.settings import BROADCAST_BYTES
from markbook.sources.csv_format import format_typed_columns
from tests.support import make_raw_df


@pytest.fixture
def inputs(spark, data_root) -> Inputs:
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_avoids_shuffles_and_python_udfs(inputs, plan_of):
    plan = plan_of(season_rows(clean(inputs.raw(), inputs.countries())))
    assert not re.search(r"\) Exchange|Python|Arrow", plan)
    assert "EqualTo(mode,seasons)" in plan


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, inputs, plan_of):
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        code = plan_of(
            format_typed_columns(clean(inputs.raw(), inputs.countries())), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_large_country_lookup_is_not_broadcast(spark, inputs, plan_of):
    with (
        temporary_setting(spark, BROADCAST_BYTES.name, "1000"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert "Broadcast" not in plan_of(clean(inputs.raw(), inputs.countries()))


def test_top_lists_prune_columns_and_apply_rank_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(season_top_lists(valid_performances(clean(inputs.raw()))))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("rank|result_score|age_cat", read_schema)
    assert re.search(r"rank\(.*\), 20, Partial", plan)


def test_expanding_seasons_to_lists_avoids_cross_join(inputs, plan_of):
    seasons_df = inputs.requests().selectExpr(
        "source_id", "'seasons' AS mode", "list_year"
    )
    plan = plan_of(expand_targets_to_lists(seasons_df, inputs.catalog()))
    assert not re.search("NestedLoop|Cartesian", plan)


def test_reading_one_season_prunes_other_partitions(warehouse):
    warehouse.raw.replace(make_raw_df({}, {"list_year": 2020}))
    (file,) = warehouse.raw.read(Scope(SEASONS, 2024)).inputFiles()
    assert "section=seasons-2024" in file
