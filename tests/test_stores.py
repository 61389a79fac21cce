import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from markbook.plans import maintenance
from markbook.schema import GROUP_KEY, LIST_KEY
from markbook.scope import SEASONS, Scope
from markbook.session import temporary_setting
from markbook.settings import BUCKET_BYTES, BUCKET_LAYERS
from markbook.sources.stores import KeyedStore
from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    countries,
    data_files,
    make_complete_attempt,
    make_pages_df,
    make_raw_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError, match="unknown mode"):
        Scope("Seasons")


def test_edge_case_keys_round_trip(warehouse):
    edge_cases = [{"sex": None}, {"sex": ""}, {"mode": ""}, {"list_year": -5}]
    edge_cases.append({"discipline": "a/b c=%" * 99})
    raw_df = make_raw_df({}, {}, {"list_year": None}, *edge_cases)
    warehouse.raw.replace(raw_df)
    warehouse.raw.replace(raw_df)
    assert_same_rows(warehouse.raw.read(), raw_df)
    assert sorted(warehouse.raw.season_years()) == [-5, 2024]


def test_bucket_count_grows_with_size_and_upsert_rewrites_only_affected_bucket(
    spark, warehouse
):
    def make_lists_df(source_ids: range):
        venues = (
            (source_id, random.Random(source_id).randbytes(2000).hex())
            for source_id in source_ids
        )
        return make_raw_df(
            *({"source_id": source_id, "venue": venue} for source_id, venue in venues)
        )

    with temporary_setting(spark, BUCKET_BYTES.name, "150000"):
        warehouse.raw.replace(make_lists_df(range(20)))
        assert len(data_files(warehouse.raw.folder)) == 1
        warehouse.raw.replace(make_lists_df(range(10, 200)))
        files_before = set(data_files(warehouse.raw.folder))
        warehouse.raw.replace(make_raw_df({"source_id": 7, "mark": "9.99"}))
    assert len(files_before) == 8
    assert len(files_before - set(data_files(warehouse.raw.folder))) == 1
    assert collect_sorted_values(warehouse.raw.read(), "mark") == ["10.00"] * 199 + [
        "9.99"
    ]


def test_interrupted_rebucketing_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    warehouse.raw.replace(
        make_raw_df({"mark": "old"}, {"sex": "female", "mark": "bystander"})
    )
    with temporary_setting(
        spark, BUCKET_BYTES.name, "100"
    ), monkeypatch.context() as patch:
        patch.setattr(KeyedStore, "_write", fail_write)
        with pytest.raises(InterruptedError):
            warehouse.raw._grow(["seasons-2024"])
    warehouse.raw.replace(make_raw_df({"mark": "new"}))
    assert collect_sorted_values(warehouse.raw.read(), "mark") == ["bystander", "new"]


@pytest.mark.usefixtures("either_scale")
def test_appended_versions_are_merged_on_read_and_compacted_past_layer_limit(
    spark, warehouse
):
    raw_store = warehouse.raw
    unaffected_row = {"sex": None, "mark": "bystander"}
    withdrawn_row = {"sex": "female"}
    raw_store.append(make_raw_df({"mark": "first"}, unaffected_row, withdrawn_row))
    base_files = data_files(raw_store.folder)
    with temporary_setting(spark, BUCKET_LAYERS.name, "2"):
        raw_store.append(
            make_raw_df({"mark": "second"}), withdrawn=make_raw_df(withdrawn_row, {})
        )
        raw_store.append(make_raw_df({"mark": "third"}, {"mark": "third"}))
        assert collect_sorted_values(raw_store.read(), "mark") == [
            "bystander",
            "third",
            "third",
        ]
        changed_files = set(base_files) ^ set(data_files(raw_store.folder))
        assert {path.parent.name for path in changed_files} == {"layer=1", "layer=2"}
        raw_store.append(make_raw_df({"mark": "fourth"}))
    assert collect_sorted_values(spark.read.parquet(raw_store.folder.path), "mark") == [
        "bystander",
        "fourth",
    ]


def test_replace_and_overwrite_supersede_matching_appended_versions(warehouse):
    raw_store = warehouse.raw
    unaffected_row = {"sex": "female", "mark": "appended"}
    raw_store.append(make_raw_df({}))
    raw_store.append(
        make_raw_df({"mark": "appended"}, unaffected_row, {"list_year": 2020})
    )
    raw_store.replace(make_raw_df({"mark": "replaced"}))
    raw_store.overwrite(make_raw_df(), Scope(SEASONS, 2020))
    assert collect_sorted_values(raw_store.read(), "mark") == ["appended", "replaced"]


def test_withdrawing_only_list_in_bucket_deletes_its_rows(warehouse):
    warehouse.raw.replace(make_raw_df({}, {"list_year": 2020}))
    warehouse.raw.replace(
        make_raw_df(), withdrawn=make_raw_df({"list_year": 2020}).select(*LIST_KEY)
    )
    assert collect_sorted_values(warehouse.raw.read(), "list_year") == [2024]


def test_interrupted_partition_swap_does_not_lose_rows(warehouse, monkeypatch):
    def clear_partitions_and_fail(store, _):
        store._empty(store._partitions(Scope()))
        raise InterruptedError

    warehouse.raw.replace(
        make_raw_df({"mark": "old"}, {"sex": "female", "mark": "bystander"})
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedStore, "_write", clear_partitions_and_fail)
        warehouse.raw.replace(make_raw_df({"mark": "new"}))
    assert warehouse.raw.read().isEmpty()

    warehouse.raw.replace(make_raw_df({"mark": "newer"}))
    warehouse.raw.recover()
    assert collect_sorted_values(warehouse.raw.read(), "mark") == ["bystander", "newer"]


def test_groups_are_contiguous_and_sorted_best_first_across_files(spark, warehouse):
    marks = ["10.1", "DNF", None, "9.9", "10.5", "9.7"]
    events = [
        {},
        {"discipline": "200-metres"},
        {"type": "jumps", "discipline": "long-jump"},
    ]
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        warehouse.cleaned.overwrite(
            make_cleaned_df(*(e | {"mark": m} for m in marks for e in events))
        )
    files = data_files(warehouse.cleaned.folder)
    stored_rows = [
        row for path in files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    groups = groupby(stored_rows, lambda row: [row[name] for name in GROUP_KEY])
    assert len(files) > len(events)
    assert [(key[-1], [row["mark"] for row in rows]) for key, rows in groups] == [
        ("long-jump", ["DNF", "10.5", "10.1", "9.9", "9.7", None]),
        ("100-metres", ["9.7", "9.9", "10.1", "10.5", "DNF", None]),
        ("200-metres", ["9.7", "9.9", "10.1", "10.5", "DNF", None]),
    ]


def test_regroup_moves_rows_and_rewrites_only_affected_partitions(warehouse):
    warehouse.cleaned.overwrite(
        make_cleaned_df({}, {"discipline": "100m"}, {"list_year": 2020})
    )
    unaffected_files = data_files(warehouse.cleaned.folder / "section=seasons-2020")
    moves_df = maintenance.regroup(warehouse, {"100m": "100-metres"})
    assert collect_sorted_rows(
        moves_df, "old_discipline", "new_discipline", "row_count"
    ) == [("100m", "100-metres", 1)]
    assert (
        collect_sorted_values(warehouse.cleaned.read(), "normalized_discipline")
        == ["100-metres"] * 3
    )
    assert (
        data_files(warehouse.cleaned.folder / "section=seasons-2020")
        == unaffected_files
    )


def test_reset_purges_and_reopens_season(warehouse):
    raw_df = make_raw_df({}, {}, {"source_id": 2}, {"list_year": 2020})
    warehouse.raw.replace(raw_df)
    warehouse.finished_seasons.add(raw_df)
    other_year_attempt = make_complete_attempt(
        "2025-01-01", "Other year", list_year=2020
    )
    pages_df = make_pages_df(
        make_complete_attempt("2025-01-01", "New"), other_year_attempt
    )
    assert collect_sorted_rows(
        maintenance.reset_season(warehouse, pages_df, 2024).drop("mode")
    ) == [
        (1, 2020, 1, 1, True),
        (1, 2024, 2, 1, False),
        (2, 2024, 1, 0, False),
    ]
    maintenance.reset_season(warehouse, pages_df, 2024)
    assert collect_sorted_values(warehouse.raw.read(), "competitor") == [
        "New",
        "Test RUNNER",
    ]
