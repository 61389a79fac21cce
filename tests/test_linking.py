"""Tests that result linking shuffles IDs instead of strings. All names and venues are synthetic."""

import pytest
from pyspark.sql import functions as F

from markbook.plans import linking
from markbook.scaling.scratch import staged
from markbook.session import temporary_setting
from markbook.settings import BROADCAST_BYTES
from tests.support import make_cleaned_df, countries, collect_sorted_rows, work_done


def test_result_text_columns_are_shuffled_once(spark, warehouse):
    # Each of the 200 venues is an incompressible 3,200-character string.
    venue_expr = "array_join(transform(sequence(1, 100), n -> md5(concat(id % 200, ':', n))), '')"
    replicated_df = spark.range(4000, numPartitions=1).crossJoin(
        F.broadcast(make_cleaned_df({}))
    )
    results_df = replicated_df.withColumns(
        {"venue": F.expr(venue_expr), "mark_numeric": F.expr("id + 1D")}
    )
    name_variants_df = make_cleaned_df(
        {"venue": None}, {"venue": None, "competitor": "Test RUNNERS"}
    )
    cleaned_df = staged(
        results_df.withColumn("date", F.expr("date_add(date, int(id))")).drop("id")
    )
    with (
        temporary_setting(spark, BROADCAST_BYTES.name, "-1"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        work_done(spark) as metrics,
    ):
        input_df = cleaned_df.unionByName(name_variants_df)
        linked_df = linking.publish_linked_results(
            input_df, countries(), warehouse.tables
        )
    counts_df = linked_df.groupBy(
        "person_name", F.isnull("venue_id"), "listings"
    ).count()
    assert collect_sorted_rows(counts_df) == [
        ("Test RUNNER", False, 1, 4000),
        ("Test RUNNER", True, 2, 1),
    ]
    assert metrics["shuffled_bytes"] < 1.8 * 4000 * 3200


def test_profile_hash_collision_raises(warehouse, monkeypatch):
    monkeypatch.setattr(linking, "_id_of", lambda key: F.lit(7))
    cleaned_df = make_cleaned_df({}, {"competitor": "Other JUMPER"})
    with pytest.raises(ValueError, match="7 leads to 2 rows"):
        linking.publish_linked_results(cleaned_df, countries(), warehouse.tables)
