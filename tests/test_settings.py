"""Settings and table sizes are read anew by each job that opens the tables."""

from __future__ import annotations

from versync.operators.common import bounded_broadcast
from versync.operators.delivery import classify_responses
from versync.operators.mappings import Settings
from versync.sources.tables import Tables

MAPPING = "map_type string, source_id string, source_name string, target_id string"


def test_an_edited_setting_counts_at_once(spark, scratch_dir):
    for switch, floor in (("0", ""), ("1", "25")):
        rows = [("SystemSettings", "DealCreationEnabled", None, switch), ("MinimumIddFilter", "membership", None, floor)]
        spark.createDataFrame(rows, MAPPING).write.mode("overwrite").parquet(f"{scratch_dir}/code_mapping.parquet")
        settings = Settings.read(Tables(spark, scratch_dir)["code_mapping"])
        assert settings.deals_on == (switch == "1")
        assert settings.floor("membership") == (int(floor) if floor else None)


def test_a_grown_table_is_no_longer_broadcast(spark, scratch_dir):
    hinted = []
    for rows in (3, 100):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch_dir}/side")
        side = bounded_broadcast(spark.read.parquet(f"{scratch_dir}/side"), 5)
        hinted.append("broadcast" in side._jdf.queryExecution().logical().toString().lower())
    assert hinted == [True, False]


def test_only_integer_ids_are_accepted(spark):
    bodies = {'{"id": 12}': 12, '{"id": true}': None, '{"id": 12.7}': None, '{"id": 0}': None, "[]": None}
    rows = [(i, "services", "k", 1, "create", 200, body) for i, body in enumerate(bodies)]
    rows += [(10, "receipt", "k", 1, "create", 200, '{"addedIncomes": [{"id": 4}]}'),
             (11, "receipt", "k", 1, "create", 200, '{"addedIncomes": [{"id": 4}], "error": null}')]
    answers = spark.createDataFrame(rows, "response_id long, entity string, row_key string, idd long, step string, status_code int, body string")
    found = {r.response_id: r.target_id for r in classify_responses(answers).collect()}
    assert found == {**dict(enumerate(bodies.values())), 10: 4, 11: None}
