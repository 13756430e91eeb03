import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.operators import analytics
from tallyspark.operators.facts import FACT_COLUMNS, RateSheet, with_fact_ids, with_fact_ids_in_place
from tallyspark.plans import jobs
from tallyspark.plans.storage import current_snapshot, read_snapshot, warehouse_for, write_snapshot
from tests.conftest import data_dir
from tests.test_facts_and_analyses import FACTS

RATES = "shipment_type string, rate_per_unit decimal(10,2), scenario_discount decimal(4,2)"


def fact(client, invoice, cost, kind="EXPRESS", name=None):
    return (client, name or client, "ACTIVE", "GOLD", invoice, dt.date(2024, 5, 1), Decimal(cost) / 10, kind, Decimal(10), Decimal(cost))


def test_a_long_rate_sheet_prices_everything(spark):
    sheet = [(f"TYPE{i}", Decimal(i), None) for i in range(1500)]
    rates = RateSheet(spark.createDataFrame([*sheet, ("GROUND", Decimal("1.25"), Decimal("0.20")),
                                             ("EXPRESS", Decimal(10), Decimal("0.50"))], RATES))
    facts = spark.createDataFrame([fact("C1", "I1", 100), fact("C1", "I2", 100, "GROUND")], FACTS)
    row = analytics.express_reclassification(facts, rates).first()
    assert (row.ground_equivalent_cost, row.total_savings) == (Decimal("12.500"), Decimal("87.500"))
    priced = rates.with_rate(spark.createDataFrame([("TYPE1499",), ("NONE",), (None,)], "shipment_type string"))
    assert {r.shipment_type: r.rate_per_unit for r in priced.collect()} == {"TYPE1499": Decimal(1499), "NONE": None, None: None}
    # Only the GROUND half is discounted, whatever the sheet says of EXPRESS.
    assert analytics.discount_scenario(facts, rates).first().total_savings == Decimal(20)


def test_reclassification_flags_name_the_clients(spark):
    rates = RateSheet(spark.createDataFrame([("GROUND", Decimal(1), None), ("EXPRESS", Decimal(10), None)], RATES))
    facts = spark.createDataFrame([fact("C1", "I1", 900_000), fact("C2", "I2", 100), fact("C3", "I3", 10),
                                   fact("C3", "I4", 90, "GROUND")], FACTS)
    rows = {r.flag: r for r in analytics.reclassification_flag_lists(analytics.express_reclassification(facts, rates)).collect()}
    assert rows["over_50_percent_savings"].client_names == ["C1", "C2"]
    assert rows["over_500k_savings"].client_names == ["C1"]
    assert rows["over_500k_savings"].total_cost_savings_opportunity == Decimal("810099")


def test_fact_ids_stay_unique_when_hashes_collide(spark):
    facts = spark.createDataFrame([fact(f"C{i % 7}", f"I{i}", i) for i in range(500)], FACTS)
    ids = with_fact_ids(facts, 62).select("fact_id", "invoice_id").collect()
    assert len({r.fact_id for r in ids}) == 500
    assert sorted(with_fact_ids(facts.repartition(3), 62).select("fact_id", "invoice_id").collect()) == sorted(ids)
    assert with_fact_ids(facts).columns == ["fact_id", *FACT_COLUMNS]


@pytest.mark.parametrize("place_bits", [20, 56, 62])
def test_fact_ids_are_the_same_without_moving_the_facts(spark, place_bits):
    facts = spark.createDataFrame([fact(f"C{i % 7}" if i % 5 else None, f"I{i}", i) for i in range(100)], FACTS)
    found = with_fact_ids_in_place(facts, place_bits)
    assert found.columns == ["fact_id", *FACT_COLUMNS]
    assert sorted(found.collect(), key=repr) == sorted(with_fact_ids(facts, place_bits).collect(), key=repr)


@pytest.mark.parametrize("place_bits", [20, 62])
def test_tables_of_shared_fact_ids_can_be_stored(spark, tmp_path, place_bits):
    facts = spark.createDataFrame([fact(f"C{i % 7}" if i % 5 else None, f"I{i}", i) for i in range(100)], FACTS)
    stored = []

    def keep(few):
        stored.append(spark.read.schema(few.schema).parquet(write_snapshot(few, str(tmp_path / f"t{len(stored)}"))))
        return stored[-1]

    found = with_fact_ids_in_place(facts, place_bits, keep)
    assert "ResolvedHint" not in found._jdf.queryExecution().analyzed().toString()
    assert sorted(found.collect(), key=repr) == sorted(with_fact_ids(facts, place_bits).collect(), key=repr)
    assert [t.count() > 0 for t in stored] == [place_bits == 62] * 2


def test_the_cost_cube_numbers_its_facts_where_they_are(spark):
    odd = data_dir("odd")
    expected = sorted(jobs.fact_table_build(spark, odd).collect(), key=repr)
    jobs.dashboard_cost_cube(spark, odd)
    facts, shared = (read_snapshot(spark, f"{warehouse_for(spark, odd)}/{t}") for t in ("invoice_facts", "shared_fact_ids"))
    assert sorted(facts.collect(), key=repr) == expected
    assert shared.count() == 0


def test_a_stop_while_publishing_keeps_the_old_table(spark, tmp_path):
    table = str(tmp_path / "t")
    write_snapshot(spark.range(3), table)
    old = current_snapshot(spark, table)
    spark.range(9).write.parquet(f"{table}/snapshot-unpublished")
    assert current_snapshot(spark, table) == old
    for n in range(4, 16):
        write_snapshot(spark.range(n), table)
    assert read_snapshot(spark, table).count() == 15
    assert spark.read.parquet(old).count() == 3


def test_jobs_store_what_they_return(spark):
    odd = data_dir("odd")
    for job, tables in [(jobs.client_golden_load, ["golden_clients", "client_rejects"]), (jobs.invoice_load, ["invoices", "invoice_rejects"]),
                        (jobs.fact_table_build, ["invoice_facts", "fact_rejects"]), (jobs.upsert_clients, ["clients"]),
                        (jobs.stage_counts, ["stage_counts"])]:
        rows = job(spark, odd).count()
        stored = [read_snapshot(spark, f"{warehouse_for(spark, odd)}/{t}") for t in tables]
        assert stored[0].count() == rows > 0
        assert all(t is not None for t in stored)
