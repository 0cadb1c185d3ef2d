"""Published views and the read-optimised layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from casewatch.plans.layout import write_layout
from casewatch.plans.publishing import publish_if_good, publish_mart_views, register_case_table, view_row_counts
from casewatch.sources.tables import read_cases
from tests.helpers import same_rows


def test_views_show_a_reloaded_table_without_republishing(spark, sf0001, scratch):
    cases = read_cases(spark, sf0001)
    cases.where("year <= 2010").write.parquet(f"{scratch}/v1")
    cases.write.parquet(f"{scratch}/v2")
    source = register_case_table(spark, f"{scratch}/v1", name="views_probe")
    views = publish_mart_views(spark, source)
    before = {r.view_name: r.row_count for r in view_row_counts(spark, views).collect()}
    register_case_table(spark, f"{scratch}/v2", name="views_probe")
    after = {r.view_name: r.row_count for r in view_row_counts(spark, views).collect()}
    assert all(after[v] > before[v] for v in views)
    assert spark.table("department_yearly_cases").agg(F.sum("total_cases")).first()[0] == cases.agg(
        F.sum("case_count")
    ).first()[0]


def test_layout_round_trips_and_prunes_by_year(spark, sf0001, scratch):
    cases = read_cases(spark, sf0001)
    laid_out = write_layout(cases, f"{scratch}/layout")
    assert same_rows(laid_out.collect(), cases.collect())
    one_year = laid_out.where(F.col("year") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    assert same_rows(one_year.collect(), cases.where("year = 2020").collect())
    assert same_rows(laid_out.where("ubigeo = '010101'").collect(), cases.where("ubigeo = '010101'").collect())


def test_a_load_that_fails_its_test_never_reaches_readers(spark, sf0001, scratch):
    cases = read_cases(spark, sf0001).where("severity_level != 'other'")
    good = cases.where("year <= 2015")
    total, first_rows = cases.count(), good.count()

    def load(rows, source_rows):
        return publish_if_good(rows, source_rows, "gate_probe", scratch)

    def seen():
        return spark.table("gate_probe").count(), spark.table("department_weekly_cases").agg(F.sum("total_cases")).first()[0]

    assert not load(good.limit(0), 0)["passed"]
    assert not load(good, first_rows * 2)["passed"]
    assert not spark.catalog.tableExists("gate_probe")
    assert load(good, first_rows)["passed"]
    before = seen()
    assert before[0] == first_rows
    # Half of the lines lost, a year without cases, and a class nobody knows: each keeps the load from readers.
    assert load(cases, total * 2)["loaded_pct"] == 50
    holes = load(good.where("year != 2010"), first_rows)
    assert holes["new_gaps"] > 0 and not holes["passed"]
    assert load(good.withColumn("severity_level", F.lit("other")), first_rows)["other_pct"] == 100
    assert seen() == before
