"""Physical plans: built-in expressions only, pruned scans, no global sort of the fact."""

from __future__ import annotations

from starmart.operators.cleaning import project_line_items
from starmart.operators.dimensions import DIM_AREA, build_dimension
from starmart.plans import cleaning_queries, star
from starmart.plans.inputs import staging
from starmart.sources.warehouse import Warehouse
from tests.conftest import staging_df, staging_row


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaning_runs_without_python(spark, sf_small, capsys):
    plan = plan_of(project_line_items(staging(spark, sf_small)), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "* Project" in plan  # the projection runs inside whole-stage code generation


def test_dimension_reads_only_its_column(spark, sf_small, capsys):
    plan = plan_of(build_dimension(staging(spark, sf_small), DIM_AREA), capsys)
    assert "ReadSchema: struct<area_en:string>" in plan


def test_fact_numbering_never_uses_one_partition_for_the_fact(spark, sf_small, capsys):
    _, fact = star.star_frames(staging(spark, sf_small))
    plan = plan_of(fact, capsys)
    assert "EvalPython" not in plan
    # the only unpartitioned window is over the bucket totals, which come from an aggregate
    single = [line for line in plan.split("\n") if "SinglePartition" in line]
    assert len(single) <= 1


def test_area_report_scans_staging_once_and_moves_few_columns(spark, sf_small, capsys):
    from starmart.plans.report_queries import dashboard_kpis

    plan = plan_of(dashboard_kpis(spark, sf_small), capsys)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan
    first = plan[plan.index("HashAggregate") :]
    assert "PROPERTY_TYPE" not in first and "PROJECT_NAME" not in first


def test_dedup_holds_only_the_wanted_columns(spark, sf_small, capsys):
    plan = plan_of(cleaning_queries.dedup_line_items(spark, sf_small), capsys)
    assert "AREA_NAME" in plan and "PROPERTY_SUBTYPE" not in plan and "TOTAL_BUYERS" not in plan


def test_replay_counts_inserts_without_moving_line_items_again(spark, workdir, capsys):
    report = star.replay_batches(staging_df(spark, [staging_row()]), Warehouse(spark, workdir))
    assert "TOTAL_BUYERS" not in plan_of(report, capsys)
