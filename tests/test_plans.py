"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from campaignlake.operators.ingest import find_rejects, parse_dataset_lines, union_cycles
from campaignlake.plans.models import Models
from campaignlake.schemas import INDIVIDUAL_CONTRIBUTIONS
from campaignlake.session import new_work_root
from campaignlake.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_candidate_totals_broadcast_lookups_and_pre_aggregate(spark, sf001):
    plan = plan_of(Models(spark, sf001).agg_indiv_contr_by_cand)
    assert "BroadcastHashJoin" in plan
    # Contributions are summed per committee before the joins: two partial sums.
    assert plan.count("partial_sum") >= 2
    assert "PushedFilters: [In(cand_office, [H,P,S])" in plan


def test_cycle_selection_prunes_partitions(spark, sf001):
    path = f"{new_work_root(spark, 'test-plans')}/individual_contributions"
    read_table(spark, sf001, "individual_contributions").write.partitionBy("year").parquet(path)
    plan = plan_of(union_cycles(spark.read.parquet(path), [2022, 2024]))
    partition_filters = plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "year" in partition_filters and "2022" in partition_filters


def test_ingest_parse_has_no_python_and_is_code_generated(spark, sf001):
    lines = read_table(spark, sf001, "bulk_lines")
    plan = plan_of(parse_dataset_lines(lines, INDIVIDUAL_CONTRIBUTIONS))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "* Project" in plan  # inside whole-stage code generation
    rejects = plan_of(find_rejects(lines))
    assert "BroadcastHashJoin" in rejects and "PythonUDF" not in rejects


def test_dashboard_top_n_is_take_ordered(spark, sf001):
    from campaignlake.operators.dashboards import top_ten_donors

    plan = plan_of(top_ten_donors(Models(spark, sf001).stg_individual_contributions))
    assert "TakeOrderedAndProject" in plan


def test_hot_candidate_is_split_by_skew_join(spark):
    """A candidate holding half of the committee rows: with broadcasts off and
    small partitions, adaptive execution splits the hot partition of the
    fact-table joins instead of sending it to one task."""
    from pyspark.sql import functions as F

    from campaignlake.operators.marts import fct_committee_contributions

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up rows: one hot candidate, many cold ones.
        n = 60000
        cc = spark.range(n).select(
            F.col("id").alias("sub_id"),
            (F.col("id") % 50).cast("string").alias("cmte_id"),
            F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise((F.col("id") % 997).cast("string")).alias("cand_id"),
            F.lit("New").alias("amndt_ind"),
            F.lit("CA").alias("state"),
            F.lit("r").alias("report_type"),
            F.lit("24E").alias("transaction_tp"),
            F.lit("t").alias("transaction_type"),
            F.lit("X").alias("city"),
            F.lit("1").alias("zip_code"),
            F.current_date().alias("transaction_dt"),
            F.lit(1).cast("decimal(14,2)").alias("transaction_amt"),
            F.lit(2024).alias("year"),
        )
        cands = spark.range(997).select(
            F.col("id").cast("string").alias("cand_id"), F.lit(2024).alias("year"), F.lit("n").alias("cand_name")
        ).union(spark.createDataFrame([("HOT", 2024, "HOT NAME")], "cand_id string, year int, cand_name string"))
        cmtes = spark.range(50).select(
            F.col("id").cast("string").alias("cmte_id"), F.lit(2024).alias("year"), F.lit("c").alias("cmte_nm")
        )
        fct = fct_committee_contributions(cc, cands, cmtes)
        assert len(fct.collect()) == n
        assert "SortMergeJoin(skew=true)" in plan_of(fct)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sized_conf_scales_with_input():
    from campaignlake.session import sized_conf

    small = sized_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = sized_conf(100 * (1 << 40))
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)


def test_command_line_lists_and_runs_a_job(spark, sf0001, tmp_path):
    from campaignlake.__main__ import job_names, main

    assert "top_ten_donors" in job_names() and "build_marts" in job_names()
    out = str(tmp_path / "donors")
    assert main(["run", "top_ten_donors", "--root", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["name", "total_amt"]


def test_command_line_ingests_and_rebuilds(spark, sf0001):
    from campaignlake.__main__ import main

    warehouse = new_work_root(spark, "test-cli")
    lines = f"{sf0001}/bulk_lines.parquet"
    assert main(["ingest", "cand_comm_linkage", "--lines", lines, "--warehouse", warehouse]) == 0
    assert spark.read.parquet(f"{warehouse}/raw/cand_comm_linkage.parquet").count() > 0
    assert main(["build-marts", "--root", sf0001, "--warehouse", warehouse]) == 0
    assert spark.read.parquet(f"{warehouse}/marts/agg_indiv_contr_by_cand").count() > 0
