"""From landed ZIP archives to a mart: read, ingest, rebuild code lists, model."""

from __future__ import annotations

import os
import zipfile
from collections import defaultdict

from pyspark.sql import functions as F

from campaignlake.operators import models_sql
from campaignlake.plans import ingest
from campaignlake.plans.models import Models
from campaignlake.session import new_work_root
from campaignlake.sources.archives import list_landed_archives, read_zip_lines
from campaignlake.sources.metadata import codebooks_from_pages
from campaignlake.sources.tables import Codebooks, read_table

from .helpers import assert_same, duck

DATASETS = (
    "candidate_master",
    "committee_master",
    "cand_comm_linkage",
    "individual_contributions",
    "committee_contributions",
    "operating_expenditures",
)


def land_archives(spark, folder, landing):
    """Write the archive lines of the test tables back into ZIP files, one
    per archive, laid out as <landing>/<cycle>/<code><yy>.zip."""
    members = defaultdict(lambda: defaultdict(list))
    lines = read_table(spark, folder, "bulk_lines").select("archive", "member", "line_no", "line")
    for archive, member, line_no, line in lines.collect():
        members[archive][member].append((line_no, bytes(line)))
    for archive, by_member in members.items():
        cycle, name = archive.split("/")[-2:]
        os.makedirs(os.path.join(landing, cycle), exist_ok=True)
        with zipfile.ZipFile(os.path.join(landing, cycle, name), "w") as zf:
            for member, numbered in by_member.items():
                zf.writestr(member, b"\n".join(line for _, line in sorted(numbered)) + b"\n")
    return lines


def test_zip_to_mart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    table_lines = land_archives(spark, sf001, landing)
    zip_lines = read_zip_lines(list_landed_archives(spark, landing))

    # Exact round trip of the top-level lines (line numbers restart per member).
    def numbered(df, relative):
        ranked = df.where(~F.col("member").contains("/"))
        if relative:
            parts = F.split("archive", "/")
            relative_path = F.concat_ws("/", F.lit("bulk"), F.element_at(parts, -2), F.element_at(parts, -1))
            ranked = ranked.withColumn("archive", relative_path)
        return sorted((r[0], r[1], bytes(r[2])) for r in ranked.select("archive", "member", "line").collect())

    assert numbered(zip_lines, True) == numbered(table_lines, False)

    # Ingest every dataset from the ZIP lines into one warehouse.
    warehouse = new_work_root(spark, "test-e2e")
    for name in DATASETS:
        from_zip = ingest.ingest_dataset(zip_lines, name, warehouse)
        from_table = ingest.ingest_dataset(table_lines, name, new_work_root(spark, "test-e2e-table"))
        assert from_zip.count() == from_table.count()

    # Code lists rebuilt from the help pages; the raw folder feeds the models.
    codebooks = Codebooks(codebooks_from_pages(read_table(spark, sf001, "meta_pages")))
    mart = Models(spark, f"{warehouse}/raw", codebooks=codebooks).agg_indiv_contr_by_cand
    raw_folder = str(tmp_path / "raw_copy")
    os.makedirs(raw_folder)
    for name in ("candidate_master", "cand_comm_linkage", "individual_contributions"):
        spark.read.parquet(f"{warehouse}/raw/{name}.parquet").write.parquet(f"{raw_folder}/{name}.parquet")
    codebooks.table.write.parquet(f"{raw_folder}/codebooks.parquet")
    assert mart.count() > 0
    assert_same(mart, duck(raw_folder), models_sql.model_query("agg_indiv_contr_by_cand"))


def test_discovery_from_landed_files_matches_discovery_from_lines(spark, sf001, tmp_path):
    import datetime as dt

    from campaignlake.sources.archives import discover_archives, discover_landed_archives

    landing = str(tmp_path / "landing")
    lines = land_archives(spark, sf001, landing)
    as_of, run_date = dt.date(2024, 6, 1), "2024-06-01"
    from_files = {
        "/".join(r["archive"].split("/")[-2:]): (r["dataset"], r["cycle"], r["staged_name"], r["members"])
        for r in discover_landed_archives(spark, landing, as_of, run_date).collect()
    }
    from_lines = {
        "/".join(r["archive"].split("/")[-2:]): (r["dataset"], r["cycle"], r["staged_name"], r["members"])
        for r in discover_archives(lines.withColumn("landed_at", F.current_timestamp()), as_of, run_date).collect()
    }
    assert from_files == from_lines and len(from_files) == 18


def test_ingest_from_landing_opens_only_the_dataset(spark, sf001, tmp_path):
    from campaignlake.__main__ import main
    from campaignlake.sources.archives import landed_lines

    landing = str(tmp_path / "landing")
    land_archives(spark, sf001, landing)
    opened = landed_lines(spark, landing, "cand_comm_linkage").select("archive").distinct().collect()
    assert {r[0].rsplit("/", 1)[-1][:3] for r in opened} == {"ccl"}
    warehouse = new_work_root(spark, "test-landing")
    assert main(["ingest", "cand_comm_linkage", "--landing", landing, "--warehouse", warehouse]) == 0
    via_zip = spark.read.parquet(f"{warehouse}/raw/cand_comm_linkage.parquet").count()
    table_lines = read_table(spark, sf001, "bulk_lines")
    via_table = ingest.ingest_dataset(table_lines, "cand_comm_linkage", new_work_root(spark, "test-landing-table")).count()
    assert via_zip == via_table > 0
