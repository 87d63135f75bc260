"""Plan checks: native steps stay in the JVM, scans read only what they need."""

import os
import re

from feedyard.operators import filejobs as fj
from feedyard.plans import accounts, extracts, feeds


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)\n", plan)


def test_native_steps_run_without_python(spark, small, capsys):
    plan = plan_of(accounts.apply_account_steps(spark, small), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "Project" in plan


def test_row_function_is_arrow_batched(spark, small, capsys):
    plan = plan_of(accounts.tier_by_row_function(spark, small), capsys)
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_lookup_scans_only_the_columns_it_uses(spark, small, capsys):
    plan = plan_of(accounts.lookup_first_match(spark, small), capsys)
    schemas = read_schemas(plan)
    assert any(s == "struct<record_id:bigint,account_number:string>" for s in schemas), schemas
    assert all("address" not in s and "balance" not in s for s in schemas)


def test_listing_jobs_do_not_read_sizes_they_do_not_need(spark, small, capsys):
    plan = plan_of(feeds.filter_files_by_name(spark, small), capsys)
    assert all("size" not in s and "listed_at" not in s for s in read_schemas(plan))
    assert "EqualTo(kind,file)" in re.search(r"PushedFilters: \[.*\]", plan).group(0)


def test_file_listing_never_reads_content(spark, tmp_path, capsys):
    (tmp_path / "a.bin").write_bytes(b"123")
    df = fj.read_files(spark, str(tmp_path)).select("path", "size")
    plan = plan_of(df, capsys)
    assert all("content" not in s for s in read_schemas(plan))
    assert df.first()["size"] == 3


def test_csv_parse_reads_the_lines_at_most_four_times(spark, small, capsys):
    plan = plan_of(extracts.read_delimited(spark, small), capsys)
    scans = re.findall(r"Scan parquet [^\n]*extract_lines", plan)
    scans = scans or [m for m in re.findall(r"\(\d+\) Scan parquet", plan)]
    assert 1 <= len(scans) <= 4, len(scans)
    assert os.path.basename(small) == "sf0.001"
