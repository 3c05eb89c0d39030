"""Reports written from a stored refresh equal those built from the raw tables."""

from crmlake.plans import jobs, refresh, reports, sales_reports
from crmlake.sources.raw import EXPORTS, as_raw
from tests.helpers import spark_rows


def test_reports_come_from_the_stored_refresh(spark, data_dir, tmp_path):
    folder, exports, root = f"{data_dir}/odd", tmp_path / "exports", str(tmp_path / "warehouse")
    for table in EXPORTS:
        raw = as_raw(spark.read.parquet(f"{folder}/{table}.parquet"), table)
        kept = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        raw.write.options(**kept).csv(str(exports / f"{table}.csv"))
    refresh.build_warehouse(spark, str(exports), root, on_failure="warn")
    exports.rename(tmp_path / "gone")

    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse").rglob("*") if p.is_file()}
    counts = {r.report_name: r.row_count for r in sales_reports.write_sales_reports(spark, root).collect()}
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert set(counts) == set(sales_reports.REPORTS)
    for name in sales_reports.REPORTS:
        stored = sales_reports.read_report(spark, root, name)
        assert stored.count() == counts[name]
        assert spark_rows(stored) == spark_rows(getattr(jobs, f"report_{name}")(spark, folder)), name


def test_completion_by_type(spark):
    labels = [("call", 1), ("call", 0), ("fax", 1), (None, 0)]
    acts = spark.createDataFrame(labels, "activity_type_label string, is_done int")
    types = spark.createDataFrame([(1, "call", "Call"), (2, "mail", "Mail")], "activity_type_id int, activity_type_key string, activity_name string")
    got = {tuple(r) for r in reports.activity_completion_by_type(acts, types).collect()}
    assert got == {(1, "Call", 2, 1, 0.5), (0, None, 2, 1, 0.5)}
