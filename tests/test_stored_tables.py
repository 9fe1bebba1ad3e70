"""CSV extracts, orders stored by month, and analyses and reports over stored tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.reports import findings_report, read_findings, write_marts
from ledgerline.plans.star import Star
from ledgerline.sources.csv_extract import load_csv_extract, load_report, read_broken_records
from ledgerline.sources.raw import RAW_SCHEMAS, RawTables
from ledgerline.sources.star import STAR_TABLES, StarFiles
from tests.compare import diff_rows, same_rows
from tests.fixtures import customer, item, order, raw_tables


def test_csv_cells_arrive_unchanged_and_broken_records_are_set_aside(spark):
    work = tempfile.mkdtemp(prefix="ledgerline-csv-")
    for name, schema in RAW_SCHEMAS.items():
        with open(os.path.join(work, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(",".join(schema.names) + "\n")
            if name == "raw_sellers":  # made-up cells with everything that may go wrong
                file.write('s1,1," São ""Paulo""\\ ,\r\n\n é ",SP\n')
                file.write("s2\n")                       # too few fields
                file.write('s3,3,nan,RJ,x\n')            # too many
                file.write('s4,4,"","  "\n')
                file.write("s5,five,city,SP\n")          # no number
                file.write('s6,6,"broken ""and""\nlong"\n')
                file.write("s7,7,nan,\\\ns7,7,nan,\\\n")
    out = os.path.join(work, "tables")
    raw = load_csv_extract(spark, work, out)
    assert sorted(map(tuple, raw.raw_sellers.collect()), key=str) == [
        ("s1", 1, ' São "Paulo"\\ ,\r\n\n é ', "SP"), ("s4", 4, None, "  "), ("s7", 7, "nan", "\\"), ("s7", 7, "nan", "\\")]
    assert raw.raw_orders.count() == 0
    broken = [tuple(r) for r in read_broken_records(spark, out).collect()]
    assert sorted(broken) == [("raw_sellers", record) for record in ("s2", "s3,3,nan,RJ,x", "s5,five,city,SP", 's6,6,"broken ""and""\nlong"')]
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_report(spark, out).collect()}
    assert len(report) == sum(len(schema) for schema in RAW_SCHEMAS.values())
    assert report["raw_sellers", "seller_city"] == (4, 4, 3, 2, len(' São "Paulo"\\ ,\r\n\n é ') + 6)
    assert report["raw_sellers", "seller_zip_code_prefix"] == (4, 4, 4, 3, None) and report["raw_orders", "order_id"] == (0, 0, 0, 0, 0)
    load_csv_extract(spark, work, out)
    assert read_broken_records(spark, out).count() == 4  # a rerun replaces


def _extracts(spark):
    old = [order("o1", "c1", "shipped", "2016-01-05 10:00:00"), order("o2", "c1", "delivered", "2016-02-05 10:00:00"),
           order("o3", "c2", "delivered", "2016-03-05 10:00:00"), order("o4", "c2", "delivered", None), order("o5", "c2", "delivered", "2016-04-01 00:00:00")]
    later = {"extracted": "2016-06-01 00:00:00"}
    new = [order("o1", "c1", "delivered", "2016-01-05 10:00:00", **later),          # changes in its month
           order("o2", "c1", "delivered", "02/05/2016 10:00:00", **later),          # the same order, written in another way
           order("o3", "c2", "delivered", "2016-05-05 10:00:00", **later),          # moves, and leaves its month empty
           order("o5", "nobody", "delivered", "2016-04-01 00:00:00", **later),      # its customer is no longer known
           order("o6", "c2", "delivered", "2016-01-09 10:00:00", **later)]
    tables = {"raw_customers": [customer("c1", "p1"), customer("c2", "p2")], "raw_order_items": [item("o1", 1, "5.00")]}
    return [raw_tables(spark, raw_orders=rows, **tables) for rows in (old, new, old + new)]


@pytest.fixture(scope="module")
def stored_star(spark, sf_odd):
    folder = tempfile.mkdtemp(prefix="ledgerline-star-")
    jobs.star_schema_load(spark, sf_odd, folder).collect()
    return folder


def test_a_load_reads_each_raw_table_once(spark, sf_odd, stored_star):
    star = Star.from_raw(spark, sf_odd).pin_sources()
    raw_files = {f for name in ("raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_product_costs") for f in getattr(star.raw, name).inputFiles()}
    for name in STAR_TABLES:
        assert not raw_files & set(star.table(name).inputFiles()), name
    assert raw_files & set(Star.from_raw(spark, sf_odd).fact_order_items.inputFiles())
    log = spark.read.schema(star.cleaning_log.schema).json(os.path.join(stored_star, "cleaning_log"))
    assert same_rows(log, Star.from_raw(spark, sf_odd).cleaning_log) and log.count() == 9


@pytest.mark.parametrize("name", ["rfm_segment_summary", "measures_by_seller_state", "revenue_mtd", "payment_summary", "ttest_slow_states", "dq_primary_keys"])
def test_a_stored_star_gives_what_the_extract_gives(spark, sf_odd, stored_star, name):
    job = getattr(jobs, name)
    assert not diff_rows([tuple(r) for r in job(spark, None, star_dir=stored_star).collect()], [tuple(r) for r in job(spark, sf_odd).collect()])


def test_a_stored_star_reads_the_months_asked_for(spark, stored_star):
    orders = StarFiles(spark, stored_star).fact_orders
    month = orders.where("purchase_month <> 'none'").agg(F.min("purchase_month")).first()[0]
    one = orders.where(F.col("purchase_month") == month)
    assert one.count() == orders.where(F.date_format("order_purchase_date", "yyyy-MM") == month).count() > 0
    assert month in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_report_takes_its_figures_from_the_stored_document(spark, stored_star):
    out = tempfile.mkdtemp(prefix="ledgerline-report-")
    got = {(r.section, r.figure): r.value for r in jobs.findings_report(spark, None, star_dir=stored_star, out_dir=out).collect()}
    analyses = jobs.analytics(spark, None, stored_star)
    assert len(got) == 12
    assert got[1, "gini_coefficient"] == pytest.approx(analyses.revenue_gini.first().gini, abs=5e-5)
    assert got[7, "at_risk_revenue"] == float(analyses.at_risk_summary.first().at_risk_revenue)
    fixed = analyses.delay_review_regression.where("model = 'state_fixed_effects'").first()
    assert got[3, "state_demeaned_slope_per_day"] == pytest.approx(fixed.slope, abs=5e-5)
    richest = max(analyses.rfm_segment_summary.collect(), key=lambda r: r.total_revenue)
    assert got[1, "top_segment_pct_of_revenue"] == richest.pct_of_revenue


def test_report_of_a_document_with_missing_figures(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerline-report-"), "findings")
    spark.createDataFrame([('{"gini": {"gini": 0.12345}, "segments": [], "top_shares": [{"top_fraction": 0.2, "top_share_pct": 50.0}]}',)], "value string").write.text(path)
    got = {r.figure: r.value for r in findings_report(read_findings(spark, path)).collect()}
    assert len(got) == 12 and {k: v for k, v in got.items() if v is not None} == {"gini_coefficient": 0.1235, "top_20pct_customers_revenue_share": 50.0}


def test_findings_build_on_the_written_marts(spark, sf_small):
    out = tempfile.mkdtemp(prefix="ledgerline-marts-")
    a = jobs.pinned_analytics(spark, sf_small)
    write_marts(a, out)
    assert not a.order_review_dataset.inputFiles()  # stored once for all analyses of reviews
    assert {path.split("/")[-2] for path in a.at_risk_customers.inputFiles()} == {"at_risk_customers"}
    assert {path.split("/")[-2] for path in a.top_segment_revenue_pct.inputFiles()} == {"customer_rfm"}
    assert same_rows(a.rfm_segments, jobs.rfm_segments(spark, sf_small))
