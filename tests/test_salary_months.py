"""Monthly salary figures from a stream of result pages.  All pages are made up."""

import datetime

from helpers import as_multiset, rows_of
from visalens.sources.tables import SALARY_PAGES, salary_pages
from visalens.streaming.current_table import merge_batch, read_current
from visalens.streaming.salary_months_stream import current_months, salary_month_stream, start_month_stream

NOW = datetime.datetime(2020, 1, 1)


def page(*filings: tuple[str, str]) -> str:
    rows = "".join(f"<tr><td>A</td><td>{salary}</td><td>{day}</td></tr>" for salary, day in filings)
    return f"<table><tr><th>Employer</th><th>Base Salary</th><th>Submit Date</th></tr>{rows}</table>"


FIRST = page(("100", "05/01/2019"), ("300", "05/02/2019"), ("n/a", "06/01/2019"), ("900", "soon"))
LATE = page(("50", "05/03/2019"), ("100", "05/01/2019"))


def test_refetched_and_late_pages_over_a_restart(spark, tmp_path):
    source, table, progress = (str(tmp_path / name) for name in ("pages", "months", "progress"))
    batches = [
        [(1, "software*", 2019, NOW, FIRST), (2, "software*", 2019, NOW, FIRST)],
        [(3, "software*", 2019, NOW, FIRST), (4, "data*", 2019, NOW, FIRST), (5, "software*", 2019, NOW, LATE)],
    ]
    for rows in batches:  # each start picks up where the last one stopped
        spark.createDataFrame(rows, SALARY_PAGES).write.mode("append").parquet(source)
        start_month_stream(spark, source, table, progress, max_files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in current_months(spark, table).collect()} == {
        ("software*", 2019, 5, 4, 137.5, 50, 300), ("software*", 2019, 6, 1, None, None, None),
        ("data*", 2019, 5, 2, 200.0, 100, 300), ("data*", 2019, 6, 1, None, None, None),
    }


def test_batch_size_does_not_matter(spark, sf0001, tmp_path):
    source, table = str(tmp_path / "pages"), str(tmp_path / "months")
    salary_pages(spark, sf0001).orderBy("html").repartition(4).write.parquet(source)
    start_month_stream(spark, source, table, str(tmp_path / "progress"), max_files_per_trigger=1).awaitTermination()
    assert as_multiset(rows_of(current_months(spark, table))) == as_multiset(rows_of(salary_month_stream(spark, sf0001)))


def test_a_repeated_batch_replaces_its_own_version(spark, tmp_path):
    total = lambda rows: rows.groupBy("k").agg({"n": "sum"}).toDF("k", "n")
    batch = lambda n: spark.createDataFrame([("a", n)], "k string, n long")
    merge_batch(batch(1), 0, str(tmp_path), total)
    for _ in range(2):
        merge_batch(batch(10), 1, str(tmp_path), total)
    assert [tuple(r) for r in read_current(spark, str(tmp_path)).collect()] == [("a", 11)]
