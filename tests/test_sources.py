"""Posting decoding, salary-page extraction and file round trips."""

import os
import tempfile

from pyspark.sql import types as T

from visalens.operators import cleaning, profiles
from visalens.sources import files
from visalens.sources.postings import decode_postings
from visalens.sources.salary_pages import ingest_salary_pages
from visalens.sources.tables import POSTINGS_RAW, SALARY_PAGES


def test_decode_postings(spark):
    # Made-up scraped rows for the test, including a header line read as data.
    raw = spark.createDataFrame(
        [
            ("b'Data Analyst'", "b'Acme, Inc.'", "b'Austin, TX'", r"b'We\xe2\x80\x99re hiring\nNow \\n 100%+'", "a.csv"),
            ('b"It\'s Data"', "Plain Co", "b''", None, "b.csv"),
            ("title", "company", "location", "job description", "b.csv"),
            ("b'", "b'x\\'y'", None, r"b'tab\there \\x41'", "c.csv"),
        ],
        POSTINGS_RAW,
    )
    rows = decode_postings(raw).collect()
    assert len(rows) == 3
    assert rows[0].description == "We’re hiring\nNow \\n 100%+"
    assert rows[0].company == "Acme, Inc."
    assert rows[1].title == "It's Data" and rows[1].company == "Plain Co" and rows[1].location == ""
    assert rows[1].description is None
    assert rows[2].title == "b'" and rows[2].company == "x'y" and rows[2].description == "tab\there \\x41"


# A made-up result page for the test (employers, salaries and dates are invented).
PAGE = """<html><table><thead><tr><th> Employer </th><th>Job Title</th><th>BASE SALARY</th><th>Location</th>
<th>Submit Date </th><th>Start Date</th><th>Case Status</th></tr></thead><tbody>
<tr><td><a href="/e?x=1">ACME, INC.</a></td><td>SOFTWARE ENGINEER</td><td>96,900</td><td>SAN JOSE, CA</td>
<td>09/09/2019</td><td>11/30/2019</td><td>CERTIFIED</td></tr>
<tr><td>A &amp; B  </td><td>DATA ANALYST</td><td>n/a</td><td>AUSTIN</td><td>13/45/2019</td><td>01/02/2020</td><td>DENIED</td></tr>
</tbody></table></html>"""
EMPTY = "<html><table><tr><th>Employer</th><th>Job Title</th></tr></table></html>"


def test_ingest_salary_pages(spark):
    import datetime

    pages = spark.createDataFrame(
        [(7, "software*", 2019, datetime.datetime(2020, 1, 1), PAGE), (8, "data analyst*", 2019, datetime.datetime(2020, 1, 2), EMPTY)],
        SALARY_PAGES,
    )
    rows = ingest_salary_pages(pages).orderBy("row_number").collect()
    assert [(r.page_id, r.row_number) for r in rows] == [(7, 1), (7, 2)]
    first, second = rows
    assert first.employer == "ACME INC." and first.base_salary == 96900 and first.location == "SAN JOSE CA"
    assert first.state == "CA" and first.year == 2019 and first.month == 9
    assert str(first.start_date) == "2019-11-30"
    assert second.employer == "A & B  " and second.base_salary is None and second.submit_date is None
    assert second.state == "AUSTIN" and second.year is None


def test_records_round_trip(spark):
    df = spark.createDataFrame([("a\nb", "x-+*-y", "q\"uote"), ("plain", "c", "d")], "t string, c string, d string")
    out = os.path.join(tempfile.mkdtemp(prefix="visalens-rec-"), "records")
    files.write_records(df.repartition(2), out)
    back = files.read_records(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_profile_records_round_trip(spark):
    prof = spark.createDataFrame(
        [("Acme", "Data Analyst", 5, 1 << 20, 3), ("Zoven", "None", 0, 0, 0), ("Odd (Co)", "Web Developer", 1, 2, 4)],
        "company string, role string, language_mask long, skill_mask long, degree_mask long",
    )
    out = tempfile.mkdtemp(prefix="visalens-prof-")
    profiles.write_profile_records(prof, out)
    back = files.read_tuple_lines(spark, os.path.join(out, "skills"), profiles.RECORD_FIELDS).collect()
    got = {(r.company, r.role, r.mask, r.degree_mask) for r in back}
    assert ("Acme", "Data Analyst", 1 << 20, 3) in got and ("Zoven", "None", 0, 0) in got
    assert ("Odd Co", "Web Developer", 2, 4) in got  # parentheses do not survive the format


def test_read_csv_binds_by_name(spark):
    d = tempfile.mkdtemp(prefix="visalens-csv-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("state,fiscal_year,employer\nCA,2015,ACME\n")
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("employer,fiscal_year,state\nZOVEN,x,NY\n")
    schema = T.StructType([T.StructField("fiscal_year", T.IntegerType()), T.StructField("employer", T.StringType())])
    rows = sorted(files.read_csv(spark, d, schema).collect(), key=lambda r: r.employer)
    assert [(r.fiscal_year, r.employer) for r in rows] == [(2015, "ACME"), (None, "ZOVEN")]


def test_read_csv_keeps_files_with_other_columns(spark, tmp_path):
    """Made-up files with more, fewer and reordered columns."""
    for name, text in {"a": "x,y\n1,2\n", "b": "y,x,z\n3,4,5\n", "c": "x\n6\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
    key = lambda r: int(r.x)
    assert [(r.x, r.y) for r in sorted(files.read_csv(spark, str(tmp_path), schema).collect(), key=key)] == [(1, 2), (4, 3), (6, None)]
    rows = sorted(files.read_csv(spark, str(tmp_path)).collect(), key=key)
    assert [(r.x, r.y, r.z) for r in rows] == [("1", "2", None), ("4", "3", "5"), ("6", None, None)]


def test_field_count_filter(spark):
    from visalens.sources.tables import SALARY_FILINGS
    import datetime

    d = datetime.date(2019, 1, 2)
    rows = [
        (1, "A", "SOFTWARE", 1, "X CA", d, d, "CERTIFIED", "CA", 2019, 1),
        (2, "A", None, 1, "X CA", d, d, "CERTIFIED", "CA", 2019, 1),
        (3, "A", "SOFTWARE", 1, "X CA", d, d, "CERTIFIED", "CA", 2019, None),
    ]
    got = {r.row_index: (r.fields, r.kept) for r in cleaning.filing_field_count_filter(spark.createDataFrame(rows, SALARY_FILINGS)).collect()}
    assert got == {1: (11, True), 2: (11, True), 3: (10, False)}


def test_read_positional_and_views(spark, sf0001):
    from visalens.sources.tables import register_views

    d = tempfile.mkdtemp(prefix="visalens-tsv-")
    # Made-up tab-separated rows for the test.
    with open(os.path.join(d, "a.tsv"), "w") as f:
        f.write("url\tid\tx\tcat\n\"u1\"\t1\tz\t\"news\"\n\"u2\"\tbad\tz\t?\n")
    rows = files.read_positional(
        spark, d, [(0, "url", T.StringType()), (1, "id", T.LongType()), (3, "category", T.StringType())], sep="\t"
    ).orderBy("url").collect()
    assert [(r.url, r.id, r.category) for r in rows] == [('"u1"', 1, '"news"'), ('"u2"', None, "?")]
    assert "petitions_raw" in register_views(spark, sf0001)
    assert spark.sql("SELECT COUNT(*) FROM petitions_raw").first()[0] > 0
