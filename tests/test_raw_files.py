"""Files as other tools leave them.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from visalens.sources import files
from visalens.sources.petition_files import ingest_petition_files
from visalens.sources.posting_files import HEADER_LINE, ingest_posting_files


def test_posting_files_split_lines_literally(spark, tmp_path):
    texts = {
        "a b.csv": [HEADER_LINE, '"Open-+*-b\'Acme\'-+*-Austin-+*-b"It\'s\\n"', 'Next"-+*-B-+*--+*-', "too-+*-few", HEADER_LINE, ""],
        "c.csv": [HEADER_LINE, "x-+*-+*-y-+*-z-+*-w", "1-+*-2-+*-3-+*-4-+*-5"],
    }
    for name, lines in texts.items():
        folder = tmp_path / "raw files" / f"source_file={name}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes("\r\n".join(lines).encode() + b"\r")
    postings, malformed = ingest_posting_files(spark, str(tmp_path / "raw files"), str(tmp_path / "out"))
    assert postings.columns == ["title", "company", "location", "description", "source_file"]
    assert sorted(map(tuple, postings.collect())) == [
        ('"Open', "Acme", "Austin", "It's\n", "a b.csv"), ('Next"', "B", "", "", "a b.csv"), ("x", "+*-y", "z", "w", "c.csv"),
    ]
    assert sorted(map(tuple, malformed.collect())) == [("", "a b.csv"), ("1-+*-2-+*-3-+*-4-+*-5", "c.csv"), ("too-+*-few", "a b.csv")]


def test_read_csv_infers_only_lossless_integers(spark, tmp_path):
    folder = tmp_path / "100% yearly+files {x}"
    folder.mkdir()
    (folder / "a.csv").write_text('year,zip,count,note\n2015,01234,"1,000"," two\nlines, ""quoted"" "\n,94000,2,\n')
    (folder / "b c.csv").write_text("note,id,year\n x ,7,-3\n")
    (folder / "empty.csv").write_text("")
    rows = files.read_csv(spark, str(tmp_path / "100% yearly+files *"), infer=True)
    assert dict(rows.dtypes) == {"year": "int", "zip": "string", "count": "string", "note": "string", "id": "int"}
    got = sorted(((r.year, r.zip, r["count"], r.note, r.id) for r in rows.collect()), key=repr)
    assert got == [(-3, None, None, " x ", 7), (2015, "01234", "1,000", ' two\nlines, "quoted" ', None), (None, "94000", "2", None, None)]


def test_read_csv_looks_columns_up_in_one_expression(spark, tmp_path):
    """Otherwise the code for a wide table is too long to be compiled, and every row is slow."""
    names = [f"c{i}" for i in range(40)]
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(["x", "2147483648", *map(str, range(38))]) + "\n")
    (tmp_path / "b.csv").write_text("c1,c0,c1\n5,6,7\n")
    rows = files.read_csv(spark, str(tmp_path), infer=True)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction(") == 1 and "array_position" not in plan
    assert [kind for _, kind in rows.dtypes] == ["string"] * 2 + ["int"] * 38
    assert sorted(map(tuple, rows.collect()), key=repr) == [("6", "5", *[None] * 38), ("x", "2147483648", *range(38))]


def test_petition_files_keep_the_tables_types(spark, tmp_path):
    (tmp_path / "2010.csv").write_text("state,employer,initial_approvals,fiscal_year\nCA,ACME,12,2010\n")
    (row,) = ingest_petition_files(spark, str(tmp_path)).collect()
    assert (row.fiscal_year, row.initial_approvals, row.tax_id, row.state) == (2010, "12", None, "CA")


def test_one_pass_writes_sound_rows_and_quarantine(spark, tmp_path):
    good, bad = files.write_in_two(spark.range(10), F.col("id") % 3 > 0, str(tmp_path / "out"))
    assert [r.id for r in bad.orderBy("id").collect()] == [0, 3, 6, 9] and good.count() == 6
    good, bad = files.write_in_two(spark.range(2), F.lit(True), str(tmp_path / "sound"))
    assert (good.count(), bad.count(), bad.columns) == (2, 0, ["id"])
