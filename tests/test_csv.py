"""CSV extracts are stored in files of limited length."""

from tabselect.sources.csv import scan_csv, write_csv


def test_long_tables_are_stored_in_several_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = [(n, text) for n, text in enumerate(["a,b", 'say "x"', "two\nlines", "", None] * 5)]
    table = spark.createDataFrame(rows, "n bigint, text string").coalesce(1)
    write_csv(table, path, file_rows=10)
    found = scan_csv(spark, path, table.schema)
    assert len(found.inputFiles()) == 3
    assert sorted(map(tuple, found.collect())) == rows
