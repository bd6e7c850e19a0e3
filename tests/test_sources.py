"""File sources: CSV texts and workbook cells."""

import os

import duckdb

from ticketlake.plans import files


def test_landed_file_row_check(spark, sf001):
    out = {r["file_name"]: r for r in files.landed_file_row_check(spark, sf001).collect()}
    base = sf001
    parquet = dict(duckdb.sql(f"SELECT source_file, count(*) FROM '{base}/incident_extract.parquet' GROUP BY 1").fetchall())
    xlsx = dict(duckdb.sql(f"SELECT file_name, count(DISTINCT row_num) FROM '{base}/workbook_cells.parquet' "
                           "WHERE sheet_name = 'incidents' AND row_num > 1 GROUP BY 1").fetchall())
    csv = {r["source_file"]: 0 for r in files.read_csv_exports(spark, sf001).select("source_file").distinct().collect()}
    for r in files.read_csv_exports(spark, sf001).groupBy("source_file").count().collect():
        csv[r["source_file"]] = r["count"]
    for name, row in out.items():
        expected = {"parquet": parquet, "xlsx": xlsx, "csv": csv}[row["file_format"]].get(name, 0)
        assert row["actual_rows"] == expected
        if row["stated_rows"] is None:
            assert row["matches"] is None
        else:
            assert row["matches"] == (row["stated_rows"] == expected)
