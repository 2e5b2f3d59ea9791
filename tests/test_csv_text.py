"""The drop-file CSV reader on hand-written files with every dialect quirk."""

import csv
import io
import os

from pyspark.sql import functions as F

from exportlens.sources.csv_text import body_lines, read_lines, records
from exportlens.sources.drops import FILE_KEY, drop_records, file_facts

# Made-up files: BOM + CRLF + no final newline; doubled quotes, outer spaces and
# non-ASCII; short, long, blank and whitespace-only lines; a quoted CRLF.
FILES = {
    "exports/2021-09-07/run-1/Customers.csv":
        '\ufeffId,Full_Name,Address\r\n1,Ann,"1 Main St, Town"\r\n2, Bob ,"a ""q"", b"\r\n3,Çé,x',
    "exports/2021-09-07/run-1/Orders.csv":
        'Id,Order_Status,Order_Total\n1,COMPLETE\n2,COMPLETE,5,extra\n\n   \n3,"multi\r\nline",7\n',
    "exports/2021-09-08/run-2/Orders.csv":  # quotes inside plain cells, text after a closing quote
        'Id,Items\n1,5" pipe\n2,"ab"cd\n3,6" and 7"\n4,"a ""\nb"" c",9"\n5,"x\n5"" y\nz, ""\n"" w"v"\n6,"last, open\nline',
    "exports/2021-09-08/run-2/Order.csv": "Id,Order_Status\n",
    "exports/2021-09-08/run-2/Customers.csv": "",
}


def write_files(root):
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)


def python_csv(text):
    body = text[1:] if text.startswith("\ufeff") else text
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]


def expected():
    out = {}
    for rel, text in FILES.items():
        folder, name = rel.rsplit("/", 1)
        for i, row in enumerate(python_csv(text)):
            out[(folder, name, i)] = [c if c != "" else None for c in row]
    return out


def test_records_match_python_csv(spark, scratch):
    write_files(scratch)
    got = {(r.folder, r.file_name, r.row_no): list(r.cells)
           for r in drop_records(spark, scratch).collect()}
    assert got == expected()
    assert got[("exports/2021-09-07/run-1", "Orders.csv", 4)][1] == "multi\r\nline"
    assert got[("exports/2021-09-07/run-1", "Orders.csv", 3)] == ["   "]


def test_small_splits_give_the_same_rows(spark, scratch):
    write_files(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        lines = read_lines(spark, scratch)
        assert lines.select("_block").distinct().count() > 3
        got = {(r.folder, r.file_name, r.row_no): list(r.cells)
               for r in records(lines, FILE_KEY).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == expected()


def test_bodies_parse_like_files(spark):
    rows = [(rel.rsplit("/", 1)[0], rel.rsplit("/", 1)[1], text) for rel, text in FILES.items()]
    df = spark.createDataFrame(rows, "folder string, file_name string, body string")
    got = {(r.folder, r.file_name, r.row_no): list(r.cells)
           for r in records(body_lines(df, FILE_KEY), FILE_KEY).collect()}
    assert got == expected()


def test_file_facts(spark, scratch):
    write_files(scratch)
    facts = {r.file_name + r.folder[-1]: r for r in file_facts(drop_records(spark, scratch)).collect()}
    orders = facts["Orders.csv1"]
    assert (orders.key_column, orders.data_rows, orders.ragged_rows) == ("Id", 4, 3)
    assert facts["Order.csv2"].data_rows == 0
    assert "Customers.csv2" not in facts
    assert facts["Customers.csv1"].header[0] == "Id"
    assert F is not None


def test_roots_with_spaces_keep_folder_names(spark, scratch):
    import os
    root = os.path.join(scratch, "drop zone")
    write_files(root)
    folders = {r.folder for r in read_lines(spark, root).select("folder").distinct().collect()}
    assert folders == {"exports/2021-09-07/run-1", "exports/2021-09-08/run-2"}


def test_read_csv_table_names_columns_by_header(spark, scratch):
    import os

    import pytest

    from exportlens.sources.drops import read_csv_table
    write_files(scratch)
    df = read_csv_table(spark, os.path.join(scratch, "exports/2021-09-07/run-1"), "Customers.csv")
    assert df.columns == ["Id", "Full_Name", "Address"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "Ann", "1 Main St, Town"),
                                                      ("2", " Bob ", 'a "q", b'), ("3", "Çé", "x")]
    with pytest.raises(ValueError, match="no header row"):
        read_csv_table(spark, os.path.join(scratch, "exports/2021-09-08/run-2"), "Customers.csv")


def test_one_folder_leaves_out_its_subfolders_and_plus_signs_stay(spark, scratch):
    from exportlens.sources.csv_text import read_lines
    from exportlens.sources.drops import read_csv_table
    for folder, row in (("a+b", "1"), ("a+b/archive", "2")):
        os.makedirs(f"{scratch}/{folder}", exist_ok=True)
        with open(f"{scratch}/{folder}/Orders.csv", "w") as file:
            file.write(f"Id\n{row}\n")
    assert [r.Id for r in read_csv_table(spark, f"{scratch}/a+b", "Orders.csv").collect()] == ["1"]
    assert {r.folder for r in read_lines(spark, scratch).collect()} == {"a+b", "a+b/archive"}
