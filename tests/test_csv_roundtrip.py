"""Property: any table written as CSV reads back cell for cell."""

import csv
import io
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from exportlens.sources.drops import drop_records

# Cell text drawn from characters that stress the dialect: separators, quotes,
# line breaks, spaces, a non-ASCII letter; never empty (empty reads as NULL).
CELL = st.text(alphabet=st.sampled_from(list('ab ,"\r\néx')), min_size=1, max_size=6)


@st.composite
def tables(draw):
    width = draw(st.integers(min_value=1, max_value=4))
    header = [f"c{i}" for i in range(width)]
    rows = draw(st.lists(st.lists(CELL, min_size=width, max_size=width), min_size=1, max_size=5))
    return header, [r for r in rows if not (width == 1 and r[0].strip("\r\n") == "")]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(tables(), st.sampled_from(["\n", "\r\n"]), st.booleans()),
                min_size=1, max_size=4))
def test_written_tables_read_back(spark, files):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = {}
    for i, ((header, rows), newline, bom) in enumerate(files):
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator=newline, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(header)
        writer.writerows(rows)
        folder = os.path.join(root, f"run-{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "Orders.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(("\ufeff" if bom else "") + buf.getvalue())
        expected[(f"run-{i}", 0)] = header
        for n, row in enumerate(rows, start=1):
            expected[(f"run-{i}", n)] = row
    got = {(r.folder, r.row_no): list(r.cells) for r in drop_records(spark, root).collect()}
    assert got == expected
