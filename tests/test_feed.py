"""The CSV export parser against a brute-force parse with Python's csv module."""

import csv

import pandas as pd
import pytest

from roadlens import queries
from roadlens.sources import feed
from roadlens.sources.tables import feed_lines

NUMERIC = {
    "dr_number", "time_occurred", "area_id", "reporting_district", "crime_code",
    "victim_age", "premise_code",
}


def _py_fields(line):
    """Fields of one line, or None when the line is not valid RFC 4180."""
    inside = False
    i = 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if inside and i + 1 < len(line) and line[i + 1] == '"':
                i += 2
                continue
            inside = not inside
        i += 1
    if inside:
        return None
    return next(csv.reader([line], strict=False))


def _null(v):
    if v is None or v in feed.NULL_TOKENS or v.strip() == "":
        return None
    return v


def brute_force(lines: pd.DataFrame):
    rows, bad = [], []
    for name, group in lines.sort_values("line_no").groupby("file_name"):
        header_line = group.iloc[0].line
        header = _py_fields(header_line)
        for r in group.iloc[1:].itertuples():
            if r.line.strip() == "" or r.line == header_line:
                continue
            fields = _py_fields(r.line)
            if fields is None or len(fields) != len(header):
                bad.append((name, r.line_no))
                continue
            m = dict(zip(header, fields))
            out = {}
            ok = True
            for h, col in feed.HEADER_COLUMNS.items():
                v = _null(m.get(h))
                if col is None:
                    if v is None:
                        out["latitude"] = out["longitude"] = None
                    else:
                        try:
                            lat, lon = v.strip().strip("()").split(",")
                            out["latitude"], out["longitude"] = float(lat), float(lon)
                        except ValueError:
                            ok = False
                elif col in NUMERIC and v is not None:
                    try:
                        out[col] = int(v.strip())
                    except ValueError:
                        ok = False
                else:
                    out[col] = v
            if not ok:
                bad.append((name, r.line_no))
                continue
            out["file_name"], out["line_no"] = name, r.line_no
            rows.append(tuple(out.get(c) for c in feed.OUTPUT_COLUMNS))
    return rows, bad


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
def test_feed_ingest_matches_brute_force(spark, request, where):
    data_dir = request.getfixturevalue(where)
    lines = feed_lines(spark, data_dir)
    want_rows, want_bad = brute_force(lines.toPandas())
    rows, quarantine = feed.parse_feed(lines)
    got = [tuple(r) for r in rows.collect()]
    assert sorted(got, key=lambda r: (r[-2], r[-1])) == sorted(want_rows, key=lambda r: (r[-2], r[-1]))
    got_bad = sorted((r.file_name, r.line_no) for r in quarantine.collect())
    assert got_bad == sorted(want_bad)
    assert queries.csv_feed_ingest(spark, data_dir).columns == feed.OUTPUT_COLUMNS


def test_split_fields_handles_quotes_and_empty_fields(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame(
        [(',a,,"b,c","say ""hi""",',), ('"(1.5, -2)"\t',), ("x",)], "line string"
    )
    got = [r[0] for r in df.select(feed.split_fields(df.line)).collect()]
    assert got == [["", "a", "", "b,c", 'say "hi"', ""], ["(1.5, -2)\t"], ["x"]]


def test_file_summary_counts_add_up(spark, medium_dir):
    lines = feed_lines(spark, medium_dir)
    summary = queries.feed_file_summary(spark, medium_dir).toPandas()
    per_file = lines.groupBy("file_name").count().toPandas().set_index("file_name")["count"]
    for r in summary.itertuples():
        assert r.data_lines + r.blank_lines + r.repeated_headers + r.malformed_lines == per_file[r.file_name] - 1
        assert r.layout in ("new", "old", "other")


def test_repeated_and_missing_header_names(spark):
    """Of columns with the same name the first counts, also where the name is empty."""
    lines = ["DR Number,Address,,,Address", "17,A ST,x,y,B ST", "x,A ST,,,", "18,,,,C ST"]
    table = spark.createDataFrame([(n, "f", n + 1, line) for n, line in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    rows, bad = feed.parse_feed(table)
    assert sorted((r["dr_number"], r["address"]) for r in rows.collect()) == [(17, "A ST"), (18, None)]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "unreadable")]
