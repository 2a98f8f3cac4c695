"""The CSV reader against a plain Python reading of the same rules."""

import os

from pitchside.schema import MATCH_COLUMNS
from pitchside.sources import feed_csv, tables


def split_line(line):
    """Plain splitter: fields of a line, or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n and line[j] != '"':
                if line[j] == "\\" and j + 1 < n:
                    j += 1
                buf.append(line[j])
                j += 1
            if j >= n:
                return None
            j += 1
            if j < n and line[j] != ",":
                return None
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] or None)
        if j >= n:
            return fields
        i = j + 1


def plain_records(rows):
    files = {}
    for f, no, line in rows:
        files.setdefault(f, []).append((no, line[:-1] if line.endswith("\r") else line))
    out = []
    for f, lines in files.items():
        lines.sort()
        header_line = lines[0][1]
        header = header_line.split(",")
        for no, line in lines[1:]:
            if line == "" or line == header_line:
                continue
            fields = split_line(line)
            if fields is None or len(fields) != len(header):
                continue
            rec = dict(zip(header, fields))
            out.append(tuple(rec.get(c) for c in MATCH_COLUMNS + ["attendance"]) + (f, no))
    return sorted(out, key=repr)


def test_split_fields_cases(spark):
    from pyspark.sql import functions as F

    lines = ['a,b', 'a,', ',', '', '"x,y",z', '"a\\"b",c', '"open,b', '"x"y,z', 'a"b,c', '"",x', '"x\\\\",y']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(feed_csv.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [split_line(s) for s in lines]


def test_reader_matches_plain_reading(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        lines = tables.feed_lines(spark, os.path.join(data_dir, scale))
        expected = plain_records([tuple(r) for r in lines.collect()])
        got = sorted((tuple(r) for r in feed_csv.read_matches_csv(lines).collect()), key=repr)
        assert got == expected


def test_missing_header_column_fails(spark):
    import pytest

    rows = [("f.csv", 1, "season,date"), ("f.csv", 2, "x,y")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="lacks columns"):
        feed_csv.read_matches_csv(lines).collect()
    header_only = spark.createDataFrame([("g.csv", 1, "season,date")], "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="lacks columns"):
        feed_csv.read_matches_csv(header_only).collect()


def test_file_validation_counts(spark):
    header = ",".join(reversed(MATCH_COLUMNS)) + ",attendance"
    rows = [("f.csv", 1, header), ("f.csv", 2, ""), ("f.csv", 3, header), ("f.csv", 4, '"open'),
            ("f.csv", 5, ",".join(["x"] * 13)), ("f.csv", 6, "a,b\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    r = feed_csv.feed_file_validation(lines).first()
    assert r.missing_columns == [] and r.extra_columns == ["attendance"]
    assert (r.data_lines, r.blank_lines, r.repeated_headers, r.malformed_lines) == (1, 1, 1, 2)


def test_text_files_round_trip(spark, data_dir, scratch):
    from collections import defaultdict

    lines = tables.feed_lines(spark, os.path.join(data_dir, "sf0.001"))
    files = defaultdict(list)
    for r in lines.collect():
        files[r.file_name].append((r.line_no, r.line))
    paths = []
    for i, (name, rows) in enumerate(sorted(files.items())):
        path = os.path.join(scratch, f"feed_{i}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
        paths.append((name, path))
    read = feed_csv.lines_from_path(spark, scratch)
    by_path = {f"file:{p}": n for n, p in paths}
    got = sorted(
        (tuple(r)[:-2] + (by_path[r.file_name], r.line_no) for r in feed_csv.read_matches_csv(read).collect()), key=repr
    )
    expected = sorted((tuple(r) for r in feed_csv.read_matches_csv(lines).collect()), key=repr)
    assert got == expected


def test_file_validation_matches_plain_reading(spark, data_dir):
    from collections import defaultdict

    for scale in ("sf0.01", "odd"):
        lines = tables.feed_lines(spark, os.path.join(data_dir, scale))
        files = defaultdict(list)
        for r in lines.collect():
            files[r.file_name].append((r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line))
        expected = {}
        for name, rows in files.items():
            rows.sort()
            header_line = rows[0][1]
            header = header_line.split(",")
            kinds = defaultdict(int)
            for _, line in rows[1:]:
                if line == "":
                    kinds["blank"] += 1
                elif line == header_line:
                    kinds["header"] += 1
                else:
                    fields = split_line(line)
                    kinds["data" if fields is not None and len(fields) == len(header) else "bad"] += 1
            expected[name] = (header, [c for c in MATCH_COLUMNS if c not in header],
                              [h for h in header if h not in MATCH_COLUMNS],
                              kinds["data"], kinds["blank"], kinds["header"], kinds["bad"])
        got = {r.file_name: tuple(r)[1:] for r in feed_csv.feed_file_validation(lines).collect()}
        assert got == expected


def test_large_file_is_split_and_loaded(spark, scratch):
    from pitchside.plans.batch import load_matches

    columns = [*reversed(MATCH_COLUMNS), "attendance"]
    value = {"season": "liga-2016-2017", "competition_day": "1", "goals_home": "2", "date": "01.02.2017", "time": "15:00"}
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as f:
        f.write(",".join(columns) + "\r\n\n")
        f.writelines(",".join({**value, "attendance": str(i)}.get(c, "") for c in columns) + "\r\n" for i in range(2000))
    with open(os.path.join(scratch, "b.csv"), "w", newline="") as f:
        f.write(",".join(MATCH_COLUMNS) + "\nliga-2016-2017,1" + "," * 10 + "\nopen,\"x\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = feed_csv.lines_from_path(spark, scratch)
        numbers = [r.line_no for r in lines.where("file_name LIKE '%a.csv'").collect()]
        assert sorted(numbers) == list(range(1, 2003))
        found = load_matches(lines).collect()
        assert [(r.file_name[-5:], r.line_no) for r in feed_csv.malformed_lines(lines).collect()] == [("b.csv", 3)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.attendance or "" for r in found) == sorted(["", *map(str, range(2000))])
    assert len({r.id for r in found}) == 2001 and {str(r.date) for r in found} == {"2017-02-01 15:00:00"}
    one = feed_csv.lines_from_path(spark, os.path.join(scratch, "b.csv"))
    assert one.count() == 3
