"""Request readers: input texts next to the rows they must give."""

from __future__ import annotations

import json

import pytest

from tasador import config
from tasador.sources import requests as R


def files_frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, content string")


# Made-up request lines for the hand cases below.
GOOD = '{"id": 71, "price": 98500, "surface_covered": 41, "surface_total": 47, "rooms": 2, "floor": 8, ' \
       '"expenses": 31500, "neighborhood": "Almagro", "property_type": "PH"}'


def test_jsonl_lines_and_errors(spark):
    text = GOOD + "\n\n{\"id\": 2, \"price\": \n" + GOOD
    rows = R.read_requests_jsonl(files_frame(spark, [("a.jsonl", text)])).orderBy("line").collect()
    assert [r.line for r in rows] == [1, 3, 4]
    assert rows[1].record is None and rows[1].error.startswith("❌ Error JSON línea 3:")
    assert rows[0].record["neighborhood"] == '"Almagro"'


@pytest.mark.parametrize(
    "text,count,error",
    [
        ("", 0, None),
        ("   \n ", 0, None),
        ('{\n  "price": 1\n}', 1, None),
        ('[{"a": 1}, {"a": 2}]', 2, None),
        ('{"a": 1}\n{"a": 2}', 2, None),
        ("42", 1, "❌ Error: Formato JSON no soportado para predicciones"),
        ('{"a": 1}\n{"a": ', 1, "❌ Error: JSON inválido en el archivo"),
    ],
)
def test_json_documents(spark, text, count, error):
    rows = R.read_requests_json(files_frame(spark, [("doc.JSON", text)])).collect()
    assert len(rows) == count
    if error:
        assert rows[0].position == 0 and rows[0].error == error


def test_csv_requires_canonical_names(spark):
    text = "price,surface_covered,surface_total,rooms,floor,expenses,barrio,property_type\n1,2,3,4,5,6,x,y\n"
    rows = R.read_requests_csv(files_frame(spark, [("r.csv", text)])).collect()
    assert len(rows) == 1 and rows[0].error == "❌ Error: Faltan columnas requeridas en CSV: neighborhood"


def test_csv_cells_as_json_text(spark):
    text = 'notes,price,surface_covered,surface_total,rooms,floor,expenses,neighborhood,property_type\n' \
           '"a, b",150000,,90,2.5,1,0,"Villa ""Sol""",PH\n'
    row = R.read_requests_csv(files_frame(spark, [("r.CSV", text)])).first()
    assert row.record["notes"] == '"a, b"'
    assert row.record["surface_covered"] == "NaN"
    assert row.record["price"] == "150000"
    assert row.record["neighborhood"] == '"Villa \\"Sol\\""'


def test_markdown_blocks_then_tables(spark):
    objects = "# T\n```json\n" + GOOD + "\n```\ntext | with pipe\n```JSON\n[" + GOOD + "," + GOOD + "]\n```\n" \
              "| price | rooms |\n|---|---|\n| 1 | 2 |\n"
    table = "# Title | x\n| price | rooms |\n|---|---|\n| 1 | 2 |\n| 3 |  |\n| 5 | 6 |\n"
    broken = "```json\n" + GOOD + "\n```\n```python\nprint(1)\n```\n"
    prose = "Nothing here.\n"
    df = files_frame(spark, [("a.md", objects), ("b.markdown", table), ("c.MD", broken), ("d.md", prose)])
    rows = R.read_requests_markdown(df).collect()
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    assert len(by["a.md"]) == 3
    assert sorted(r.record["price"] for r in by["b.markdown"]) == ['"1"', '"5"']
    assert len(by["c.MD"]) == 1 and by["c.MD"][0].position == 0 and by["c.MD"][0].error
    assert by["d.md"][0].error == config.MSG_MARKDOWN_NO_DATA


def test_unsupported_suffix(spark):
    rows = R.read_requests(files_frame(spark, [("x/req.txt", GOOD), ("x/req.pkl", "")])).collect()
    assert {(r.position, r.error) for r in rows} == {(0, config.MSG_UNSUPPORTED_FILE)}
    assert len(rows) == 2


def test_jsonl_folder_reader_numbers_lines_across_splits(spark, tmp_path):
    from tasador.sources.requests import read_jsonl_folder

    # Made-up request files: long enough to be cut into several splits, with blank and
    # broken lines in between.
    expected = {}
    for n in range(3):
        lines = []
        for i in range(400):
            if i % 37 == 5:
                lines.append("")
            elif i % 53 == 7:
                lines.append('{"price": 1')
            else:
                lines.append(json.dumps({"id": i, "price": 1000 + i, "file": n, "pad": "x" * (i % 50)}))
        path = tmp_path / f"req_{n}.JSONL"
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        for i, line in enumerate(lines):
            if line.strip():
                expected[(n, i + 1)] = line.startswith('{"id"')
    (tmp_path / "skip.txt").write_text('{"id": 1}', encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_jsonl_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for r in rows:
        n = int(r.source.rsplit("req_", 1)[1].split(".")[0])
        got[(n, r.line)] = r.record is not None
        if r.record is not None:
            assert r.record["id"] == str(r.line - 1)
        else:
            assert r.error.startswith(f"❌ Error JSON línea {r.line}:")
    assert got == expected


def test_folder_reader_gives_file_rows(spark, tmp_path):
    from tasador.sources.requests import read_request_folder

    # Made-up request files of three formats, one unsupported.
    (tmp_path / "a.jsonl").write_text(GOOD + "\n" + GOOD + "\n", encoding="utf-8")
    (tmp_path / "b.md").write_text("```json\n" + GOOD + "\n```\n", encoding="utf-8")
    (tmp_path / "c.txt").write_text("hola", encoding="utf-8")
    rows = R.read_requests(read_request_folder(spark, str(tmp_path))).collect()
    by_suffix = sorted((r.source.rsplit(".", 1)[1], r.position, r.error is None) for r in rows)
    assert by_suffix == [("jsonl", 1, True), ("jsonl", 2, True), ("md", 1, True), ("txt", 0, False)]


@pytest.mark.parametrize("tail", ["] garbage", "]", "}", "} {", ", 5", '], "x": [1', " x"])
def test_text_after_a_json_value_is_an_error(spark, tail):
    files = files_frame(spark, [("a.jsonl", GOOD + tail), ("b.json", f"[{GOOD}]{tail}"), ("c.md", f"```json\n{GOOD}{tail}\n```")])
    assert all(r.record is None and r.error for r in R.read_requests(files).collect())


HEADER = "price,surface_covered,surface_total,rooms,floor,expenses,neighborhood,property_type,notes\n"


@pytest.mark.parametrize(
    "cell,text",
    [
        ("+1", "1"), (".5", "0.5"), ("5.", "5"), ("007", "7"), ("-0.50", "-0.50"), ("1.5e5", "1.5e5"), ("-.5", "-0.5"),
        ("0", "0"), ("000", "0"), ("5.e2", "5e2"), ("1,5", None), ('"two\nlines"', '"two\\nlines"'), ('"say ""hi"""', '"say \\"hi\\""'),
    ],
)
def test_csv_cells(spark, cell, text):
    content = HEADER + f"1,2,3,4,5,6,x,y,{cell}\n7,2,3,4,5,6,x,y,last\n"
    rows = R.read_requests_csv(files_frame(spark, [("r.csv", content)])).orderBy("position").collect()
    assert [r.record["price"] for r in rows] == ["1", "7"] and rows[1].record["notes"] == '"last"'
    assert rows[0].record["notes"] == (text or "1")


def test_long_cells_and_open_quotes_never_stop_other_files(spark):
    long = "a, " * 150_000
    files = [("long.csv", HEADER + f'1,2,3,4,5,6,x,y,"{long}"\n'), ("open.csv", HEADER + '1,2,3,4,5,6,x,y,"open\n'), ("b.jsonl", GOOD)]
    rows = {r.source: r for r in R.read_requests(files_frame(spark, files)).collect()}
    assert rows["long.csv"].record["notes"] == json.dumps(long)
    assert (rows["open.csv"].position, rows["open.csv"].error) == (0, config.MSG_CSV_OPEN_QUOTE)
    assert rows["b.jsonl"].record["floor"] == "8"


def test_quotes_inside_csv_cells_are_plain_text(spark):
    lines = ['TV 50" smart', "mid", 'TV 60" smart', '"quoted, ""so"""', '"with" rest', ' "late"', '"', 'a""b']
    content = HEADER + "".join(f"{i},2,3,4,5,6,x,y,{cell}\r\n" for i, cell in enumerate(lines) if cell != '"')
    rows = R.read_requests_csv(files_frame(spark, [("r.csv", content)])).orderBy("position").collect()
    assert [json.loads(r.record["notes"]) for r in rows] == [
        'TV 50" smart', "mid", 'TV 60" smart', 'quoted, "so"', "with rest", ' "late"', 'a""b']
    files = [("one.csv", HEADER + "1,2,3,4,5,6,x,y,\""), ("two.csv", HEADER + '1,2,3,4,5,6,x,"y,z\n1,2,3,4,5,6,x,y,z\n')]
    rows = R.read_requests_csv(files_frame(spark, files)).collect()
    assert [(r.position, r.error) for r in rows] == [(0, config.MSG_CSV_OPEN_QUOTE)] * 2


@pytest.mark.parametrize("name,text", [("a.jsonl", "{}"), ("a.json", "{}"), ("b.json", "[{}]"), ("c.md", "```json\n{}\n```")])
def test_json_numbers_stay_as_written(spark, name, text):
    line = '{"a": 154000.00, "b 1.50": 1.5e5, "c":0.10, "d": [-1.0, {"e": 2E+3}], "f": "7.00 \\\\\\" 8.0", "g": -0, "h": true}'
    record = R.read_requests(files_frame(spark, [(name, text.replace("{}", line))])).first().record
    assert record == {
        "a": "154000.00", "b 1.50": "1.5e5", "c": "0.10", "d": '[-1.0,{"e":2E+3}]', "f": '"7.00 \\\\\\" 8.0"', "g": "-0", "h": "true"}


@pytest.mark.parametrize("number", ["01", "1.2.3", "--5", "1e", "+1", ".5"])
def test_texts_that_are_no_json_numbers_fail(spark, number):
    row = R.read_requests_jsonl(files_frame(spark, [("a.jsonl", f'{{"a": {number}}}')])).first()
    assert row.record is None and row.error
