"""CSV files that the test writes, read back exactly."""

import csv

import pytest

from tickersift.sources.csv_files import read_quoted_csv

SCHEMA = "row_id long, name string, text string"
ROWS = [(1, None, ""), (2, "", None), (3, " a b ", 'say "hi", then\nleave\\'), (4, "café", "\\n \\"), (5, '"', "\n"), (6, "a\r\nb", ",,"), (7, "é" * 5000, "null"), (None, "x", "'")]


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8"])
def test_values_come_back_as_written(spark, tmp_path, encoding):
    rows = ROWS + ([(8, "東京", "😀,")] if encoding == "UTF-8" else [])
    for part, some in enumerate((rows[::2], rows[1::2])):
        def field(value):
            if value is None:
                return ""
            text = str(value)
            return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text
        lines = ["row_id,name,text", *(",".join(map(field, row)) for row in some)]
        (tmp_path / f"{part}.csv").write_bytes(("\n".join(lines) + "\n").encode(encoding))
    got = read_quoted_csv(spark, str(tmp_path), SCHEMA, encoding).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))


def test_files_that_do_not_fit_are_errors(spark, tmp_path):
    with open(tmp_path / "other.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["row_id", "name", "text"], ["seven", "a", "b"]])
    with pytest.raises(Exception):
        read_quoted_csv(spark, str(tmp_path), SCHEMA).collect()
