"""CSV files held in a column.  The files are made up for the tests."""

import datetime as dt

import pytest

from tillroll.sources.csv_files import parse_csv_files, whole_records

FILES = "file_id bigint, delivered_on date, file_name string, content binary"
DAY = dt.date(2023, 5, 1)


def parsed(spark, contents, columns, **options):
    files = spark.createDataFrame([(i, DAY, f"f{i}.csv", bytearray(c)) for i, c in enumerate(contents)], FILES)
    out = parse_csv_files(files, columns, **options)
    return sorted((tuple(r)[0:1] + tuple(r)[3:] for r in out.collect()), key=str)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_quotes_line_ends_and_column_order(spark, piece_bytes):
    one = b'a,b,c\n1,"x, ""y""",\n2,"two\r\nlines",NA\n\n3,too,many,fields\n4,few\n5,last,row'
    two = '"c","a","b"\r\n"","6","é"\r\n"null","7"," spaced "\r\n'.encode()
    assert parsed(spark, [one, two, b"a,b,c\n", b""], ["a", "b", "c"], piece_bytes=piece_bytes) == sorted(
        [
            (0, "1", 'x, "y"', None, None),
            (0, "2", "two\r\nlines", "NA", None),
            (0, None, None, None, "3,too,many,fields"),
            (0, None, None, None, "4,few"),
            (0, "5", "last", "row", None),
            (1, "6", "é", None, None),
            (1, "7", " spaced ", "null", None),
        ],
        key=str,
    )


def test_another_separator_and_encoding(spark):
    content = 'pos;pos_name\r\nМагазин 6;"ТЦ ""Орбита""; вход 2"\r\nМагазин 12;\r\n'.encode("cp1251")
    assert parsed(spark, [content], ["pos", "pos_name"], separator=";", encoding="cp1251") == [
        (0, "Магазин 12", None, None),
        (0, "Магазин 6", 'ТЦ "Орбита"; вход 2', None),
    ]


def test_a_huge_file_is_cut_into_pieces():
    content = b"h\n" + b'"a\nb",c\n' * 10_000
    spans = list(whole_records(content, 4096))
    assert spans[0] == (0, 2) and [s for s, _ in spans[1:]] == [e for _, e in spans[:-1]] and spans[-1][1] == len(content)
    assert all(content[s:e].count(b'"') % 2 == 0 for s, e in spans) and max(e - s for s, e in spans) < 4200
