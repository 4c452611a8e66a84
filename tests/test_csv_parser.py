"""The CSV parser agrees with Python's csv module on any text."""

import csv
import io
import random

from keyfold.sources import csvfeed


def _parsed(spark, contents, **options):
    files = spark.createDataFrame(list(enumerate(map(bytearray, contents))), "file_id long, content binary")
    got = {i: [None, {}] for i in range(len(contents))}
    for r in csvfeed.parse_uploads(files, "file_id", **options).collect():
        got[r.file_id][0] = r.status
        if r.line_no:
            got[r.file_id][1][r.line_no] = r.fields
    return got


def _expected(text):
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL, strict=True))[1:]
    except csv.Error:
        return [csvfeed.UNCLOSED_QUOTE, {}]
    status = csvfeed.OK if all(len(r) in (0, 3) for r in rows) else csvfeed.FIELD_COUNT
    return [status, {i: r for i, r in enumerate(rows, 1)}]


def test_random_texts_match_the_csv_module(spark):
    # Random characters, most of them special to CSV; made up for the test.
    rng = random.Random(5)
    texts = ["".join(rng.choices(',"\n\ra é𝄞', weights=[6, 5, 3, 1, 6, 1, 1, 1], k=rng.randint(0, 30)))
             for _ in range(3000)]
    texts += ["h\n" + ",".join(rng.choice(["", '""', "x", '"a,""b""\n"', " y "]) for _ in range(3)) for _ in range(200)]
    got = _parsed(spark, [t.encode() for t in texts])
    wrong = [(t, got[i], _expected(t)) for i, t in enumerate(texts) if got[i] != _expected(t)]
    assert not wrong, wrong[:3]
    assert {s for s, _ in got.values()} == {csvfeed.OK, csvfeed.FIELD_COUNT, csvfeed.UNCLOSED_QUOTE}


def test_very_long_fields_and_encodings(spark):
    # Made-up files: a field of 3 million characters with quotes, and three other encodings.
    long = 'x"' * 1_500_000
    text = "name,sku,description\r\nCafé 𝄞,k-1,\r\n"
    cases = [('h\n"' + long.replace('"', '""') + '",k,d\n').encode(), b'h\n"' + b"y" * 3_000_000,
             b"\xff\xfe" + text.encode("utf-16-le"), b"\xfe\xff" + text.encode("utf-16-be"),
             b"\xff\xfe" + text.encode("utf-16-le")[:-1], text.replace("𝄞", "").encode("latin-1")]
    got = _parsed(spark, cases, any_encoding=True)
    assert got[0] == ["ok", {1: [long, "k", "d"]}]
    assert got[1] == ["unclosed_quote", {}]
    assert got[2] == got[3] == ["ok", {1: ["Café 𝄞", "k-1", None]}]
    assert got[5] == ["ok", {1: ["Café ", "k-1", None]}]
    assert [s for s, _ in _parsed(spark, cases).values()][2:] == ["invalid_utf8"] * 4
