"""Edge cases of search, paging and mutations on a small made-up catalog."""

import pytest

from keyfold.functions import like_contains_pattern
from keyfold.operators import search as S
from keyfold.schemas import PRODUCTS

# A made-up catalog: ids 4 and 5 were deleted, so the last id is 5.
ROWS = [(1, "AB-1", "Anvil", "heavy", False), (2, "CD-2", "Clamp", "steel", True),
        (3, "EF-3", "Easel", None, True)]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(ROWS, PRODUCTS)


def _ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize("term,ids", [
    ("EAS", [3]),          # a NULL description does not block a match on the name
    ("eas", [3]),          # the case of the term does not matter
    ("b_1", [1]),          # '_' matches one character
    ("b\\_1", []),         # an escaped '_' is literal
    ("%", [1, 2, 3]),      # '%' alone matches every row
    ("", [1, 2, 3]),       # an empty term keeps every row
    ("c\\lamp", [2]),      # a backslash before an ordinary character is dropped
])
def test_search_terms(catalog, term, ids):
    assert _ids(S.search_text(catalog, term)) == ids


def test_pattern_escapes():
    assert like_contains_pattern("a%b") == "%a%b%"
    assert like_contains_pattern("a\\%b") == "%a\\%b%"
    assert like_contains_pattern("a\\") == "%a\\\\%"


def test_paging(catalog):
    assert [r.id for r in S.paginate(catalog, page=0, per_page=2).collect()] == [3, 2]
    assert [r.id for r in S.paginate(catalog, page=2, per_page=2).collect()] == [1]
    assert S.paginate(catalog, page=1, per_page=0).count() == 0
    with pytest.raises(ValueError):
        S.paginate(catalog, page=1, per_page=-1)
    assert S.paginate(catalog).columns == ["sku", "name", "description", "active", "id"]


def test_filter_and_count(catalog):
    assert _ids(S.filter_active(catalog, True)) == [2, 3]
    assert _ids(S.filter_active(catalog, False)) == [1]
    assert S.search_match_count(catalog, "E", True).first().matches == 2


def test_url_with_line_break_is_refused(spark):
    from keyfold.functions.urls import url_is_valid
    urls = spark.createDataFrame([("http://a.b\n",), ("http://a.b",), ("http://a.b/\r",)], "url string")
    assert [r[0] for r in urls.select(url_is_valid("url")).collect()] == [False, True, False]


def test_sender_opens_only_http():
    from keyfold.operators.delivery import HttpTransport
    reply = HttpTransport().sender()({"url": "file:///etc/hostname", "payload": "{}"}, 1)
    assert reply.status_code is None and reply.body is None and "http" in reply.error


def test_csv_field_of_a_million_characters(spark):
    from keyfold.sources.csvfeed import parse_uploads
    content = b"name,sku,description\nn,s," + b"d" * 1_000_000 + b"\n"
    files = spark.createDataFrame([("x.csv", bytearray(content))], "path string, content binary")
    record = parse_uploads(files).filter("line_no = 1").first()
    assert record.status == "ok" and len(record.fields[2]) == 1_000_000
