"""Ingest of hand-made feed rows, including the dirty cases the feeds carry."""

import datetime as dt
from decimal import Decimal

from storeledger.operators import ingest
from storeledger.schemas import FEATURE_LINES, SALES_FEED, STORE_FEED

T1 = dt.datetime(2024, 1, 1, 4, 0)
T2 = dt.datetime(2024, 1, 8, 4, 0)
HEADER = "store,date,temperature,fuel_price,markdown1,markdown2,markdown3,markdown4,markdown5,cpi,unemployment,isholiday"


def lines(spark, rows):
    return spark.createDataFrame([("f.csv", i + 1, l, T1) for i, l in enumerate(rows)], FEATURE_LINES)


def test_feature_lines_parse_positionally(spark):
    df = lines(spark, [
        HEADER,
        '1,2021-01-08,62.666,2.5,NA,NULL,null,,"",210.5,8.4999999999999,TRUE',
        '" 2 ", 2021-01-15 ,"-2.5",3.1234,"1,5",1,2,3,4,-2.5,7,false\r',
        "",
        ",2021-01-15,1,1,1,1,1,1,1,1,1,true",
        "3,01/15/2021,1,1,1,1,1,1,1,1,1,true",
        "3,2021-01-22,1,1,1,1,1,1,1,1,1",
        "4,2021-01-29,abc,1,1,1,1,1,1,1,1,true",
        "5,2021-02-05,1,1,1,1,1,1,1,131.58.70,1,True",
    ])
    parsed = {r.line_no: r for r in ingest.parse_feature_lines(df).collect()}
    assert 1 not in parsed and 4 not in parsed  # header and blank line are skipped
    a = parsed[2]
    assert a.reason is None and a.store_id == 1 and a.store_date == dt.date(2021, 1, 8)
    assert a.temperature == Decimal("62.67") and a.fuel_price == Decimal("2.500")
    assert [a.markdown1, a.markdown2, a.markdown3, a.markdown4, a.markdown5] == [None] * 5
    assert (a.cpi, a.unemployment, a.isholiday) == (211, 8, True)
    b = parsed[3]
    assert b.reason == "bad_value"  # "1,5" is one quoted field that is not a number
    assert parsed[5].reason == "null_key"
    assert parsed[6].reason == "bad_value"
    assert parsed[7].reason == "field_count"
    assert parsed[8].reason == "bad_value"
    assert parsed[9].reason == "bad_value"


def test_quoted_fields_and_negative_rounding(spark):
    df = lines(spark, [HEADER, '"7","2021-03-12"," -2.5 ",1.0005,NA,NA,NA,NA,NA,"-2.5","0.5","FALSE"'])
    r = ingest.parse_feature_lines(df).collect()[0]
    assert r.reason is None
    assert (r.store_id, r.temperature, r.fuel_price, r.cpi, r.unemployment, r.isholiday) == (
        7, Decimal("-2.50"), Decimal("1.001"), -3, 1, False)


def test_store_ingest_trims_and_rejects(spark):
    rows = [
        (1, " A ", 100, T1), (1, "A", 100, T1),           # copies equal after trimming
        (2, "B", 100, T1), (2, "B", 200, T1),             # ambiguous
        (3, "Neighborhood Market", 50, T1),               # too long
        (4, "  ", None, T1),                              # empty type becomes NULL
        (2, "B", 300, T2),
    ]
    res = ingest.ingest_stores(spark.createDataFrame(rows, STORE_FEED))
    got = sorted(tuple(r) for r in res.accepted.collect())
    assert got == [(1, "A", 100, T1), (2, "B", 300, T2), (4, None, None, T1)]
    summary = {(r.reason, r.n_rows) for r in ingest.quarantine_summary(res.rejected).collect()}
    assert summary == {("ambiguous_key", 2), ("type_too_long", 1)}


def test_sales_ingest_copies_nulls_and_conflicts(spark):
    d = dt.date(2021, 1, 8)
    rows = [
        (1, 1, d, Decimal("10.00"), False, T1), (1, 1, d, Decimal("10.00"), False, T1),
        (1, 2, d, Decimal("5.00"), False, T1), (1, 2, d, Decimal("6.00"), False, T1),
        (1, None, d, Decimal("1.00"), False, T1), (1, 3, None, Decimal("1.00"), False, T1),
        (1, 4, d, None, None, T1), (1, 1, d, Decimal("-3.00"), True, T2),
    ]
    res = ingest.ingest_sales(spark.createDataFrame(rows, SALES_FEED))
    got = sorted(tuple(r) for r in res.accepted.collect())
    assert got == [(1, 1, d, Decimal("-3.00"), True, T2), (1, 1, d, Decimal("10.00"), False, T1),
                   (1, 4, d, None, None, T1)]
    counts = {(r.reason, r.n_rows) for r in ingest.quarantine_summary(res.rejected).collect()}
    assert counts == {("null_key", 2), ("ambiguous_key", 2)}
