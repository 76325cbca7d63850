import datetime as dt

from geostrata.sources.csv_lines import bad_lines, good_trips, header_audit
from geostrata.sources.rates import current_rates, rejected_rates
from geostrata.sources.trips import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)
GOOD = "7,2,2026-01-01 00:17:07,2026-01-01 00:20:58,N,1,-73.83,40.80,-73.82,40.79,2,1.38,5.95,0.5,0.5,0,0,,0.3,7.25,2,1"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_csv_positional_parse_and_quarantine(spark):
    # Made-up CSV text with every kind of bad line.
    rows = [
        ("a.csv", 0, HEADER),
        ("a.csv", 1, GOOD),
        ("a.csv", 2, GOOD.replace("7,", "x123,", 1)),
        ("a.csv", 3, GOOD.replace(",1.38,", ",far,")),
        ("a.csv", 4, "8,2,short"),
        ("a.csv", 5, ""),
        ("a.csv", 6, GOOD.replace("7,", "9,", 1).replace(",7.25,", ',"1,250.00",') + "\r"),
        ("a.csv", 7, GOOD.replace("7,", "10,", 1).replace(",7.25,", ",1,250.00,")),
        ("b.csv", 0, "trip_id,VendorID" + HEADER[len("id,vendorId"):] + "\r"),
        ("b.csv", 1, GOOD.replace("7,", "11,", 1).replace(",40.80,", ",,")),
        ("b.csv", 2, "\r"),
    ]
    df = lines_df(spark, rows)
    good = {r.line_no: r for r in good_trips(df).collect()}
    assert sorted(good) == [1, 6]
    assert good[1].id == 7 and good[1].Ehail_fee == "" and good[1].Trip_distance == 1.38
    assert good[6].Total_amount is None and good[6].Trip_type == 1
    bad = {(r.file_name, r.line_no): r.reason for r in bad_lines(df).collect()}
    assert bad == {("a.csv", 2): "bad_id", ("a.csv", 3): "bad_distance", ("a.csv", 4): "field_count",
                   ("a.csv", 7): "field_count", ("b.csv", 1): "bad_latitude"}
    audit = {r.file_name: r for r in header_audit(df).collect()}
    assert audit["a.csv"].matches_schema and not audit["b.csv"].matches_schema
    assert audit["a.csv"].data_lines == 6 and audit["b.csv"].data_lines == 1
    assert audit["a.csv"].crlf and audit["b.csv"].crlf and not audit["b.csv"].header.endswith("\r")


def test_rate_log(spark):
    t = lambda d: dt.datetime(2026, 1, d)
    # Made-up rate log: spelling variants of one cell, an invalid latest rate.
    rows = [("dr5rx1", 0.2, t(1)), (" DR5RX1\t", 0.5, t(3)), ("dr5rx2", 0.4, t(1)), ("dr5rx2", 1.5, t(2)),
            ("dr5rx3", None, t(1)), ("dr5rx4", 1.0, t(1))]
    df = spark.createDataFrame(rows, "geohash string, rate double, set_at timestamp")
    cur = {r.geohash: r.rate for r in current_rates(df).collect()}
    assert cur == {"dr5rx1": 0.5, "dr5rx4": 1.0}
    rej = {r.cell for r in rejected_rates(df).collect()}
    assert rej == {"dr5rx2", "dr5rx3"}
