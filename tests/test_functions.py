import hashlib

from hypothesis import given, settings, strategies as st


from carelens.functions import (county_code_of, keyed_fraction, state_code_of, zip5_of_int,
                                zip5_of_text, zip_form)


def test_zip5_of_text(spark):
    raw = ["021151234", "21151234", "601", "K1A0B1", None, "2115", "02115-1234", "K7Q 2N1",
           " 28664 ", "", "1234567890", "02115-123", "\t00601\n"]
    want = ["02115", "02115", "00601", None, None, "02115", "02115", None,
            "28664", None, None, None, "00601"]
    df = spark.createDataFrame([(r,) for r in raw], "zip string")
    got = [r[0] for r in df.select(zip5_of_text("zip")).collect()]
    assert got == want


def test_zip_form(spark):
    raw = [None, "12345", "123456789", "12345-6789", "1234", "12345678", "", "K1A 0B1", " 12345 "]
    want = ["null", "five", "nine", "hyphen", "short", "short", "other", "other", "five"]
    df = spark.createDataFrame([(r,) for r in raw], "zip string")
    assert [r[0] for r in df.select(zip_form("zip")).collect()] == want


def test_zip5_of_int_and_county_codes(spark):
    df = spark.createDataFrame([(0, 6037), (601, 1001), (99999, 51051), (-1, None), (100000, 6)],
                               "z int, fips int")
    rows = df.select(zip5_of_int("z"), state_code_of("fips"), county_code_of("fips")).collect()
    assert [tuple(r) for r in rows] == [("00000", 6, 37), ("00601", 1, 1), ("99999", 51, 51),
                                        (None, None, None), (None, 0, 6)]


def test_keyed_fraction_matches_md5(spark):
    df = spark.createDataFrame([(1234567893, 2014), (1000000000, 2012)], "npi bigint, year int")
    got = [r[0] for r in df.select(keyed_fraction(42, "npi", "year")).collect()]
    for (npi, year), h in zip([(1234567893, 2014), (1000000000, 2012)], got):
        want = int(hashlib.md5(f"42:{npi}:{year}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert h == want
    assert all(0 <= h < 1 for h in got)


def test_keyed_fraction_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "npi")
    a = df.repartition(1).select("npi", keyed_fraction(7, "npi").alias("h"))
    b = df.repartition(13).select("npi", keyed_fraction(7, "npi").alias("h"))
    assert a.exceptAll(b).count() == 0


def _zip5_rule(text):
    """The ZIP rule in plain Python, to check the Spark expression against."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if len(t) == 10 and t[5] == "-" and _ascii_digits(t[:5]) and _ascii_digits(t[6:]):
        t = t[:5] + t[6:]
    if _ascii_digits(t) and 1 <= len(t) <= 5:
        return t.rjust(5, "0")
    if _ascii_digits(t) and 6 <= len(t) <= 9:
        return t.rjust(9, "0")[:5]
    return None


def _ascii_digits(t):
    return len(t) > 0 and all("0" <= c <= "9" for c in t)


def _form_rule(text):
    if text is None:
        return "null"
    t = text.strip(" \t\n\r\f\v")
    if _ascii_digits(t) and len(t) == 5:
        return "five"
    if _ascii_digits(t) and len(t) == 9:
        return "nine"
    if len(t) == 10 and t[5] == "-" and _ascii_digits(t[:5]) and _ascii_digits(t[6:]):
        return "hyphen"
    if _ascii_digits(t) and (1 <= len(t) <= 4 or 6 <= len(t) <= 8):
        return "short"
    return "other"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789", min_size=0, max_size=11),
    st.text(alphabet="0123456789- \t", min_size=0, max_size=12),
    st.text(alphabet="0123456789ABK -٣", min_size=0, max_size=10)), min_size=1, max_size=60))
def test_zip_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "zip string")
    got = df.select(zip5_of_text("zip").alias("z"), zip_form("zip").alias("f")).collect()
    assert [r.z for r in got] == [_zip5_rule(t) for t in texts]
    assert [r.f for r in got] == [_form_rule(t) for t in texts]
