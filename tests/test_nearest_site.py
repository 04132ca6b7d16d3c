"""The nearest site of a place, against a comparison of all pairs."""

import math
import random

from carelens.operators import nearest_site

SITES = "year int, site_latitude double, site_longitude double, mean double"
PLACES = "zip5 string, year int, lat double, lng double"


def distance(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    half = (math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def test_equals_all_pairs_all_over_the_globe(spark):
    rng = random.Random(3)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    city = [(40 + rng.gauss(0, .2), -75 + rng.gauss(0, .2)) for _ in range(60)]
    sites = [(2012, *p, float(i)) for i, p in enumerate(
        [anywhere() for _ in range(60)] + city + [(90.0, 0.0), (-90.0, 0.0), (0.0, 180.0)])]
    sites += [(2013, *p, 1.0) for p in city]
    places = [(f"{i:05}", year, *p) for year in (2012, 2013, 2014) for i, p in enumerate(
        [anywhere() for _ in range(150)] + city[:20] + [(0.0, -179.9), (89.9, 120.0)]
        + [(40 + rng.gauss(0, .3), -75 + rng.gauss(0, .3)) for _ in range(50)])]
    df = spark.createDataFrame(places, PLACES), spark.createDataFrame(sites, SITES)
    for levels in (1, 4):
        got = {(r["zip5"], r["year"]): r for r in nearest_site.nearest_sites(*df, levels).collect()}
        assert len(got) == sum(p[1] != 2014 for p in places)
        for zip5, year, *place in places:
            if year == 2014:
                continue
            want = min((distance(place, s[1:3]), *s[1:]) for s in sites if s[0] == year)
            row = got[zip5, year]
            assert (row["site_latitude"], row["site_longitude"], row["mean"]) == want[1:]
            assert math.isclose(row["distance_km"], want[0], rel_tol=1e-9, abs_tol=1e-6)


def test_ties_and_places_off_the_globe(spark):
    sites = spark.createDataFrame([(2012, 10.0, 5.0, 1.0), (2012, -10.0, 5.0, 2.0),
                                   (2012, -10.0, -5.0, 3.0)], SITES)
    nan = float("nan")
    places = spark.createDataFrame(
        [("00001", 2012, 0.0, 0.0), ("00002", 2012, nan, 0.0), ("00003", 2012, 91.0, 0.0),
         ("00004", 2012, None, 0.0), ("00005", 2012, 0.0, 181.0)], PLACES)
    found = nearest_site.nearest_sites(places, sites).collect()
    assert [(r["zip5"], r["site_latitude"], r["site_longitude"], r["mean"]) for r in found] == \
        [("00001", -10.0, -5.0, 3.0)]
    assert nearest_site.nearest_sites(places, sites.limit(0)).count() == 0


def test_sites_are_places_with_a_reading(spark):
    columns = ("state_code int, county_code int, site_num int, parameter_code int, poc int, "
               "sample_duration string, date string, latitude double, longitude double, "
               "arithmetic_mean double, parameter_name string")
    at = lambda poc, day, lat, value, name="Ozone": (1, 1, 1, 1, poc, "1 HOUR", day, lat, 2.0, value, name)
    rows = [at(1, "2012-01-01", 1.0, 4.0), at(1, "2012-01-01", 1.0, 4.0), at(2, "2012-01-01", 1.0, 1.0),
            at(1, "2012-01-02", 1.0, float("nan")), at(1, "2012-01-03", 1.0, None),
            at(1, "2013-01-01", 1.0, None), at(1, "2012-01-01", 95.0, 4.0),
            at(1, "2012-01-01", 3.0, 4.0, "Lead")]
    readings = spark.createDataFrame(rows, columns).selectExpr("*", "to_date(date) AS date_local")
    assert [tuple(r) for r in nearest_site.site_annual_means(readings, "Ozone").collect()] == \
        [(2012, 1.0, 2.0, 2.5)]


def test_places_are_shuffled_once_and_never_joined_with_all_sites(spark):
    rows = [("00001", 2012, 1.0, 1.0), ("00002", 2013, 2.0, 2.0)]
    found = nearest_site.nearest_sites(spark.createDataFrame(rows, PLACES), spark.createDataFrame(
        [(y, 1.0, 1.0, 1.0) for y in (2012, 2013)], SITES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("Exchange hashpartitioning(zip5") == 1
