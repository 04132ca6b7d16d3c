import os

import pyarrow.parquet as pq
import pytest

from carelens.sources.csv import (read_income_files, read_provider_deliveries,
                                  read_provider_delivery)
from carelens.sources.files import list_files
from carelens.sources.schemas import ZIP_INCOME_FIELDS, provider_delivery_fields


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def _row(fields, npi, zip_text):
    # a made-up provider row for the tests: only a few fields are filled
    values = {n: None for n, _ in fields}
    values.update(npi=npi, year=None, zip=zip_text, country="US", mpi="Y",
                  total_submitted_charges=12.5)
    return [values[n] for n, _ in fields]


def test_csv_delivery_keeps_zip_text_and_fills_missing_layout(spark, tmp_path):
    fields = provider_delivery_fields(2012)
    path = str(tmp_path / "provider_2012.csv")
    _write_csv(path, [n for n, _ in fields], [_row(fields, 1000000001, "00601")])
    r = read_provider_delivery(spark, path).first()
    assert r.zip == "00601" and r.year == 2012 and r.total_std_payment is None
    assert r.source_file == "provider_2012.csv" and r.loaded_at is not None


def test_csv_delivery_with_wrong_header_fails_naming_file(spark, tmp_path):
    fields = provider_delivery_fields(2015)
    header = [n for n, _ in fields]
    header[2], header[3] = header[3], header[2]
    path = str(tmp_path / "provider_2015.csv")
    _write_csv(path, header, [_row(fields, 1000000001, "02115")])
    with pytest.raises(Exception) as err:
        read_provider_delivery(spark, path).collect()
    assert "provider_2015.csv" in str(err.value)


def test_csv_delivery_with_missing_column_fails(spark, tmp_path):
    fields = provider_delivery_fields(2016)[:-1]
    path = str(tmp_path / "provider_2016.csv")
    _write_csv(path, [n for n, _ in fields], [_row(fields, 1000000001, "02115")])
    with pytest.raises(Exception) as err:
        read_provider_delivery(spark, path).collect()
    assert "provider_2016.csv" in str(err.value)


def test_list_files_recurses_and_reports_sizes(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text("12345")
    (tmp_path / "y.csv").write_text("1")
    got = {os.path.basename(r.path): r.length for r in list_files(spark, str(tmp_path)).collect()}
    assert got == {"x.csv": 5, "y.csv": 1}


def test_deliveries_of_two_layouts_stack(spark, tmp_path):
    paths = []
    for year in (2013, 2014):
        fields = provider_delivery_fields(year)
        path = str(tmp_path / f"provider_{year}.csv")
        _write_csv(path, [n for n, _ in fields], [_row(fields, 1000000000 + year, "2115")])
        paths.append(path)
    rows = sorted((r.year, r.zip, r.source_file) for r in
                  read_provider_deliveries(spark, paths).collect())
    assert rows == [(2013, "2115", "provider_2013.csv"), (2014, "2115", "provider_2014.csv")]


def test_income_files_take_year_from_name(spark, tmp_path):
    # made-up income rows: two brackets of one ZIP in two yearly files
    header = [n for n, _ in ZIP_INCOME_FIELDS if n != "year"]
    paths = []
    for year in (2012, 2013):
        path = str(tmp_path / f"zip_income_{year}.csv")
        row = {n: 0 for n in header}
        row.update(statefips=25, state="MA", zipcode=2115, agi_stub=1, a00100=100.5)
        _write_csv(path, header, [[row[n] for n in header]])
        paths.append(path)
    rows = sorted((r.year, r.zipcode, r.a00100) for r in read_income_files(spark, paths).collect())
    assert rows == [(2012, 2115, 100.5), (2013, 2115, 100.5)]


def test_positional_read_renames_raw_headers(spark, tmp_path):
    fields = provider_delivery_fields(2014)
    raw = [f"Raw Column {i}" for i in range(len(fields))]  # made-up raw header names
    path = str(tmp_path / "provider_2014.csv")
    _write_csv(path, raw, [_row(fields, 1000000001, "00601")])
    r = read_provider_delivery(spark, path, by_position=True, raw_header=raw).first()
    assert (r.npi, r.zip, r.year, r.total_submitted_charges) == (1000000001, "00601", 2014, 12.5)
    with pytest.raises(ValueError, match="provider_2014.csv: column 2"):
        read_provider_delivery(spark, path, by_position=True,
                               raw_header=raw[:1] + ["Other"] + raw[2:])


def test_positional_read_checks_width(spark, tmp_path):
    fields = provider_delivery_fields(2012)
    path = str(tmp_path / "provider_2012.csv")
    _write_csv(path, [f"c{i}" for i in range(len(fields) + 3)],
               [_row(fields, 1000000001, "02115") + [1, 2, 3]])
    with pytest.raises(ValueError, match="provider_2012.csv: expected"):
        read_provider_delivery(spark, path, by_position=True)


def test_landing_listing_holds_empty_and_hidden_files(spark, tmp_path):
    from carelens.plans.landing_jobs import list_landing_files
    for name in ("a.csv", "_b", ".c/d.csv", "e/f"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("" if name == "e/f" else "x")
    found = {r["path"].split(str(tmp_path) + "/")[1]: r["length"]
             for r in list_landing_files(spark, str(tmp_path)).collect()}
    assert found == {"a.csv": 1, "_b": 1, ".c/d.csv": 1, "e/f": 0}


def test_one_delivered_file_without_a_column_fails_by_its_own_name(spark, data_root, tmp_path):
    from carelens.sources.landing import check_layout
    from carelens.sources.tables import read_table
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "provider_years").limit(20).toArrow()
    folder = tmp_path / "provider_years.parquet"
    folder.mkdir()
    for name in ("a", "c", "d"):
        pq.write_table(rows, folder / f"{name}.parquet")
    check_layout(spark, str(folder), "provider_years")
    for bad, found in (("b", rows.drop_columns(["zip"])), ("0", rows.drop_columns(["npi", "year"]))):
        pq.write_table(found, folder / f"{bad}.parquet")
        with pytest.raises(ValueError, match=rf"/{bad}\.parquet: .*missing: "):
            check_layout(spark, str(folder), "provider_years")
    pq.write_table(rows.rename_columns(["id", *rows.column_names[1:]]), folder / "-.parquet")
    with pytest.raises(ValueError, match="/-.parquet: column 1 is 'id', expected"):
        check_layout(spark, str(folder), "provider_years")


def test_listing_reaches_every_level(spark, tmp_path):
    from carelens.sources.files import list_all_files
    wanted = {}
    for k, name in enumerate(["top", "a/one", "a/b/c/two", "a/.hidden/three", "d/é x%20", "e/f/_four"]):
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"x" * k)
        wanted[f"file:{file}"] = k
    (tmp_path / "empty").mkdir()
    found = list_all_files(spark, str(tmp_path)).collect()
    assert {r["path"]: r["length"] for r in found} == wanted
