"""CSV files delivered as lines, against Python's own CSV reader."""

import csv
import os

from carelens.plans import landing_jobs
from carelens.sources.csv_lines import load_files
from carelens.sources.schemas import INCOME_CSV_FIELDS, PROVIDER_CSV_FIELDS, provider_delivery_fields
from carelens.store import latest_run

FIELDS = [("npi", "bigint"), ("last_name", "string"), ("hcpcs_count", "int"), ("charges", "double")]

# Made up for the test.
FILES = {
    "provider_2012_00.csv": ["npi,last_name,hcpcs_count,charges",
                             '1,"Smith, ""Jo""",007,1.5', '2, Lee ,,""', '3,"",5,NaN',
                             ",Nobody,1,2", "4,Short,1", "5,Long,1,2,3", "6,Word,x,2",
                             "7,Suffix,1,2d", "8,Half,1.5,2", '"9",Big,99999999999,1', ""],
    "provider_2013_00.csv": ["Charges,HCPCS Count,Extra,Last Name,NPI", "2.5,3,,Moved,10"],
    "provider_2014_00.csv": ["npi,last_name,charges", "11,Lacks,1"],
    "provider_2014_01.csv": ["npi,NPI,last_name,hcpcs_count,charges", "12,12,Repeats,1,1"],
    "provider_2017_00.csv": ["npi,last_name,hcpcs_count,charges", "13,Late,1,1"],
    "income_2012_00.csv": ["npi,last_name,hcpcs_count,charges", "14,Other,1,1"],
}


def _load(spark, tmp_path, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    target, rejected = str(tmp_path / "landed"), str(tmp_path / "rejected")
    return load_files(lines, "provider", FIELDS, ["npi"], target, rejected), target, rejected


def test_files_load_by_their_own_headers(spark, tmp_path):
    loaded, target, rejected = _load(spark, tmp_path, FILES)
    got = {r["npi"]: (r["year"], r["last_name"], r["hcpcs_count"], str(r["charges"]))
           for r in loaded.collect()}
    assert got == {1: (2012, 'Smith, "Jo"', 7, "1.5"), 2: (2012, " Lee ", None, "None"),
                   3: (2012, None, 5, "nan"), 10: (2013, "Moved", 3, "2.5")}
    bad = spark.read.parquet(latest_run(spark, target)).where("quarantined = 'true'")
    assert {r["line_no"]: r["reason"] for r in bad.collect()} == {
        5: "npi is empty", 6: "number of fields differs from the header",
        7: "number of fields differs from the header", 8: "hcpcs_count is no int",
        9: "charges is no double", 10: "hcpcs_count is no int", 11: "hcpcs_count is no int",
        12: "number of fields differs from the header"}
    files = spark.read.parquet(latest_run(spark, rejected)).collect()
    assert {r["file_name"]: r["reason"] for r in files} == {
        "provider_2014_00.csv": "lacks hcpcs_count", "provider_2014_01.csv": "repeats npi",
        "provider_2017_00.csv": "year outside the study years"}


def test_a_file_without_header_is_rejected(spark, tmp_path):
    lines = spark.createDataFrame([("provider_2012_00.csv", 2, "1,A,1,1")],
                                  "file_name string, line_no bigint, line string")
    rejected = str(tmp_path / "rejected")
    loaded = load_files(lines, "provider", FIELDS, ["npi"], str(tmp_path / "landed"), rejected)
    assert loaded.count() == 0
    assert [r["reason"] for r in spark.read.parquet(latest_run(spark, rejected)).collect()] == [
        "no header"]


def _fits(text, kind):
    if kind == "string" or text == "":
        return True
    try:
        float(text) if kind == "double" else int(text)
        return True
    except ValueError:
        return False


def _expected(spark, data_dir, kind, fields, filled):
    """Rows that Python's CSV reader finds in good files and lines."""
    files = {}
    for r in spark.read.parquet(os.path.join(data_dir, "csv_lines.parquet")).collect():
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    rows = set()
    for name, lines in files.items():
        if not name.startswith(f"{kind}_") or name[len(kind) + 1:][:4] not in "2012 2013 2014 2015 2016":
            continue
        split = {n: next(csv.reader([line]), [""]) for n, line in lines.items()}
        header = [h.lower().replace(" ", "_") for h in split.pop(1, [])]
        if any(header.count(f) != 1 for f, _ in fields):
            continue
        for n, values in split.items():
            record = dict(zip(header, values))
            if len(values) == len(header) and all(record[f] for f in filled) and all(
                    _fits(record[f], t) for f, t in fields):
                rows.add((name, n))
    return rows


def test_delivered_files_match_pythons_reader(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job, kind, fields, filled in [
            (landing_jobs.load_provider_csv, "provider", PROVIDER_CSV_FIELDS, ["npi"]),
            (landing_jobs.load_income_csv, "income", INCOME_CSV_FIELDS,
             [name for name, _ in INCOME_CSV_FIELDS])]:
        got = [(r["file_name"], r["line_no"]) for r in job(spark, data_dir).collect()]
        assert len(got) == len(set(got)) > 0
        assert set(got) == _expected(spark, data_dir, kind, fields, filled)


def _deliver(spark, data_dir, folder):
    """The lines of a table as files."""
    files = {}
    for r in spark.read.parquet(os.path.join(data_dir, "csv_lines.parquet")).collect():
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{lines[n]}\n" for n in sorted(lines)), "utf-8")


def test_files_in_a_folder_equal_the_table_of_lines(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    _deliver(spark, data_dir, tmp_path)
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        for from_table, from_folder in (
                (landing_jobs.load_provider_csv, landing_jobs.load_provider_folder),
                (landing_jobs.load_income_csv, landing_jobs.load_income_folder)):
            table, folder = (sorted(map(str, rows)) for rows in (
                from_table(spark, data_dir).collect(), from_folder(spark, str(tmp_path)).collect()))
            assert table == folder and table
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)


def test_columns_named_by_position(spark, tmp_path):
    """Made-up deliveries whose headers say nothing; one has a column too few."""
    for year, cut in ((2013, 0), (2015, 0), (2014, 1)):
        names = [n for n, _ in provider_delivery_fields(year) if n != "year"]
        row = {"npi": "1000000001", "last_name": "Doe", "zip": "02115", "avg_hcc_risk_score": "1.5"}
        values = [row.get(n, "") for n in names]
        head = [f"c{i}" for i in range(len(names))]
        (tmp_path / f"provider_{year}_01.csv").write_text(
            "\n".join(",".join(x[:len(x) - cut]) for x in (head, values)) + "\n")
    assert landing_jobs.load_provider_folder(spark, str(tmp_path)).count() == 0
    found = landing_jobs.load_provider_folder(spark, str(tmp_path), by_position=True).collect()
    assert sorted((r["year"], r["npi"], r["last_name"], r["zip"], r["avg_hcc_risk_score"])
                  for r in found) == [(y, 1000000001, "Doe", "02115", 1.5) for y in (2013, 2015)]
