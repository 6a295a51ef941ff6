"""End-to-end tests of the file jobs, from raw CSV to report text, on a hand-verifiable dataset."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyledger import cli, settings
from skyledger.errors import RejectedInputError
from skyledger.plans import full_run, prepare, queries, reports, warehouse
from skyledger.sources import csv_files, weather_files
from tests.compare import assert_rows, to_tuples

# Locations and readings are synthetic. Unused fields hold "x" to expose wrong column positions.
LOCATIONS = """\
id,latitude,longitude,elevation,offset,zone,abbreviation,city
0,6.9,79.9,4,0,UTC,0,Alder
1,7.0,80.7,900,0,UTC,0,Old Name
1,7.0,80.7,900,0,UTC,0,Birch Hill
2,9.4,80.4,19,0,UTC,0,Cedar[1]"""

OBSERVATIONS = """\
id,date,c2,tmax,c4,tmean,c6,c7,c8,sun,c10,c11,c12,precip,wind,c15,c16,rad,et
0,12/31/2014,x,29.0,x,25.0,x,x,x,30000,x,x,x,20,11.0,x,x,14.0,3.0
0,1/1/2015,x,30.0,x,26.0,x,x,x,31000,x,x,x,2,11.1,x,x,15.0,3.1
0,1/8/2015,x,31.0,x,26.25,x,x,x,32000,x,x,x,3,11.2,x,x,15.01,3.2,extra,fields,here
0,2/1/2015,x,33.0,x,27.0,x,x,x,33000,x,x,x,24,11.3,x,x,20.0,3.3
0,10/1/2015,x,28.0,x,24.0,x,x,x,34000,x,x,x,12,11.4,x,x,10.0,3.4
1,03/07/2015,x,35.0,x,28.0,x,x,x,35000,x,x,x,0,11.5,x,x,22.0,3.5
1,3/29/2015,x,36.0,x,29.0,x,x,x,36000,x,x,x,1,11.6,x,x,23.0,3.6
1,10/2/2015,x,27.0,x,23.0,x,x,x,37000,x,x,x,12,11.7,x,x,16.0,3.7
2,2/15/2015,x,34.0,x,27.5,x,x,x,38000,x,x,x,0,11.8,x,x,21.0,NaN
2,11/30/2015,x,26.0,x,22.0,x,x,x,,x,x,x,5,11.9,x,x,9.0,3.9
99,not-a-date,x,50.0,x,45.0,x,x,x,40000,x,x,x,24,12.0,x,x,30.0,4.0
01,1/2/2015,x,hot,x,45.0,x,x,x,41000,x,x,x,24,12.1,x,x,30.0,4.1
"""

PREPARED_HEADER = (
    "district,year,month,precipitation_hours,temperature_2m_mean,temperature_2m_max,"
    "evapotranspiration,shortwave_radiation,sunshine_duration,wind_speed_max"
)
PREPARED = [
    "Alder,2014,12,20.0,25.0,29.0,3.0,14.0,30000.0,11.0",
    "Alder,2015,1,2.0,26.0,30.0,3.1,15.0,31000.0,11.1",
    "Alder,2015,1,3.0,26.25,31.0,3.2,15.01,32000.0,11.2",
    "Alder,2015,2,24.0,27.0,33.0,3.3,20.0,33000.0,11.3",
    "Alder,2015,10,12.0,24.0,28.0,3.4,10.0,34000.0,11.4",
    "Birch Hill,2015,3,0.0,28.0,35.0,3.5,22.0,35000.0,11.5",
    "Birch Hill,2015,3,1.0,29.0,36.0,3.6,23.0,36000.0,11.6",
    "Birch Hill,2015,10,12.0,23.0,27.0,3.7,16.0,37000.0,11.7",
    "Cedar[1],2015,2,0.0,27.5,34.0,,21.0,38000.0,11.8",
    "Cedar[1],2015,11,5.0,22.0,26.0,3.9,9.0,,11.9",
]
INVALID_DATE_ROW = "0,2015-01-05,x,1,x,1,x,x,x,1,x,x,x,1,1,x,x,1,1"
WEEKS_HEADER = "year,month,week,weekly_max_temperature"


def lines(directory):
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def save(path, text):
    path.write_text(text)
    return str(path)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def raw(tmp_path):
    return save(tmp_path / "raw.csv", OBSERVATIONS), save(
        tmp_path / "places.csv", LOCATIONS
    )


@pytest.fixture
def weather(tmp_path):
    return save(tmp_path / "weather.csv", "\n".join([PREPARED_HEADER, *PREPARED]))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_prepare_preserves_file_order_and_overwrites_output(spark, raw, out):
    for _ in range(2):
        prepare.prepare_weather(spark, *raw, out)
    assert lines(out) == [PREPARED_HEADER, *PREPARED]


def test_invalid_date_row_is_quarantined_or_fails_in_strict_mode(spark, raw, out):
    prepare.prepare_weather(spark, *raw, out, strict=True)
    save(Path(raw[0]), OBSERVATIONS + INVALID_DATE_ROW)
    mtimes_before = get_part_file_mtimes(out)
    with pytest.raises(RejectedInputError, match="2015-01-05"):
        prepare.prepare_weather(spark, *raw, out, strict=True)
    assert get_part_file_mtimes(out) == mtimes_before

    assert prepare.prepare_weather(spark, *raw, out).count() == len(PREPARED)
    assert lines(f"{out}/{prepare.QUARANTINE_DIR}")[1:] == [INVALID_DATE_ROW + ","]


@pytest.mark.parametrize("multiline", [False, True])
def test_truncated_raw_lines_are_rejected_instead_of_padded(spark, raw, out, multiline):
    truncated_row = '0,1/9/2015,"x,x",30.0' + ",1" * 14
    null_row = "0,1/9/2015" + "," * 17
    save(Path(raw[0]), f"{OBSERVATIONS}{truncated_row}\n99,1/9/2015\n{null_row}\n0,1/")
    prepare.prepare_weather(spark, *raw, out, multiline=multiline)
    assert lines(out) == [PREPARED_HEADER, *PREPARED, "Alder,2015,1,,,,,,,"]
    assert lines(f"{out}/{prepare.SHORT_LINES_DIR}") == [truncated_row, "0,1/"]
    with pytest.raises(RejectedInputError, match="cut off"):
        prepare.prepare_weather(spark, *raw, out, strict=True)
    with pytest.raises(PySparkException, match="cut off: Alder 0,1/"):
        prepare.recent_extract(spark, *raw, out)


@pytest.mark.parametrize(
    "job",
    [
        reports.district_monthly_stats,
        reports.peak_precipitation_month,
        reports.radiation_share,
        reports.weekly_max_positional,
    ],
)
def test_reports_quarantine_missing_key_and_truncated_lines(spark, weather, out, job):
    baseline = to_tuples(job(spark, weather, f"{out}-clean"))
    missing_key = [
        f"{key},99,99,99,99,99,99,99" for key in (",2016,5", "Elm,,5", "Elm,2016,")
    ]
    truncated = ["Elm,2016,5,99", '"Elm, Upper",2016,5,99,99,99,99,99,9e']
    save(
        Path(weather), "\n".join([PREPARED_HEADER, *missing_key, *PREPARED, *truncated])
    )
    with pytest.raises(RejectedInputError):
        job(spark, weather, out, strict=True)
    assert not Path(out).exists()

    assert_rows(job(spark, weather, out), baseline)
    quarantine_df = csv_files.make_csv_reader(spark, out).load(
        f"{out}/{prepare.QUARANTINE_DIR}/*.csv", header=True
    )
    expected = [("no_key", line) for line in missing_key] + [
        ("short_line", line) for line in truncated
    ]
    assert_rows(quarantine_df, expected)

    save(Path(weather), "\n".join([PREPARED_HEADER, *truncated]))
    assert job(spark, weather, f"{out}-all-cut").isEmpty()
    assert len(lines(f"{out}-all-cut/{prepare.QUARANTINE_DIR}")) == 1 + len(truncated)


def test_empty_tables_produce_empty_reports(run_query):
    assert run_query("all_reports_restartable_run").isEmpty()


def test_prepare_reads_screened_output_with_multiple_part_files(spark, raw, out):
    save(Path(raw[0]), OBSERVATIONS + "0,1/9/2015,x")
    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        cli.main(["screen-files", raw[0], out])
    assert len(get_part_file_mtimes(f"{out}/raw")) > 1
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert_rows(quarantine_df, [("raw", 1, "raw.csv", 14, "0,1/9/2015,x", 3)])
    prepare.prepare_weather(spark, f"{out}/raw", raw[1], f"{out}/weather", strict=True)
    assert lines(f"{out}/weather") == [PREPARED_HEADER, *PREPARED]


def test_unparseable_measure_fails_instead_of_becoming_null(spark, raw, out):
    save(Path(raw[0]), OBSERVATIONS.replace("26.25", "warm"))
    with pytest.raises(
        PySparkException, match="temperature_2m_mean is not a valid double: warm"
    ):
        prepare.prepare_weather(spark, *raw, out)


def test_prepare_supports_custom_column_positions(spark, raw, out, as_if_huge):
    columns = ["date", "location_id", *PREPARED_HEADER.split(",")[3:]]
    save(Path(raw[0]), "header\n5/1/2016,2,1,2,3,4,5,6,7")
    prepare.prepare_weather(
        spark, *raw, out, positions={name: i for i, name in enumerate(columns)}
    )
    assert lines(out)[1:] == ["Cedar[1],2016,5,1.0,2.0,3.0,4.0,5.0,6.0,7.0"]


def test_recent_extract_skips_old_row_and_continues(spark, raw, out):
    prepare.recent_extract(spark, *raw, out)
    recent = [",".join(line.split(",")[:5]) for line in PREPARED[1:]]
    assert lines(out) == [
        "district,year,month,precipitation_hours,temperature_mean",
        *recent,
    ]


def test_district_report(spark, weather, out):
    reports.district_monthly_stats(spark, weather, out)
    assert lines(f"{out}/raw") == [
        "district,year,month,total_precipitation,mean_temperature",
        "Alder,2015,1,5.00,26.13",
        "Alder,2015,10,12.00,24.00",
        "Alder,2015,2,24.00,27.00",
        "Birch Hill,2015,10,12.00,23.00",
        "Birch Hill,2015,3,1.00,28.50",
        "Cedar[1],2015,11,5.00,22.00",
        "Cedar[1],2015,2,0.00,27.50",
    ]
    sentences = lines(f"{out}/sentences")
    assert sentences[0] == (
        "Alder had a total precipitation of 5.00 hours"
        " with a mean temperature of 26.13 for the 1st month in 2015"
    )
    ordinals = [sentence.split()[-4] for sentence in sentences]
    assert ordinals == ["1st", "10th", "2nd", "10th", "3rd", "11th", "2nd"]


def test_skips_embedded_headers_and_omits_sentences_for_null_metrics(
    spark, tmp_path, out
):
    rows = ["district9,2015,1,1,20,,,,,", PREPARED_HEADER, "district9,2015,1,2,,,,,,"]
    rows.append('"N, Up",2015,1,3,,,,,,')
    reports.district_monthly_stats(
        spark, save(tmp_path / "joined.csv", "\r\n".join(rows)), out
    )
    assert lines(f"{out}/raw")[1:] == [
        '"N, Up",2015,1,3.00,',
        "district9,2015,1,3.00,20.00",
    ]
    assert len(lines(f"{out}/sentences")) == 1


def test_peak_month_breaks_ties_lexicographically(spark, weather, out):
    reports.peak_precipitation_month(spark, weather, out)
    assert lines(out) == [
        "10th month in 2015 had the highest total precipitation\t24.0"
    ]


def test_peak_month_is_empty_without_precipitation(spark, tmp_path, out):
    input_path = save(tmp_path / "dry.csv", "Elm,2015,1,0,,,,,,\nElm,2015,2,-1,,,,,,")
    assert reports.peak_precipitation_month(spark, input_path, out).isEmpty()
    assert lines(out) == []


@pytest.mark.parametrize(
    "job", [reports.district_monthly_stats, reports.peak_precipitation_month]
)
def test_text_reports_fail_if_output_directory_exists(spark, weather, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, weather, str(tmp_path))


def test_cli_radiation_report(spark, weather, out, capsys):
    cli.main(["radiation-share", weather, out, "--threshold", "22.5", "--no-preview"])
    assert lines(out)[0] == "month,percentage_above_22_5_MJ"
    assert capsys.readouterr().out == ""

    cli.main(["radiation-share", weather, out])
    shares = ["1,50.0", "2,100.0", "3,100.0", "10,50.0", "11,0.0", "12,0.0"]
    assert lines(out) == ["month,percentage_above_15_MJ", *shares]
    assert "percentage_above_15_MJ" in capsys.readouterr().out


def test_radiation_share_reads_columns_by_name_and_counts_nulls_in_denominator(
    spark, tmp_path, out
):
    csv_text = "shortwave_radiation,month\n16,1\n15,1\n,1\nNaN,1\n,2"
    reports.radiation_share(spark, save(tmp_path / "other.csv", csv_text), out)
    assert lines(out)[1:] == ["1,25.0", "2,"]


def test_positional_weeks(spark, weather, out):
    reports.weekly_max_positional(spark, weather, out)
    maxima = ["2015,1,1,30.0", "2015,1,2,31.0", "2015,2,2,34.0", "2015,3,2,36.0"]
    assert lines(out) == [WEEKS_HEADER, *maxima]


@pytest.mark.parametrize("split_bytes", ["100", "1m"])
def test_positional_weeks_follow_file_order_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    (tmp_path / "in").mkdir()
    for filename, temperatures in (("a.csv", range(3)), ("b.csv", range(3, 56))):
        rows = [f"Elm,2016,4,0,0,{temperature},0,0,0,0" for temperature in temperatures]
        save(tmp_path / "in" / filename, "\n".join([PREPARED_HEADER, *rows]))
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result_df = reports.weekly_max_positional(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_rows(
        result_df,
        [(2016, 4, week, tmax) for week, tmax in enumerate([28.0, 35, 42, 49, 55], 1)],
    )


def test_calendar_weeks(spark, raw, out):
    reports.weekly_max_calendar(spark, *raw, out)
    maxima = ["1,1,30.0", "1,2,31.0", "2,1,33.0", "2,3,34.0", "3,1,35.0", "3,5,36.0"]
    assert lines(out) == [WEEKS_HEADER, *[f"2015,{row}" for row in maxima]]


def test_schema_inference_falls_back_to_string_on_non_numeric_value(spark, tmp_path):
    df = weather_files.read_csv_with_inferred_schema(
        spark, save(tmp_path / "a.csv", "a,b,c\n1,1.5,2\n2,,trace")
    )
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, raw, out, monkeypatch
):
    def fail_after_partial_write(spark, input_path, output_path, **options):
        Path(output_path).mkdir()
        save(Path(output_path, "part-99"), "1st month in 1999 was half written\t1.0")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "peak_precipitation_month", fail_after_partial_write)
        full_run.all_reports(spark, *raw, out)
    with pytest.raises(RuntimeError, match="unfinished"):
        full_run.read_report_metrics(spark, out)

    completed_mtimes = get_part_file_mtimes(f"{out}/prepared") | get_part_file_mtimes(
        f"{out}/district_stats"
    )
    metrics_df = full_run.all_reports(spark, *raw, out)
    assert completed_mtimes.items() <= get_part_file_mtimes(out).items()
    assert_rows(
        metrics_df, to_tuples(full_run.all_reports(spark, *raw, f"{out}-unbroken"))
    )
    assert ("peak_month", "2015,10", 24.0) in to_tuples(metrics_df)
    with pytest.raises(ValueError, match="other inputs"):
        full_run.all_reports(spark, *reversed(raw), out)


def test_year_reload_overwrites_only_its_partition(spark, raw, out):
    warehouse.load_warehouse(spark, *raw, "example_weather", table_path=out)
    mtimes_before = get_part_file_mtimes(f"{out}/year=2014")
    save(Path(raw[0]), "\n".join(OBSERVATIONS.replace(",20,", ",7,").splitlines()[:3]))
    warehouse.load_warehouse(spark, *raw, "example_weather", year=2015)

    assert mtimes_before and get_part_file_mtimes(f"{out}/year=2014") == mtimes_before
    stored_df = spark.sql("SELECT year, precipitation_hours FROM example_weather")
    assert_rows(stored_df, [(2014, 20.0), (2015, 2.0)])
    with pytest.raises(ValueError, match="no rows for 2016"):
        warehouse.load_warehouse(spark, *raw, "example_weather", year=2016)


def test_warehouse_load_is_idempotent_and_does_not_set_spark_conf(
    spark, awkward_dir, out, monkeypatch
):
    tables_before = {table.name for table in spark.catalog.listTables()}
    monkeypatch.delattr(type(spark.conf), "set")
    for _ in range(2):
        total = (
            queries.weather_warehouse_load(spark, awkward_dir, out)
            .toPandas()
            .row_count.sum()
        )
    assert {table.name for table in spark.catalog.listTables()} == tables_before | {
        "weather"
    }
    assert spark.sql("SELECT count(*) FROM weather").first()[0] == total > 0


def test_cli_lists_and_runs_queries(spark, data_dir, out, capsys):
    cli.main(["list"])
    assert "heat_waves" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "location_match_audit",
            data_dir,
            "--save",
            out,
            "--save-format",
            "csv",
        ]
    )
    assert lines(out)[0] == "location_id,district,observation_rows,status"
    with pytest.raises(SystemExit, match="use --save"):
        cli.main(["query", "heat_waves", data_dir, "--output", out])
