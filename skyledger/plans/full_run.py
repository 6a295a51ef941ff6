"""A resumable pipeline that runs data preparation and the four standard reports."""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import prepare, reports
from skyledger.sources import files
from skyledger.sources.csv_files import read_by_position

log = logging.getLogger(__name__)

REPORTS = ("district_stats", "peak_month", "radiation_share", "weekly_max")
STAGES = ("prepared", *REPORTS)

_FINISHED = "_finished"


def all_reports(
    spark: SparkSession,
    observations_path: str,
    locations_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
) -> DataFrame:
    """Prepare the weather data once and write all four reports, skipping finished stages.

    Each stage has its own directory and gets a marker in `_finished` only after all of its files
    are written. An unfinished stage is rerun from scratch. Markers include a fingerprint of the
    input paths, so a run cannot accidentally be resumed with different inputs.
    """
    input_fingerprint = hashlib.sha256(
        f"{observations_path}\n{locations_path}".encode()
    ).hexdigest()[:16]
    finished_stages = get_finished_stages(spark, output_path)
    if set(finished_stages.values()) - {input_fingerprint}:
        raise ValueError(f"{output_path} belongs to a run with other inputs")

    prepared_path = files.join(output_path, "prepared")
    prepare_args = (spark, observations_path, locations_path)

    def bind_report_job(job, **options):
        return partial(job, spark, prepared_path, input_format="parquet", **options)

    jobs = {
        "prepared": partial(
            prepare.prepare_weather,
            *prepare_args,
            input_format=input_format,
            output_format="parquet",
        ),
        "district_stats": bind_report_job(
            reports.district_monthly_stats, overwrite=True
        ),
        "peak_month": bind_report_job(reports.peak_precipitation_month, overwrite=True),
        "radiation_share": bind_report_job(reports.radiation_share, preview=False),
        "weekly_max": bind_report_job(reports.weekly_max_positional, preview=False),
    }

    def run_stage(stage: str) -> None:
        if stage in finished_stages:
            log.info("Skipping finished stage %s", stage)
            return
        log.info("Running stage %s", stage)
        jobs[stage](files.join(output_path, stage))
        files.touch(
            spark, files.join(output_path, _FINISHED, f"{stage}.{input_fingerprint}")
        )

    run_stage("prepared")
    # Run reports concurrently so one's scan keeps the cluster busy during another's small final stages.
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_stage), stage)
            for stage in REPORTS
        ]
    for future in futures:
        future.result()
    return read_report_metrics(spark, output_path)


def get_finished_stages(spark: SparkSession, output_path: str) -> dict[str, str]:
    """Return a mapping from each finished stage to the fingerprint of its input paths."""
    markers = files.list_dir(spark, files.join(output_path, _FINISHED))
    return dict(name.split(".", 1) for name in markers if name.startswith(STAGES))


def read_report_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all metrics from a finished run's report files as (report, row_key, figure) rows."""
    unfinished = set(STAGES) - set(get_finished_stages(spark, output_path))
    if unfinished:
        raise RuntimeError(
            f"The run in {output_path} has unfinished stages: {sorted(unfinished)}"
        )

    def read_csv_metrics(
        report_dir: str, key_cols: list[str], metric_cols: list[str]
    ) -> DataFrame:
        fields = {
            **dict.fromkeys(key_cols, "string"),
            **dict.fromkeys(metric_cols, "double"),
        }
        df = read_by_position(spark, files.join(output_path, report_dir), fields)
        return df.unpivot(
            F.concat_ws(",", *key_cols).alias("row_key"),
            metric_cols,
            "report",
            "figure",
        )

    peak = spark.read.text(files.join(output_path, "peak_month")).select(
        F.lit("peak_month").alias("report"),
        F.regexp_replace("value", r"^(\d+)\D+(\d+).*", "$2,$1").alias("row_key"),
        F.substring_index("value", "\t", -1).cast("double").alias("figure"),
    )
    district_metrics = ["district_precipitation", "district_temperature"]
    metric_dfs = [
        read_csv_metrics(
            "district_stats/raw", ["district", "year", "month"], district_metrics
        ),
        read_csv_metrics("radiation_share", ["month"], ["radiation_share"]),
        read_csv_metrics("weekly_max", ["year", "month", "week"], ["weekly_max"]),
    ]
    return reduce(DataFrame.unionByName, metric_dfs, peak)
