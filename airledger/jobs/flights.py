"""Flight-warehouse jobs over the ``flight_records`` table of a data folder.

Each job reads the raw monthly records with the declared schema, cleans them with the shared
rules and builds its result lazily; jobs that publish something write it under the session's
output folder (``spark.airledger.output.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from airledger.operators.layout import cluster_by_range
from airledger.plans import dimensions as dims
from airledger.plans import facts, flight_reports as reports
from airledger.plans.flights import clean_flights as clean, flight_rejections as rejections
from airledger.plans.flights import read_flight_records, reconcile_counts, run_clean_flights
from airledger.schemas import CLEAN_FLIGHT_COLUMNS
from airledger.session import fresh_dir
from airledger.sinks.files import write_parquet
from airledger.sinks.warehouse import publish_dataframe
from airledger.sources.tables import table_path


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flight_records(spark, table_path(base_dir, "flight_records"))


def cleaned_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned flights of a data folder, computed lazily from the raw records."""
    return clean(_raw(spark, base_dir))


def clean_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw records, write them as Parquet (replacing the target) and return them."""
    run = run_clean_flights(spark, table_path(base_dir, "flight_records"), fresh_dir(spark, "clean_flights") + "/flights")
    return spark.read.parquet(run.output_path).select(*CLEAN_FLIGHT_COLUMNS)


def flight_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejections(_raw(spark, base_dir))


def reconcile_flight_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_counts(_raw(spark, base_dir))


def airline_yearly_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.airline_yearly_delays(cleaned_flights(spark, base_dir))


def traffic_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.traffic_delay_summary(cleaned_flights(spark, base_dir))


def route_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.route_frequency(cleaned_flights(spark, base_dir))


def on_time_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.on_time_rate(cleaned_flights(spark, base_dir))


def delay_cause_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.delay_cause_totals(cleaned_flights(spark, base_dir))


def cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cancellation_reasons(cleaned_flights(spark, base_dir))


def tail_number_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tail_number_activity(cleaned_flights(spark, base_dir))


def arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arrival_delay_quantiles(cleaned_flights(spark, base_dir))


def distinct_tails_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_tails_by_year(cleaned_flights(spark, base_dir))


def busiest_routes_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_routes_by_year(cleaned_flights(spark, base_dir))


def carrier_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.carrier_market_share(cleaned_flights(spark, base_dir))


def worst_delay_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.worst_delay_airports(cleaned_flights(spark, base_dir))


def weekday_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekday_delay_profile(cleaned_flights(spark, base_dir))


def calendar_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.calendar_mismatches(_raw(spark, base_dir))


def diversion_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.diversion_airports(_raw(spark, base_dir))


def aircraft_rotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.aircraft_rotations(cleaned_flights(spark, base_dir), CLEAN_FLIGHT_COLUMNS)


def airport_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.airport_versions(cleaned_flights(spark, base_dir))


def airport_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.airport_importance(reports.route_frequency(cleaned_flights(spark, base_dir)))


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_time(cleaned_flights(spark, base_dir))


def dim_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_airport(cleaned_flights(spark, base_dir))


def dim_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_airline(cleaned_flights(spark, base_dir))


def dim_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_delay(cleaned_flights(spark, base_dir))


def dim_cancel(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_cancel(cleaned_flights(spark, base_dir))


def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cleaned_flights(spark, base_dir)
    return dims.dimension_key_conflicts(dims.dim_airport(cleaned), dims.dim_airline(cleaned))


def build_dimensions(
    spark: SparkSession, base_dir: str, names: list[str] | tuple[str, ...] = ("all",), target_dir: str | None = None
) -> DataFrame:
    """Clean the raw records once, then build the chosen dimensions and save each as ``dim_{name}``.

    ``all`` (the default) overrides the other names; an unknown name fails before anything is
    written. The cleaned flights are written as Parquet first and every dimension reads only
    the columns it needs from there. Returns one row per saved dimension with the rows written.
    """
    chosen = _choose_dimensions(names)
    target_dir = target_dir or fresh_dir(spark, "dimensions")
    run = run_clean_flights(spark, table_path(base_dir, "flight_records"), f"{target_dir}/_cleaned_flights")
    return save_dimensions(spark, spark.read.parquet(run.output_path), chosen, target_dir)


def save_dimensions(spark: SparkSession, cleaned: DataFrame, chosen: list[str], target_dir: str) -> DataFrame:
    """Build each chosen dimension from ``cleaned``, write it, and report the rows written."""
    written = []
    for name in chosen:
        obs = Observation(f"dim_{name}")
        dim = dims.DIMENSION_BUILDERS[name](cleaned).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_parquet(dim, f"{target_dir}/dim_{name}")
        written.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(written, "dimension string, row_count bigint")


def _choose_dimensions(names) -> list[str]:
    known = list(dims.DIMENSION_BUILDERS)
    wanted = [n.lower() for n in names] or ["all"]
    unknown = [n for n in wanted if n not in known and n != "all"]
    if unknown:
        raise ValueError(f"unknown dimension names {unknown}; choose from {known + ['all']}")
    return known if "all" in wanted else [n for n in known if n in wanted]


def read_dimensions(spark: SparkSession, dims_dir: str) -> dict[str, DataFrame]:
    """The five saved dimensions, read by name from ``{dims_dir}/dim_{name}``."""
    return {name: spark.read.parquet(f"{dims_dir}/dim_{name}") for name in dims.DIMENSION_BUILDERS}


def fact_flights(spark: SparkSession, base_dir: str, single_file: bool = False, table_name: str = "fact_flights") -> DataFrame:
    """Build the fact from cleaned flights, write it as Parquet and publish it to the warehouse."""
    fact = facts.fact_flights(cleaned_flights(spark, base_dir))
    out = fresh_dir(spark, "fact_flights") + "/fact"
    layout = fact if single_file else cluster_by_range(fact, ["FlightDate", "fact_key"])
    write_parquet(layout, out, single_file=single_file)
    written = spark.read.parquet(out)
    publish_dataframe(spark, written, table_name)
    return written.select(*facts.FACT_COLUMNS)


def fact_flights_with_ids(spark: SparkSession, base_dir: str, hinted: bool = False) -> DataFrame:
    """The fact with its five dimension ids, dimensions saved and read back by name.

    ``hinted`` asks for a sort-merge join with the delay ids; the rows are the same.
    """
    dims_dir = fresh_dir(spark, "star")
    build_dimensions(spark, base_dir, ["all"], dims_dir)
    d = read_dimensions(spark, dims_dir)
    fact = facts.fact_flights(spark.read.parquet(f"{dims_dir}/_cleaned_flights"), keyed=True)
    return facts.fact_flights_with_ids(
        fact, d["time"], d["airport"], d["airline"], d["delay"], d["cancel"],
        merge_hint_for_delay=hinted,
    )


def fact_flights_hinted(spark: SparkSession, base_dir: str) -> DataFrame:
    """``fact_flights_with_ids`` planned with explicit join strategies; same rows."""
    return fact_flights_with_ids(spark, base_dir, hinted=True)


def fact_flights_narrow(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.fact_flights_narrow(cleaned_flights(spark, base_dir))


def load_fact_months(spark: SparkSession, records_path: str, fact_path: str, months: list[tuple[int, int]] | None = None) -> None:
    """Load months into the fact table partitioned by year and month, replacing only those months.

    With ``months`` None every month in the records is loaded in one job; otherwise only the
    listed (year, month) pairs are read, by date ranges that the Parquet scan can skip by. Dynamic
    partition overwrite replaces exactly the partitions the load produces, so a rerun of a month
    never duplicates and a failed load leaves that month as it was. A listed month that has no
    valid flights any more is replaced by an empty partition. Spark splits large months over
    several tasks and files.
    """
    raw = read_flight_records(spark, records_path)
    if months is not None:
        raw = raw.filter(in_months(months))
    fact = facts.fact_flights(clean(raw))
    loaded = Observation("loaded_months")
    counts = [F.count_if(in_months([month])).alias(f"{month[0]}-{month[1]}") for month in months or []]
    labelled = fact.observe(loaded, F.count(F.lit(1)).alias("rows"), *counts).select(
        "*", F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month")
    )
    (
        spark.sql("SELECT /*+ REBALANCE(year, month) */ * FROM {fact}", fact=labelled)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(fact_path)
    )
    for y, m in months or []:
        if not loaded.get.get(f"{y}-{m}"):
            spark.createDataFrame([], fact.schema).write.mode("overwrite").parquet(f"{fact_path}/year={y}/month={m}")


def in_months(months: list[tuple[int, int]]) -> Column:
    """Whether FlightDate lies in one of the (year, month) pairs, as ranges of dates."""
    day = F.col("FlightDate")
    ranges = [(day >= date(y, m, 1)) & (day < date(y + m // 12, m % 12 + 1, 1)) for y, m in months]
    return reduce(or_, ranges, F.lit(False))


def incremental_fact_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every month, then reload the earliest month again, and return the fact table."""
    records = table_path(base_dir, "flight_records")
    fact_path = fresh_dir(spark, "fact_by_month") + "/fact"
    load_fact_months(spark, records, fact_path)
    first = (
        read_flight_records(spark, records)
        .filter(F.col("FlightDate").isNotNull())
        .agg(F.min("FlightDate").alias("d"))
        .select(F.year("d").alias("y"), F.month("d").alias("m"))
        .first()
    )
    if first is not None and first["y"] is not None:
        load_fact_months(spark, records, fact_path, [(first["y"], first["m"])])
    return spark.read.parquet(fact_path).select(
        *facts.FACT_COLUMNS, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    )


def sample_routes(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Routes drawn in proportion to their flight counts (the live producers' route weights)."""
    return reports.sample_routes(reports.route_frequency(cleaned_flights(spark, base_dir)), n, seed)


def publish_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the dimensions, then publish every finished output folder to the warehouse."""
    from airledger.sinks.publish import publish_folders

    dims_dir = fresh_dir(spark, "publish")
    build_dimensions(spark, base_dir, ["all"], dims_dir)
    return publish_folders(spark, [f"{dims_dir}/dim_{name}" for name in dims.DIMENSION_BUILDERS])
