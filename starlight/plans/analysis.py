"""Analyses of the arrivals warehouse.

"arrivals" is the sum of the records' ``count`` weight as a whole number.
Every analysis aggregates first and joins lookups afterwards, so lookups only
ever meet one row per group; windows run over the aggregates, never over the
raw records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.functions.dates import calendar_parts, sas_date, text_date
from starlight.operators.cleaning import dedup_rows, drop_empty_rows
from starlight.operators.lookups import attach, bounded_broadcast, numeric_code
from starlight.plans.cleaning import (
    clean_arrivals_df,
    clean_demographics_df,
    clean_temperatures_df,
)
from starlight.operators.sequence import running_sum
from starlight.plans.staging import file_months, latest_versions
from starlight.plans.star import name_and_climate
from starlight.session import read_table
from starlight.sources.label_catalog import labels_for, load_labels

AGE_BAND_WIDTH = 10
TOP_PORTS = 3
QUARTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group


def arrivals_sum(weight: str = "count") -> Column:
    """The sum of ``weight`` as a whole number; NULL adds nothing, so a group of only NULLs has 0."""
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("arrivals")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned arrivals; a column that cleaning dropped as sparse reads as NULL."""
    raw = read_table(spark, source_dir, "arrivals")
    clean = clean_arrivals_df(raw)
    dropped = [f for f in raw.schema if f.name not in clean.columns]
    return clean.withColumns({f.name: F.lit(None).cast(f.dataType) for f in dropped})


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_labels(read_table(spark, source_dir, "label_lines"))


# -- origin and climate ----------------------------------------------------------

def origin_climate(
    clean: DataFrame, clean_temps: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """``country_code, country_name, average_temperature, arrivals`` per
    residence code (NULL included) -- the country dimension with its arrivals."""
    per_code = clean.groupBy("i94res").agg(arrivals_sum())
    out = name_and_climate(per_code, "i94res", country_codes, clean_temps)
    return out.select(
        F.col("i94res").cast("int").alias("country_code"),
        "country_name",
        "average_temperature",
        "arrivals",
    )


def climate_correlation(by_origin: DataFrame) -> DataFrame:
    """``countries, correlation``: Pearson correlation of mean temperature and
    arrivals over countries with both; NULL below two countries or when either
    side is constant."""
    pairs = by_origin.where(
        F.col("country_code").isNotNull() & F.col("average_temperature").isNotNull()
    ).select(F.col("average_temperature").alias("t"), F.col("arrivals").cast("double").alias("a"))
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.try_divide(
            F.covar_samp("t", "a"), F.stddev_samp("t") * F.stddev_samp("a")
        ).alias("correlation"),
    ).select(
        "countries",
        F.when(F.col("countries") >= 2, F.col("correlation")).alias("correlation"),
    )


def arrivals_by_origin_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per residence country beside its name and mean land temperature."""
    return origin_climate(
        _clean(spark, source_dir),
        clean_temperatures_df(read_table(spark, source_dir, "temperatures")),
        read_table(spark, source_dir, "country_codes"),
    )


def origin_climate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly a residence country's climate relates to its arrivals."""
    return climate_correlation(arrivals_by_origin_climate(spark, source_dir))


# -- calendar ------------------------------------------------------------------------

def by_month(clean: DataFrame) -> DataFrame:
    d = clean.select(sas_date("arrdate").alias("d"), "count").where(F.col("d").isNotNull())
    monthly = d.groupBy(
        F.year("d").alias("arrival_year"), F.month("d").alias("arrival_month")
    ).agg(arrivals_sum())
    year = Window.partitionBy("arrival_year")
    return monthly.withColumn(
        "share_of_year", F.try_divide(F.col("arrivals").cast("double"), F.sum("arrivals").over(year))
    )


def arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per month of each year and the month's share of its year."""
    return by_month(_clean(spark, source_dir))


def by_date(clean: DataFrame) -> DataFrame:
    d = clean.select(sas_date("arrdate").alias("arrdate"), "count").where(
        F.col("arrdate").isNotNull()
    )
    daily = d.groupBy("arrdate").agg(arrivals_sum())
    # Running totals within each year, plus the totals of earlier years.
    running = running_sum(daily, "arrdate", "arrivals", "running_arrivals", F.year("arrdate"))
    return running.select(
        "arrdate",
        F.dayofweek("arrdate").alias("arrival_weekday"),
        "arrivals",
        F.col("running_arrivals").cast("bigint").alias("running_arrivals"),
    )


def arrivals_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals with weekday and running total."""
    return by_date(_clean(spark, source_dir))


def by_iso_week(clean: DataFrame) -> DataFrame:
    d = clean.select(sas_date("arrdate").alias("d"), "count").where(F.col("d").isNotNull())
    parts = calendar_parts("d")
    return d.groupBy(
        parts["iso_week_year"].alias("week_year"), parts["iso_week"].alias("week")
    ).agg(arrivals_sum())


def arrivals_by_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly arrivals keyed by ISO week-year and week."""
    return by_iso_week(_clean(spark, source_dir))


# -- ports, modes, states ------------------------------------------------------------

def by_port_weekday(clean: DataFrame) -> DataFrame:
    """``port, weekday, arrivals, share_of_port``: the weekly rhythm of each port.

    Weekday runs 1 (Sunday) to 7 (Saturday) of the decoded arrival date; rows
    without a date form no group.  The share window runs over at most seven
    rows per port.
    """
    d = clean.select("i94port", sas_date("arrdate").alias("d"), "count").where(F.col("d").isNotNull())
    g = d.groupBy(F.col("i94port").alias("port"), F.dayofweek("d").alias("weekday")).agg(arrivals_sum())
    port = Window.partitionBy("port")
    return g.withColumn(
        "share_of_port", F.try_divide(F.col("arrivals").cast("double"), F.sum("arrivals").over(port))
    )


def arrivals_by_port_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port of entry and weekday, with the weekday's share of the port."""
    return by_port_weekday(_clean(spark, source_dir))


TRAILING_DAYS = 7


def port_daily_average(clean: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """``port, arrdate, arrivals, trailing_mean``: daily arrivals per port beside
    the mean over the ``days`` calendar days ending that day, days without
    arrivals counting as zero.  Rows without a decoded date form no group.

    The range window runs per port over the daily aggregate, so a busy port
    brings one row per day, not its records.
    """
    d = clean.select("i94port", sas_date("arrdate").alias("arrdate"), "count").where(
        F.col("arrdate").isNotNull()
    )
    daily = d.groupBy(F.col("i94port").alias("port"), "arrdate").agg(arrivals_sum())
    day_no = F.datediff("arrdate", F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("port").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_mean", F.sum("arrivals").over(trailing) / F.lit(float(days)))


def port_daily_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals per port beside the trailing 7-day mean, to flag unusual days."""
    return port_daily_average(_clean(spark, source_dir))


AIR_MODE = 1.0  # i94mode code of air travel


def airline_shares(clean: DataFrame) -> DataFrame:
    """``port, airline, arrivals, share_of_port`` over air arrivals (mode 1).

    NULL port or airline form their own groups; the share window runs over the
    carriers of one port, which the aggregate has already reduced to one row each.
    """
    air = clean.where(F.col("i94mode") == F.lit(AIR_MODE))
    g = air.groupBy(F.col("i94port").alias("port"), "airline").agg(arrivals_sum())
    port = Window.partitionBy("port")
    return g.withColumn(
        "share_of_port", F.try_divide(F.col("arrivals").cast("double"), F.sum("arrivals").over(port))
    )


def arrivals_by_airline_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air arrivals per port and carrier, with each carrier's share of the port."""
    return airline_shares(_clean(spark, source_dir))


def by_port_mode(clean: DataFrame, labels: DataFrame) -> DataFrame:
    g = clean.groupBy("i94port", "i94mode").agg(arrivals_sum())
    g = attach(g, labels_for(labels, "i94prtl"), F.col("i94port"), "code", "label", "port_label")
    modes = labels_for(labels, "i94model").select(numeric_code("code").alias("code"), "label")
    g = attach(g, modes, F.col("i94mode"), "code", "label", "mode_label")
    in_mode = Window.partitionBy("i94mode").orderBy(F.col("arrivals").desc())
    return g.select(
        F.col("i94port").alias("port"),
        "port_label",
        F.col("i94mode").cast("int").alias("mode"),
        "mode_label",
        "arrivals",
        F.rank().over(in_mode).alias("rank_in_mode"),
    )


def arrivals_by_port_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and travel mode, ranked within the mode."""
    return by_port_mode(_clean(spark, source_dir), _labels(spark, source_dir))


def bucket_unknown(df: DataFrame, column: str, valid: DataFrame, out: str, other: str = "99") -> DataFrame:
    """Add ``out``: ``column`` when it is a listed code (exact text), ``other``
    for any other non-NULL text, NULL for NULL.  ``valid`` has a ``code`` column."""
    codes = bounded_broadcast(valid.select(F.col("code").alias("_valid")).distinct())
    j = df.join(codes, F.col(column) == codes["_valid"], "left")
    return j.withColumn(
        out,
        F.when(F.col(column).isNull(), F.lit(None).cast("string"))
        .when(F.col("_valid").isNotNull(), F.col(column))
        .otherwise(F.lit(other)),
    ).drop("_valid")


def by_port_state(clean: DataFrame, labels: DataFrame) -> DataFrame:
    per_addr = clean.groupBy("i94port", "i94addr").agg(F.sum("count").alias("_a"))
    b = bucket_unknown(per_addr, "i94addr", labels_for(labels, "i94addrl"), "state_code")
    return b.groupBy(F.col("i94port").alias("port"), "state_code").agg(arrivals_sum("_a"))


def arrivals_by_port_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and destination state, unknown states bucketed to 99."""
    return by_port_state(_clean(spark, source_dir), _labels(spark, source_dir))


def top_ports(clean: DataFrame, k: int = TOP_PORTS) -> DataFrame:
    g = (
        clean.where(F.col("i94res").isNotNull() & F.col("i94port").isNotNull())
        .groupBy("i94res", "i94port")
        .agg(arrivals_sum())
    )
    w = Window.partitionBy("i94res").orderBy(F.col("arrivals").desc(), F.col("i94port").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("i94res").cast("int").alias("country_code"),
            "rank",
            F.col("i94port").alias("port"),
            "arrivals",
        )
    )


def top_ports_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three busiest ports of entry of each residence country."""
    return top_ports(_clean(spark, source_dir))


# -- distinct admissions ---------------------------------------------------------------

def distinct_admissions(arrivals: DataFrame) -> DataFrame:
    """``port, admissions``: distinct non-NULL ``admnum`` per port (NULL a group).

    Distinct pairs are spread by both columns, so a port holding most records is
    never counted in one task, and only their partial counts meet per port.
    """
    pairs = arrivals.select(F.col("i94port").alias("port"), "admnum").distinct()
    return pairs.groupBy("port").agg(F.count("admnum").cast("bigint").alias("admissions"))


def approx_distinct_admissions_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct admission numbers per port of entry (exact, so within any allowed error)."""
    return distinct_admissions(read_table(spark, source_dir, "arrivals"))


# -- travellers ----------------------------------------------------------------------

def by_age_visa(clean: DataFrame, width: int = AGE_BAND_WIDTH) -> DataFrame:
    band = (F.floor(F.col("i94bir") / F.lit(width)) * F.lit(width)).cast("int")
    band = F.when(~F.isnan("i94bir"), band)
    return clean.groupBy(band.alias("age_band"), "visatype").agg(arrivals_sum())


def arrivals_by_age_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per ten-year age band and admission class."""
    return by_age_visa(_clean(spark, source_dir))


def by_gender_age(clean: DataFrame, width: int = AGE_BAND_WIDTH) -> DataFrame:
    """``gender, age_band, arrivals``; bands as in :func:`by_age_visa`, NULLs form groups."""
    band = F.when(~F.isnan("i94bir"), (F.floor(F.col("i94bir") / F.lit(width)) * F.lit(width)).cast("int"))
    return clean.groupBy("gender", band.alias("age_band")).agg(arrivals_sum())


def arrivals_by_gender_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per gender and ten-year age band: the traveller profile."""
    return by_gender_age(_clean(spark, source_dir))


def age_quartiles(clean: DataFrame) -> DataFrame:
    ages = clean.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir") & (F.col("i94bir") >= 0))
    q = F.percentile_approx("i94bir", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return ages.groupBy("visatype").agg(
        F.count(F.lit(1)).cast("bigint").alias("travellers"), q.alias("_q")
    ).select(
        "visatype",
        "travellers",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def age_quantiles_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate age quartiles per admission class (sketch, partial-aggregated)."""
    return age_quartiles(_clean(spark, source_dir))


def birth_vs_residence(clean: DataFrame) -> DataFrame:
    moved = clean.where(
        F.col("i94cit").isNotNull() & F.col("i94res").isNotNull() & (F.col("i94cit") != F.col("i94res"))
    )
    return moved.groupBy(
        F.col("i94cit").cast("int").alias("birth_code"),
        F.col("i94res").cast("int").alias("residence_code"),
    ).agg(arrivals_sum())


def arrivals_birth_vs_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals of travellers living outside their birth country, per pair."""
    return birth_vs_residence(_clean(spark, source_dir))


def by_residence_month(clean: DataFrame, country_codes: DataFrame) -> DataFrame:
    g = clean.groupBy("i94res", "i94mon").agg(arrivals_sum())
    names = country_codes.select("Code", F.rtrim("Name").alias("country_name"))
    g = attach(g, names, F.col("i94res"), "Code", "country_name", "country_name")
    return g.select(
        F.col("i94res").cast("int").alias("country_code"),
        F.col("i94mon").cast("int").alias("month"),
        "country_name",
        "arrivals",
    )


def arrivals_by_residence_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly arrivals per residence country with the country's name."""
    return by_residence_month(_clean(spark, source_dir), read_table(spark, source_dir, "country_codes"))


# Visa categories of the i94visa code.
VISA_CATEGORY_LABELS = [(1.0, "Business"), (2.0, "Pleasure"), (3.0, "Student")]


def visa_mix(clean: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``country_code, country_name, visa_category, arrivals, share_of_country``.

    One row per residence code and visa category (NULLs form groups); the
    category is labelled from the fixed code list, NULL when unlisted.
    """
    spark = clean.sparkSession
    g = clean.groupBy("i94res", "i94visa").agg(arrivals_sum())
    names = country_codes.select("Code", F.rtrim("Name").alias("country_name"))
    g = attach(g, names, F.col("i94res"), "Code", "country_name", "country_name")
    cats = spark.createDataFrame(VISA_CATEGORY_LABELS, "code double, label string")
    g = attach(g, cats, F.col("i94visa"), "code", "label", "visa_category")
    country = Window.partitionBy("i94res")
    return g.select(
        F.col("i94res").cast("int").alias("country_code"),
        "country_name",
        "visa_category",
        "arrivals",
        F.try_divide(F.col("arrivals").cast("double"), F.sum("arrivals").over(country)).alias(
            "share_of_country"
        ),
    )


def visa_mix_by_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business, pleasure and student shares of each residence country's arrivals."""
    return visa_mix(_clean(spark, source_dir), read_table(spark, source_dir, "country_codes"))


# -- late filing ---------------------------------------------------------------------

def late_filing(arrivals: DataFrame) -> DataFrame:
    """``i94yr, i94mon, records, late_records, late_share`` per monthly file.

    A record is late when its decoded arrival date falls before the first day
    of its file's month -- the rows a monthly refresh must still accept.
    """
    rows = dedup_rows(drop_empty_rows(arrivals))
    yr, mon = F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    valid = yr.between(1, 9999) & mon.between(1, 12)
    month_start = F.when(valid, F.make_date(yr, mon, F.lit(1)))
    late = sas_date("arrdate") < month_start
    return rows.groupBy(yr.alias("i94yr"), mon.alias("i94mon")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(late).cast("bigint").alias("late_records"),
    ).withColumn("late_share", F.try_divide(F.col("late_records").cast("double"), F.col("records")))


def late_filed_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file, the records that arrived before the file's month."""
    return late_filing(read_table(spark, source_dir, "arrivals"))


# -- stays and departures ------------------------------------------------------------

def stay_lengths(clean: DataFrame) -> DataFrame:
    stay = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    s = clean.select("visatype", stay.alias("stay")).where(
        F.col("stay").isNotNull() & (F.col("stay") >= 0)
    )
    return s.groupBy("visatype").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.avg("stay").alias("mean_stay_days"),
        F.max("stay").cast("int").alias("max_stay_days"),
    )


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of stay of departed travellers per admission class."""
    return stay_lengths(_clean(spark, source_dir))


def stay_quartiles(clean: DataFrame) -> DataFrame:
    """``country_code, stays, p25, p50, p75`` of stay length in days per residence
    country (NULL a group), over stays of 0 days or more.

    The quartiles come from a mergeable sketch aggregated partially on each
    task, so a country holding most stays is never sorted in one task; each is
    a stay length present in the group, with rank error at most 1/10000.
    """
    stay = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    s = clean.select("i94res", stay.alias("stay")).where(F.col("stay") >= 0)
    q = F.percentile_approx("stay", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return s.groupBy("i94res").agg(F.count(F.lit(1)).cast("bigint").alias("stays"), q.alias("_q")).select(
        F.col("i94res").cast("int").alias("country_code"),
        "stays",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def stay_length_quantiles_by_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of stay length per residence country, to compare travel by origin."""
    return stay_quartiles(_clean(spark, source_dir))


def overstays(clean: DataFrame) -> DataFrame:
    dep = sas_date("depdate")
    until = text_date("dtaddto", "MMddyyyy")
    c = clean.select("visatype", dep.alias("dep"), until.alias("until")).where(
        F.col("dep").isNotNull() & F.col("until").isNotNull()
    )
    return c.groupBy("visatype").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(F.col("dep") > F.col("until")).cast("bigint").alias("late"),
    )


def overstay_rates(clean: DataFrame) -> DataFrame:
    """``country_code, checked, late, late_share`` per residence country (NULL a
    group): departed travellers with an admitted-until date, and those who left
    after it."""
    dep = sas_date("depdate")
    until = text_date("dtaddto", "MMddyyyy")
    c = clean.select("i94res", dep.alias("dep"), until.alias("until")).where(
        F.col("dep").isNotNull() & F.col("until").isNotNull()
    )
    g = c.groupBy("i94res").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(F.col("dep") > F.col("until")).cast("bigint").alias("late"),
    )
    return g.select(
        F.col("i94res").cast("int").alias("country_code"),
        "checked",
        "late",
        F.try_divide(F.col("late").cast("double"), F.col("checked")).alias("late_share"),
    )


def overstay_rate_by_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of departed travellers per residence country who overstayed."""
    return overstay_rates(_clean(spark, source_dir))


def departures_after_admitted_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departed travellers per class who left after their admitted-until date."""
    return overstays(_clean(spark, source_dir))


def departure_flags(clean: DataFrame) -> DataFrame:
    has_dep = F.col("depdate").isNotNull() & ~F.isnan("depdate")
    return clean.groupBy(has_dep.alias("has_departure"), "matflag", "entdepd").agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def departure_match_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure dates reconciled with departure and match flags."""
    return departure_flags(_clean(spark, source_dir))


# -- demographics --------------------------------------------------------------------

CITY_KEY = ("city", "state", "state_code")


def city_figures(clean_demo: DataFrame) -> DataFrame:
    """One row per city: the figures of its first race row (smallest id).

    Ids follow (city, state, state_code, race) order, so within a city the
    smallest id is the smallest race; ``min_by`` aggregates partially, so a
    city with many rows never lands whole in one task.
    """
    figures = F.struct("total_population", "foreign_born", "number_of_veterans")
    return clean_demo.groupBy(*CITY_KEY).agg(F.min_by(figures, "race").alias("f")).select(
        *CITY_KEY,
        F.col("f.total_population").alias("total_population"),
        F.col("f.foreign_born").alias("foreign_born"),
        F.col("f.number_of_veterans").alias("number_of_veterans"),
    )


def state_summary(clean_demo: DataFrame) -> DataFrame:
    cities = city_figures(clean_demo)
    return cities.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("number_of_veterans").cast("bigint").alias("veterans"),
    ).withColumn(
        "foreign_born_share",
        F.try_divide(F.col("foreign_born").cast("double"), F.col("population")),
    )


def demographics_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed-city populations per state, each city counted once."""
    return state_summary(clean_demographics_df(read_table(spark, source_dir, "demographics")))


def state_demographics(clean: DataFrame, clean_demo: DataFrame) -> DataFrame:
    per_state = clean.groupBy("i94addr").agg(arrivals_sum())
    states = state_summary(clean_demo).select(
        F.col("state_code").alias("_sc"), "population", "foreign_born"
    )
    j = per_state.join(states, per_state["i94addr"] == F.col("_sc"), "left")
    return j.select(
        F.col("i94addr").alias("state_code"),
        "arrivals",
        "population",
        F.try_divide(F.col("foreign_born").cast("double"), F.col("population")).alias(
            "foreign_born_share"
        ),
        F.try_divide(F.col("arrivals") * F.lit(1000.0), F.col("population")).alias(
            "arrivals_per_1000"
        ),
    )


def arrivals_by_state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state beside its listed population."""
    return state_demographics(
        _clean(spark, source_dir),
        clean_demographics_df(read_table(spark, source_dir, "demographics")),
    )


# -- temperatures --------------------------------------------------------------------

def seasonal_means(clean_temps: DataFrame) -> DataFrame:
    return clean_temps.groupBy(
        F.upper(F.trim("Country")).alias("country"), F.month(F.to_date("dt")).alias("month")
    ).agg(
        F.avg("AverageTemperature").alias("mean_temperature"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
    )


def temperature_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean land temperature per country and calendar month."""
    return seasonal_means(clean_temperatures_df(read_table(spark, source_dir, "temperatures")))


# -- seasons, warming and visitors present -------------------------------------------

def season_correlation(clean: DataFrame, clean_temps: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``country_code, country_name, months, arrivals, peak_month, correlation`` per residence country.

    Arrivals of each calendar month, 0 without any, beside the country's mean temperature in it;
    months without a temperature are left out, and so are countries without any.  ``peak_month`` has
    the most arrivals, the earliest of equals.  ``correlation`` is NULL when either side is constant.
    """
    monthly = clean.groupBy("i94res", F.month(sas_date("arrdate")).alias("_m")).agg(arrivals_sum())
    in_month = F.when(F.col("_m").isNotNull(), F.struct("_m", "arrivals"))
    codes = monthly.groupBy("i94res").agg(F.map_from_entries(F.collect_list(in_month)).alias("_by_month"))
    names = country_codes.select("Code", F.rtrim("Name").alias("Name"))
    codes = attach(codes, names, F.col("i94res"), "Code", "Name", "country_name")
    temps = seasonal_means(clean_temps)
    grid = codes.join(temps, F.upper(F.trim("country_name")) == temps["country"]).select(
        "i94res", "country_name", "month", F.col("mean_temperature").alias("t"),
        F.coalesce(F.col("_by_month")[F.col("month")], F.lit(0)).alias("a"),
    )
    peak = F.max_by("month", F.struct("a", -F.col("month")))
    spread = F.stddev_samp("t") * F.stddev_samp("a")
    return grid.groupBy(F.col("i94res").cast("int").alias("country_code"), "country_name").agg(
        F.count("*").cast("int").alias("months"),
        F.sum("a").alias("arrivals"),
        F.when(F.sum("a") > 0, peak).alias("peak_month"),
        F.try_divide(F.covar_samp("t", "a"), spread).alias("correlation"),
    )


def origin_season_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the travellers of each residence country arrive in its warm or its cold months."""
    return season_correlation(
        _clean(spark, source_dir),
        clean_temperatures_df(read_table(spark, source_dir, "temperatures")),
        read_table(spark, source_dir, "country_codes"),
    )


MIDDLE_YEAR = 1990  # years are counted from here, which keeps their squares small


def warming_trend(clean: DataFrame, clean_temps: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``country_code, country_name, readings, arrivals, warming_per_decade`` per residence country.

    The slope of temperature over the years is taken within each place and calendar month, so
    neither seasons nor places that begin or end reporting look like warming.
    """
    day = F.to_date("dt")
    readings = clean_temps.select(
        F.upper(F.trim("Country")).alias("_country"), "City", "Latitude", "Longitude", F.month(day).alias("_month"),
        (F.year(day) - MIDDLE_YEAR).cast("double").alias("y"), F.col("AverageTemperature").alias("t"),
    )
    series = readings.groupBy("_country", "City", "Latitude", "Longitude", "_month").agg(
        F.count("*").alias("n"), F.covar_pop("y", "t").alias("yt"), F.var_pop("y").alias("yy")
    )
    slopes = series.groupBy("_country").agg(
        F.sum("n").alias("readings"),
        F.try_divide(F.sum(F.col("n") * F.col("yt")) * 10, F.sum(F.col("n") * F.col("yy"))).alias("warming_per_decade"),
    )
    codes = clean.groupBy("i94res").agg(arrivals_sum())
    names = country_codes.select("Code", F.rtrim("Name").alias("Name"))
    codes = attach(codes, names, F.col("i94res"), "Code", "Name", "country_name")
    return codes.join(slopes, F.upper(F.trim("country_name")) == F.col("_country")).select(
        F.col("i94res").cast("int").alias("country_code"), "country_name", "readings", "arrivals", "warming_per_decade"
    )


def origin_warming_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each residence country has warmed, beside its arrivals."""
    return warming_trend(
        _clean(spark, source_dir),
        clean_temperatures_df(read_table(spark, source_dir, "temperatures")),
        read_table(spark, source_dir, "country_codes"),
    )


def visitors_present(records: DataFrame, labels: DataFrame, first: date, last: date) -> DataFrame:
    """``day, state_code, visitors`` for the days from ``first`` to ``last``.

    A traveller is present from the arrival to the departure day, or from arrival on without one.
    Records are reduced to the changes of each day and state before they are added up over the days,
    so the running totals see at most one row for each.
    """
    stays = records.select("i94addr", sas_date("arrdate").alias("a"), sas_date("depdate").alias("d"), "count").where(
        "a is not null and (d is null or d >= a)"
    )
    day = lambda d: F.greatest(d, F.lit(first))
    came = F.struct(day(F.col("a")).alias("day"), F.lit(1).alias("sign"))
    left = F.struct(day(F.date_add("d", 1)).alias("day"), F.lit(-1).alias("sign"))
    moves = stays.select("i94addr", "count", F.explode(F.array_compact(F.array(came, F.when(F.col("d").isNotNull(), left)))).alias("m"))
    moves = moves.where(F.col("m.day") <= F.lit(last)).groupBy("i94addr", "m.day").agg(
        F.sum("m.sign").alias("people"), F.sum(F.col("m.sign") * F.col("count")).alias("weight")
    )
    moves = bucket_unknown(moves, "i94addr", labels_for(labels, "i94addrl"), "state_code")
    every_day = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")))
    grid = moves.select("state_code").distinct().select("state_code", every_day.alias("day"))
    changes = moves.select("state_code", "day", "people", "weight").unionByName(
        grid.select("state_code", "day", F.lit(0).alias("people"), F.lit(0.0).alias("weight"))
    )
    changes = changes.groupBy("state_code", "day").agg(F.sum("people").alias("people"), F.sum("weight").alias("weight"))
    so_far = Window.partitionBy("state_code").orderBy("day")
    return (
        changes.withColumns({"_n": F.sum("people").over(so_far), "_w": F.sum("weight").over(so_far)})
        .where("_n > 0")
        .select("day", "state_code", F.coalesce("_w", F.lit(0)).cast("bigint").alias("visitors"))
    )


def visitors_present_by_state_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers staying in the country on each day, per destination state."""
    raw = read_table(spark, source_dir, "arrivals")
    first, last = file_months(raw).agg(F.min("month"), F.last_day(F.max("month"))).first()
    records = latest_versions(raw.where("cicid is not null"))
    return visitors_present(records, _labels(spark, source_dir), first, last)
