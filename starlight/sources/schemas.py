"""Declared schemas of the raw sources, so no read needs type inference."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()

# Admission records: 28 columns; numeric record fields are SAS numerics (double).
ARRIVALS = T.StructType(
    [
        T.StructField("cicid", _D),
        T.StructField("i94yr", _D),
        T.StructField("i94mon", _D),
        T.StructField("i94cit", _D),
        T.StructField("i94res", _D),
        T.StructField("i94port", _S),
        T.StructField("arrdate", _D),
        T.StructField("i94mode", _D),
        T.StructField("i94addr", _S),
        T.StructField("depdate", _D),
        T.StructField("i94bir", _D),
        T.StructField("i94visa", _D),
        T.StructField("count", _D),
        T.StructField("dtadfile", _S),
        T.StructField("visapost", _S),
        T.StructField("occup", _S),
        T.StructField("entdepa", _S),
        T.StructField("entdepd", _S),
        T.StructField("entdepu", _S),
        T.StructField("matflag", _S),
        T.StructField("biryear", _D),
        T.StructField("dtaddto", _S),
        T.StructField("gender", _S),
        T.StructField("insnum", _S),
        T.StructField("airline", _S),
        T.StructField("admnum", _D),
        T.StructField("fltno", _S),
        T.StructField("visatype", _S),
    ]
)

# Monthly city temperatures.
TEMPERATURES = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("AverageTemperature", _D),
        T.StructField("AverageTemperatureUncertainty", _D),
        T.StructField("City", _S),
        T.StructField("Country", _S),
        T.StructField("Latitude", _S),
        T.StructField("Longitude", _S),
    ]
)

# City demographics, one row per city, state and race group.
DEMOGRAPHICS = T.StructType(
    [
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("median_age", _D),
        T.StructField("male_population", _I),
        T.StructField("female_population", _I),
        T.StructField("total_population", _I),
        T.StructField("number_of_veterans", _I),
        T.StructField("foreign_born", _I),
        T.StructField("average_household_size", _D),
        T.StructField("state_code", _S),
        T.StructField("race", _S),
        T.StructField("count", _I),
    ]
)

# Country code list.
COUNTRY_CODES = T.StructType([T.StructField("Code", T.LongType()), T.StructField("Name", _S)])

# Airfields.
AIRPORTS = T.StructType(
    [
        T.StructField("ident", _S),
        T.StructField("type", _S),
        T.StructField("name", _S),
        T.StructField("elevation_ft", _I),
        T.StructField("continent", _S),
        T.StructField("iso_country", _S),
        T.StructField("iso_region", _S),
        T.StructField("municipality", _S),
        T.StructField("gps_code", _S),
        T.StructField("iata_code", _S),
        T.StructField("local_code", _S),
        T.StructField("coordinates", _S),
    ]
)

#: Tables that can be staged from delimited text.
DELIMITED = {
    "arrivals": ARRIVALS,
    "temperatures": TEMPERATURES,
    "demographics": DEMOGRAPHICS,
    "country_codes": COUNTRY_CODES,
    "airports": AIRPORTS,
}
