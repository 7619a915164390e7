"""Declared column lists and schemas shared by the batch and streaming jobs.

One definition per shape: the 43-column monthly flight report, the 38 columns the cleaner keeps,
the nested live-flight event, the 31-column flat live flight, the ride record and the trip layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Carrier and flight-number columns, spelled as in the monthly report.
CARRIER = "IATA_CODE_Reporting_Airline"
FLIGHT_NO = "Flight_Number_Reporting_Airline"

# The 43 columns of a monthly flight report with their types, in report order.
FLIGHT_RECORD_FIELDS = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("DOT_ID_Reporting_Airline", T.IntegerType()),
    ("IATA_CODE_Reporting_Airline", T.StringType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("OriginStateFips", T.IntegerType()),
    ("OriginStateName", T.StringType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("DestStateFips", T.IntegerType()),
    ("DestStateName", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("TaxiOut", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
    ("DivAirportLandings", T.IntegerType()),
    ("Div1Airport", T.StringType()),
    ("Div1TailNum", T.StringType()),
]
FLIGHT_RECORD_COLUMNS = [name for name, _ in FLIGHT_RECORD_FIELDS]
FLIGHT_RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_RECORD_FIELDS])

# The 38 columns the flight cleaner keeps, in output order.
CLEAN_FLIGHT_COLUMNS = [
    "FlightDate", "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek",
    "IATA_CODE_Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "DestAirportID", "CRSDepTime", "DepTime", "DepDelay",
    "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "Diverted", "Distance",
    "Origin", "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName",
    "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName",
    "Reporting_Airline", "DOT_ID_Reporting_Airline",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "CancellationCode",
]

# Columns a cleaned flight must have filled.
REQUIRED_FLIGHT_COLUMNS = [
    "FlightDate", "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek",
    "IATA_CODE_Reporting_Airline", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "DestAirportID", "Reporting_Airline", "DOT_ID_Reporting_Airline",
]

# The five delay-cause columns and the seven delay measures of the delay dimension.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
DELAY_MEASURES = ["DepDelay", "ArrDelay"] + CAUSE_COLUMNS

# The 48 header names of a landing-zone flight CSV, in file order.
FLIGHT_CSV_HEADER = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline",
    "Tail_Number", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "Origin", "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName",
    "DestAirportID", "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName",
    "OriginAirportSeqID", "OriginCityMarketID",
    "CRSDepTime", "DepTime", "DepDelay", "DepDel15", "TaxiOut",
    "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "CancellationCode", "Diverted",
    "AirTime", "Distance", "Flights",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "DivAirportLandings", "Div1Airport", "Div1TailNum", "Div2Airport",
]

# ---------------------------------------------------------------------------------------------
# Live flight events: one declared nested shape, every leaf text.

_S = T.StringType()


def _struct(names):
    return T.StructType([T.StructField(n, _S, True) for n in names])


DEPARTURE_LEAVES = [
    "airport", "timezone", "iata", "icao", "terminal", "gate", "delay",
    "scheduled", "estimated", "actual", "estimated_runway", "actual_runway",
]
ARRIVAL_LEAVES = [
    "airport", "timezone", "iata", "icao", "terminal", "gate", "baggage", "delay",
    "scheduled", "estimated", "actual", "estimated_runway", "actual_runway",
]
AIRLINE_LEAVES = ["name", "iata", "icao"]
CODESHARE_LEAVES = ["airline_name", "airline_iata", "airline_icao", "flight_number", "flight_iata", "flight_icao"]
FLIGHT_LEAVES = ["number", "iata", "icao"]

FLIGHT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", _S, True),
        T.StructField("flight_status", _S, True),
        T.StructField("departure", _struct(DEPARTURE_LEAVES), True),
        T.StructField("arrival", _struct(ARRIVAL_LEAVES), True),
        T.StructField("airline", _struct(AIRLINE_LEAVES), True),
        T.StructField(
            "flight",
            T.StructType(
                [T.StructField(n, _S, True) for n in FLIGHT_LEAVES]
                + [T.StructField("codeshared", _struct(CODESHARE_LEAVES), True)]
            ),
            True,
        ),
    ]
)
MESSAGE_KEY_SCHEMA = T.StructType([T.StructField("flight_id", _S, True)])

TIME_LEAVES = ["scheduled", "estimated", "actual", "estimated_runway", "actual_runway"]

# The 31 columns of a flat live flight with their types, in output order.
LIVE_FLIGHT_FIELDS = (
    [("flight_id", _S), ("flight_date", _S), ("flight_status", _S)]
    + [
        (f"departure_{leaf}", T.IntegerType() if leaf == "delay" else T.TimestampType() if leaf in TIME_LEAVES else _S)
        for leaf in DEPARTURE_LEAVES
    ]
    + [
        (f"arrival_{leaf}", T.IntegerType() if leaf == "delay" else T.TimestampType() if leaf in TIME_LEAVES else _S)
        for leaf in ARRIVAL_LEAVES
    ]
    + [("airline_id", _S), ("flight_number", _S), ("codeshared_flight_id", _S)]
)
LIVE_FLIGHT_COLUMNS = [n for n, _ in LIVE_FLIGHT_FIELDS]
LIVE_FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LIVE_FLIGHT_FIELDS])

# ---------------------------------------------------------------------------------------------
# Rides: the 18-field yellow layout of the ride sample, bound by position.

_MONEY = T.DecimalType(10, 2)
RIDE_FIELDS = [
    ("vendor_id", _S),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", _MONEY),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", _S),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", _S),
    ("fare_amount", _MONEY),
    ("extra", _MONEY),
    ("mta_tax", _MONEY),
    ("tip_amount", _MONEY),
    ("tolls_amount", _MONEY),
    ("improvement_surcharge", _MONEY),
    ("total_amount", _MONEY),
    ("congestion_surcharge", _MONEY),
]
RIDE_COLUMNS = [n for n, _ in RIDE_FIELDS]
RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# ---------------------------------------------------------------------------------------------
# Taxi trips: the 18 columns both services share, in output order, plus service_type.

TRIP_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "congestion_surcharge",
]
TRIP_MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
