"""Fixed schemas for the input datasets. All columns are nullable."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the named columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Hit and visit fields, in the order they appear in the source files.
HITS = build_schema(
    watch_id=LongType(),
    java_enable=ShortType(),
    title=StringType(),
    good_event=ShortType(),
    event_time=TimestampType(),
    event_date=DateType(),
    counter_id=LongType(),
    client_ip=LongType(),
    region_id=LongType(),
    user_id=LongType(),
    counter_class=ByteType(),
    os=ShortType(),
    user_agent=ShortType(),
    url=StringType(),
    referer=StringType(),
)
VISITS = build_schema(
    counter_id=LongType(),
    start_date=DateType(),
    sign=ShortType(),
    is_new=ShortType(),
    visit_id=LongType(),
    user_id=LongType(),
    start_time=TimestampType(),
    duration=LongType(),
    utc_start_time=TimestampType(),
    page_views=IntegerType(),
    hits=IntegerType(),
    is_bounce=ShortType(),
)

# The collectors' names for the same fields, used in header lines and in SQL written for their exports.
HIT_HEADER = tuple(
    "WatchID JavaEnable Title GoodEvent EventTime EventDate CounterID ClientIP RegionID UserID "
    "CounterClass OS UserAgent URL Referer".split()
)
VISIT_HEADER = tuple(
    "CounterID StartDate Sign IsNew VisitID UserID StartTime Duration UTCStartTime PageViews Hits IsBounce".split()
)

TRIPS = build_schema(
    trip_id=LongType(),
    pickup_time=TimestampType(),
    dropoff_time=TimestampType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    pu_location_id=LongType(),
    do_location_id=LongType(),
    payment_type=StringType(),
    fare_cents=LongType(),
    tip_cents=LongType(),
    total_cents=LongType(),
)
ZONES = build_schema(
    location_id=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)

DELIVERED_LINES = build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
LOG_LINES = build_schema(line_id=LongType(), file_path=StringType(), line=StringType())

# Hits have no visit ID, so hits and visits join many-to-many on user and site.
USER_SITE_KEYS = ("user_id", "counter_id")
