"""Declared schemas of the raw feeds, the staged folders and the store tables.

Every reader uses these instead of inference: inference costs an extra pass
over the input and changes values (it drops leading zeros and turns day keys
into integers).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()

# Attribute fields of a business, in name order as the feed stores them.
ATTRIBUTE_FIELDS = [
    "AcceptsInsurance", "AgesAllowed", "Alcohol", "Ambience", "BYOB", "BYOBCorkage",
    "BestNights", "BikeParking", "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards",
    "BusinessParking", "ByAppointmentOnly", "Caters", "CoatCheck", "Corkage",
    "DietaryRestrictions", "DogsAllowed", "DriveThru", "GoodForDancing", "GoodForKids",
    "GoodForMeal", "HairSpecializesIn", "HappyHour", "HasTV", "Music", "NoiseLevel",
    "Open24Hours", "OutdoorSeating", "RestaurantsAttire", "RestaurantsCounterService",
    "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsPriceRange2",
    "RestaurantsReservations", "RestaurantsTableService", "RestaurantsTakeOut", "Smoking",
    "WheelchairAccessible", "WiFi",
]

# Weekday fields of the hours structure: name order in the feed, week order in the store.
HOURS_FIELDS_NAME_ORDER = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The eleven compliment counters of a user profile.
COMPLIMENT_FIELDS = [
    "compliment_cool", "compliment_cute", "compliment_funny", "compliment_hot",
    "compliment_list", "compliment_more", "compliment_note", "compliment_photos",
    "compliment_plain", "compliment_profile", "compliment_writer",
]


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


ATTRIBUTES_STRUCT = _struct([(f, S) for f in ATTRIBUTE_FIELDS])
HOURS_STRUCT = _struct([(f, S) for f in HOURS_FIELDS_NAME_ORDER])

BUSINESS_RAW = _struct([
    ("business_id", S), ("address", S), ("attributes", ATTRIBUTES_STRUCT), ("categories", S),
    ("city", S), ("hours", HOURS_STRUCT), ("is_open", L), ("latitude", D), ("longitude", D),
    ("name", S), ("postal_code", S), ("review_count", L), ("stars", D), ("state", S),
])

USERS_RAW = _struct(
    [("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("useful", L),
     ("funny", L), ("cool", L), ("elite", S), ("friends", S), ("fans", L), ("average_stars", D)]
    + [(c, L) for c in COMPLIMENT_FIELDS]
)

CHECKIN_RAW = _struct([("business_id", S), ("date", S)])

TIP_RAW = _struct([("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", S)])

REVIEW_RAW = _struct([
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", S), ("useful", S),
    ("funny", S), ("cool", S), ("text", S), ("date", S),
])

TEMPERATURE_RAW = _struct([("date", S), ("min", I), ("max", I), ("normal_min", D), ("normal_max", D)])

PRECIPITATION_RAW = _struct([("date", S), ("precipitation", S), ("precipitation_normal", D)])

RAW_SCHEMAS = {
    "business": BUSINESS_RAW,
    "users": USERS_RAW,
    "checkin": CHECKIN_RAW,
    "tip": TIP_RAW,
    "review": REVIEW_RAW,
    "temperature": TEMPERATURE_RAW,
    "precipitation": PRECIPITATION_RAW,
}

# Staged folders: business is split into its scalar columns, its attributes and its hours.
STAGED_BUSINESS = _struct([
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L), ("categories", S),
])
STAGED_ATTRIBUTES = _struct([(f, S) for f in ATTRIBUTE_FIELDS] + [("business_id", S)])
STAGED_HOURS = _struct([(f, S) for f in WEEKDAYS] + [("business_id", S)])

STAGED_SCHEMAS = {
    "business": STAGED_BUSINESS,
    "attributes": STAGED_ATTRIBUTES,
    "hours": STAGED_HOURS,
    "checkin": CHECKIN_RAW,
    "review": REVIEW_RAW,
    "tip": TIP_RAW,
    "user": USERS_RAW,
}


@dataclass(frozen=True)
class TableSpec:
    """A store table: its typed columns, varchar limits and keys.

    ``varchar`` lists the columns limited to ``max_chars`` characters;
    ``foreign_keys`` maps a column to the (table, column) it references.
    """

    name: str
    schema: T.StructType
    primary_key: str | None = None
    varchar: tuple[str, ...] = ()
    max_chars: int = 1024
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


NTZ = T.TimestampNTZType()
SH = T.ShortType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


BUSINESS = TableSpec(
    "business",
    _struct([("id", S), ("address", S), ("categories", S), ("city", S), ("is_open", SH),
             ("latitude", dec(19, 16)), ("longitude", dec(19, 16)), ("name", S),
             ("postal_code", S), ("review_count", SH), ("stars", dec(3, 2)), ("state", S)]),
    primary_key="id",
    varchar=("id", "address", "categories", "city", "name", "postal_code", "state"),
)

USER = TableSpec(
    "user",
    _struct([("id", S), ("name", S), ("review_count", I), ("member_since", NTZ),
             ("average_stars", dec(4, 3)), ("cool", I), ("fans", I), ("funny", I),
             ("useful", I), ("elite", S), ("friends", S)] + [(c, I) for c in COMPLIMENT_FIELDS]),
    primary_key="id",
    varchar=("id", "name"),
)

CHECKIN = TableSpec(
    "checkin",
    _struct([("id", I), ("business_id", S), ("date", S)]),
    primary_key="id",
    varchar=("business_id",),
    foreign_keys={"business_id": ("business", "id")},
)

HOURS = TableSpec(
    "hours",
    _struct([("id", I), ("business_id", S)] + [(d, S) for d in WEEKDAYS]),
    primary_key="id",
    varchar=("business_id",) + tuple(WEEKDAYS),
    foreign_keys={"business_id": ("business", "id")},
)

ATTRIBUTES = TableSpec(
    "attributes",
    _struct([("id", I), ("business_id", S)] + [(f, S) for f in ATTRIBUTE_FIELDS]),
    primary_key="id",
    varchar=("business_id",),
    foreign_keys={"business_id": ("business", "id")},
)

TIP = TableSpec(
    "tip",
    _struct([("id", I), ("business_id", S), ("user_id", S), ("date", NTZ),
             ("compliment_count", I), ("text", S)]),
    primary_key="id",
    varchar=("business_id", "user_id"),
    foreign_keys={"business_id": ("business", "id"), "user_id": ("user", "id")},
)

REVIEW = TableSpec(
    "review",
    _struct([("id", S), ("business_id", S), ("user_id", S), ("date", NTZ), ("cool", I),
             ("funny", I), ("stars", dec(3, 2)), ("useful", I), ("date_string", S), ("text", S)]),
    primary_key="id",
    varchar=("id", "business_id", "user_id", "date_string"),
    foreign_keys={"business_id": ("business", "id"), "user_id": ("user", "id")},
)

WEATHER_TEMPERATURE = TableSpec(
    "weather_temperature",
    _struct([("id", I), ("date", S), ("min", I), ("max", I),
             ("normal_min", dec(5, 2)), ("normal_max", dec(5, 2))]),
    primary_key="id",
    varchar=("date",),
)

WEATHER_PRECIPITATION = TableSpec(
    "weather_precipitation",
    _struct([("id", I), ("date", S), ("precipitation", dec(5, 3)),
             ("precipitation_normal", dec(5, 3))]),
    primary_key="id",
    varchar=("date",),
)

DM_REVIEW = TableSpec(
    "dm_review",
    _struct([("review_id", S), ("business_id", S), ("user_id", S), ("weather_temp_id", I),
             ("weather_precip_id", I), ("date", S), ("cool", I), ("funny", I),
             ("stars", dec(3, 2)), ("useful", I)]),
    varchar=("review_id", "business_id", "user_id", "date"),
    foreign_keys={
        "review_id": ("review", "id"),
        "business_id": ("business", "id"),
        "user_id": ("user", "id"),
        "weather_temp_id": ("weather_temperature", "id"),
        "weather_precip_id": ("weather_precipitation", "id"),
    },
)

# Load order: parents before their children.
ODS_TABLES = [BUSINESS, USER, CHECKIN, HOURS, ATTRIBUTES, TIP, REVIEW,
              WEATHER_TEMPERATURE, WEATHER_PRECIPITATION]
TABLES = {t.name: t for t in ODS_TABLES + [DM_REVIEW]}
