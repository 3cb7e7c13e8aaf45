"""Column expressions for amenities, bathrooms, property groups and bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import plain_number

# Amenity flags: output column and the case-sensitive phrase searched for in the
# raw amenities text.  The text is searched, not parsed, so 'Kitchenette' also
# sets has_kitchen.
AMENITY_PHRASES = {
    "has_private_entrance": "Private entrance",
    "has_self_checkin": "Self check-in",
    "has_kitchen": "Kitchen",
    "has_bathtub": "Bathtub",
    "has_host_greeting": "Host greets you",
    "has_dishwasher": "Dishwasher",
    "has_longterm": "Long term stays allowed",
    "has_fireplace": "Indoor fireplace",
    "has_parking": "Free parking on premises",
}

# The exploratory profile uses only the first six flags.
EXPLORATORY_AMENITIES = list(AMENITY_PHRASES)[:6]


def amenity_flag(phrase: str, amenities: str | Column = "amenities") -> Column:
    """True when the text contains ``phrase``; null text gives false."""
    c = F.col(amenities) if isinstance(amenities, str) else amenities
    return F.coalesce(c.contains(phrase), F.lit(False))


def amenity_flags(amenities: str | Column = "amenities",
                  phrases: dict[str, str] | None = None) -> dict[str, Column]:
    return {name: amenity_flag(p, amenities)
            for name, p in (phrases or AMENITY_PHRASES).items()}


def bathrooms_by_digits(c: str | Column = "bathrooms_text") -> Column:
    """Feature-table rule: 0 if the text has a '0' anywhere, else its first
    decimal number, else 0.  So '10 baths' -> 0 and 'Half-bath' -> 0."""
    c = F.col(c) if isinstance(c, str) else c
    first_number = F.regexp_extract(c, r"([0-9]+(\.[0-9]+)?)", 1)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c.contains("0"), F.lit(0.0))
            .otherwise(F.coalesce(first_number.try_cast("double"), F.lit(0.0))))


# Phrases the word rule reads as half a bathroom, then the words it strips,
# in the order they are removed.
HALF_BATH_PHRASES = ["Half-bath", "Shared half-bath", "Private half-bath"]
BATH_WORDS_REMOVED = ["baths", "shared bath", "private", "bath", "shared"]


def bathrooms_by_words(c: str | Column = "bathrooms_text") -> Column:
    """Boosted-model rule: the half-bath phrases are 0.5; otherwise strip the
    bath words in order, trim, and read a number (else null)."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = c
    for word in BATH_WORDS_REMOVED:
        stripped = F.replace(stripped, F.lit(word), F.lit(""))
    return (F.when(c.isin(*HALF_BATH_PHRASES), F.lit(0.5))
            .otherwise(plain_number(F.btrim(stripped, F.lit(" \t\n\r\f\v")))))


# Property groups: the first substring rule that the property type meets wins.
PROPERTY_GROUP_RULES = [
    ("Entire rental unit", "Entire rental unit"),
    ("Entire condo", "Entire condo"),
    ("Entire home", "Entire home"),
    ("Entire", "Entire Units"),
    ("Private", "Private Rooms"),
    ("Shared", "Shared Rooms"),
    ("Room in", "Room in"),
]
PROPERTY_GROUPS = [g for _, g in PROPERTY_GROUP_RULES] + ["Other"]


def property_group(c: str | Column = "property_type", boats_apart: bool = False) -> Column:
    """Map a property type to its group; null stays null.

    With ``boats_apart`` (the exploratory variant) a type containing 'Boat'
    that meets none of the rules becomes 'Unknown' instead of 'Other'.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for needle, group in PROPERTY_GROUP_RULES:
        expr = expr.when(c.contains(needle), F.lit(group))
    if boats_apart:
        expr = expr.when(c.contains("Boat"), F.lit("Unknown"))
    return expr.otherwise(F.lit("Other"))


# Right-closed price bins: (lower, upper] -> label.
PRICE_RANGE_BINS = [(0, 50, "Very Low"), (50, 100, "Low"), (100, 200, "Medium"),
                    (200, 500, "High"), (500, math.inf, "Very High")]
BUDGET_BAND_BINS = [(0, 9, "0-9"), (9, 100, "10-100"), (100, 200, "100-200"),
                    (200, 300, "200-300"), (300, math.inf, "300+")]


def band(c: str | Column, bins=PRICE_RANGE_BINS) -> Column:
    """Label of the right-closed bin holding the value; null at or below the
    lowest edge and for null."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull() | (c <= F.lit(float(bins[0][0]))), F.lit(None).cast("string"))
    for _lo, hi, label in bins:
        if math.isinf(hi):
            expr = expr.otherwise(F.lit(label))
            break
        expr = expr.when(c <= F.lit(float(hi)), F.lit(label))
    return expr


def price_range(c: str | Column) -> Column:
    return band(c, PRICE_RANGE_BINS)


def budget_band(c: str | Column) -> Column:
    return band(c, BUDGET_BAND_BINS)


# Fixed room-type codes before dense renumbering.
ROOM_TYPE_CODES = {"Entire home/apt": 0, "Private room": 1, "Hotel room": 2, "Shared room": 3}


def room_type_code(c: str | Column = "room_type") -> Column:
    """Fixed code of a room type, null when absent from the mapping."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for name, code in ROOM_TYPE_CODES.items():
        expr = expr.when(c == name, F.lit(code))
    return expr
