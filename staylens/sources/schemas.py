"""Declared schemas of the raw inputs.

Inputs are always read with these schemas, never with type inference, so a
changed or damaged file fails loudly instead of silently changing types.
Listing ids reach 18 digits and stay ``long`` throughout.
"""

from pyspark.sql import types as T

_L, _D, _S, _B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LISTINGS_RAW = _struct(
    ("id", _L), ("listing_url", _S), ("scrape_id", _L), ("last_scraped", _S),
    ("source", _S), ("name", _S), ("description", _S),
    ("neighborhood_overview", _S), ("picture_url", _S), ("host_id", _L),
    ("host_url", _S), ("host_name", _S), ("host_since", _S), ("host_about", _S),
    ("host_response_rate", _S), ("host_is_superhost", _S),
    ("host_picture_url", _S), ("host_listings_count", _L),
    ("neighbourhood_cleansed", _S), ("neighbourhood_group_cleansed", _S),
    ("latitude", _D), ("longitude", _D), ("property_type", _S),
    ("room_type", _S), ("accommodates", _L), ("bathrooms", _D),
    ("bathrooms_text", _S), ("bedrooms", _D), ("beds", _D), ("amenities", _S),
    ("price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
    ("has_availability", _S), ("availability_30", _L), ("availability_60", _L),
    ("availability_90", _L), ("availability_365", _L),
    ("calendar_last_scraped", _S), ("number_of_reviews", _L),
    ("number_of_reviews_ltm", _L), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("license", _S), ("instant_bookable", _S),
    ("calculated_host_listings_count", _L), ("reviews_per_month", _D),
)

REVIEWS_RAW = _struct(
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L),
    ("reviewer_name", _S), ("comments", _S),
)

REC_REQUESTS = _struct(("request_id", _L), ("title", _S), ("price", _D))

QUOTE_REQUESTS = _struct(
    ("request_id", _L), ("neighbourhood", _S), ("room_type", _S),
    ("accommodates", _D), ("bathrooms", _D), ("bedrooms", _D), ("beds", _D),
    ("minimum_nights", _D), ("maximum_nights", _D),
    ("has_private_entrance", _B), ("has_self_checkin", _B), ("has_kitchen", _B),
    ("has_bathtub", _B), ("has_host_greeting", _B), ("has_dishwasher", _B),
    ("has_longterm", _B), ("has_fireplace", _B), ("has_parking", _B),
    ("host_is_superhost", _B), ("instant_bookable", _B),
)

LEXICON = _struct(("term", _S), ("valence", _D))

RAW_SCHEMAS = {
    "listings": LISTINGS_RAW,
    "reviews": REVIEWS_RAW,
    "rec_requests": REC_REQUESTS,
    "quote_requests": QUOTE_REQUESTS,
    "lexicon": LEXICON,
}

# The typed listings columns most jobs and the round-trip checks work on.
TYPED_LISTING_COLUMNS = [
    "id", "host_id", "name", "neighbourhood_cleansed", "room_type",
    "property_type", "accommodates", "bedrooms", "beds", "price", "host_since",
    "first_review", "last_review", "calendar_last_scraped", "host_is_superhost",
    "has_availability", "instant_bookable", "number_of_reviews",
    "reviews_per_month", "review_scores_rating",
]
