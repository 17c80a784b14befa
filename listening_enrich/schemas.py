"""Column names, sentinel values and schemas shared by all jobs."""

# A play identifies its track by these two columns only, referred to together as a "pair".
PAIR_COLUMNS = ["artistName", "trackName"]
MATCH_COLUMNS = ["trackID", "returned_artist", "artistID", "returned_track"]
ARTIST_COLUMNS = ["genres", "popularity"]

# Sentinel trackID values: MISSING if a search found nothing, ERROR if it failed or could not run.
MISSING = "MISSING"
ERROR = "ERROR"

# Failure details that service-backed sources record alongside the ERROR sentinel.
FAILURE_FIELDS = (
    "reason string, query_text string, http_status int, error string, attempt int"
)

# Schema of a play record in an exported history file.
PLAY_FIELDS = "endTime string, artistName string, trackName string, msPlayed bigint"
PLAY_COLUMNS = ["endTime", "artistName", "trackName", "msPlayed"]

# Audio feature types, keyed by the catalog service's field names, in output order.
FEATURE_TYPES = {
    "danceability": "double",
    "energy": "double",
    "key": "int",
    "loudness": "double",
    "mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "type": "string",
    "duration_ms": "bigint",
    "time_signature": "int",
}
FEATURE_COLUMNS = list(FEATURE_TYPES)
FEATURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())

# Link columns returned with the features but excluded from enriched outputs.
LINK_COLUMNS = ["uri", "track_href", "analysis_url"]

# Continuous features, which can be meaningfully averaged.
CONTINUOUS_FEATURES = [
    name for name, dtype in FEATURE_TYPES.items() if dtype == "double"
]

# Continuous features in the range [0, 1].
UNIT_INTERVAL_FEATURES = [
    name for name in CONTINUOUS_FEATURES if name not in ("loudness", "tempo")
]

# Maps output column names to their names in the stored feature table, where they differ.
STORED_FEATURE_NAMES = {
    "trackID": "track_id",
    "key": "musical_key",
    "mode": "musical_mode",
    "type": "record_type",
}
