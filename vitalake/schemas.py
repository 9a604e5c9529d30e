"""Column contracts of the raw exports and of the cleaned and curated tables.

The raw header names are the ones the phone export app writes; the cleaned names are
those headers normalised (see ``functions.names``); the curated names are the
Portuguese names the curated tables have always carried.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cell values that count as "missing" in an export, exactly as pandas' default CSV
# reader treats them (the empty cell is handled separately as "blank").
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Required health export headers, in the order the cleaned table keeps them.
HEALTH_HEADERS = (
    "Date",
    "Dietary Energy (kJ)",
    "Resting Energy (kJ)",
    "Active Energy (kJ)",
    "Heart Rate [Max] (bpm)",
    "Heart Rate [Min] (bpm)",
    "Walking + Running Distance (km)",
    "Walking Speed (km/hr)",
    "Apple Stand Hour (hours)",
)

# Required workout export headers, in the order the cleaned table keeps them.
# The middle dot in the intensity unit is U+00B7.
WORKOUT_HEADERS = (
    "Workout Type",
    "Start",
    "Duration",
    "Active Energy (kcal)",
    "Intensity (kcal/hr·kg)",
    "Max. Heart Rate (bpm)",
    "Avg. Heart Rate (bpm)",
    "Step Count",
    "Distance (km)",
)

PARTITION_COLUMNS = ("year", "month", "day")

_PARTS = [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
_ACCOUNT = [T.StructField("account_id", T.LongType())]


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


HEALTH_MEASURES = (
    "dietary_energy_kj",
    "resting_energy_kj",
    "active_energy_kj",
    "heart_rate_max_bpm",
    "heart_rate_min_bpm",
    "walking__running_distance_km",
    "walking_speed_kmhr",
    "apple_stand_hour_hours",
)

WORKOUT_MEASURES = (
    "active_energy_kcal",
    "intensity_kcalhrkg",
    "max_heart_rate_bpm",
    "avg_heart_rate_bpm",
    "step_count",
    "distance_km",
)

CLEANED_HEALTH = T.StructType(
    _ACCOUNT + [T.StructField("date", T.TimestampNTZType())] + _doubles(HEALTH_MEASURES) + _PARTS
)

CLEANED_WORKOUTS = T.StructType(
    _ACCOUNT
    + [
        T.StructField("workout_type", T.StringType()),
        T.StructField("start", T.TimestampNTZType()),
        T.StructField("duration", T.StringType()),
    ]
    + _doubles(WORKOUT_MEASURES)
    + _PARTS
)

CURATED_HEALTH_MEASURES = (
    "calorias_consumidas",
    "calorias_gastas",
    "calorias_repouso_kcal",
    "calorias_ativas_kcal",
    "distancia_km",
    "velocidade_caminhada_km_hr",
    "batimentos_max_bpm",
    "batimentos_min_bpm",
    "batimentos_media_bpm",
    "tempo_em_pe_horas",
)

CURATED_HEALTH = T.StructType(
    _ACCOUNT
    + [T.StructField("data", T.TimestampNTZType())]
    + _doubles(CURATED_HEALTH_MEASURES)
    + _PARTS
)

CURATED_WORKOUT_MEASURES = (
    "duracao_min",
    "energia_ativa_kcal",
    "intensidade_kcal_hr_kg",
    "batimento_maximo_bpm",
    "batimento_medio_bpm",
    "quantidade_de_passos",
    "distancia_km",
)

CURATED_WORKOUTS = T.StructType(
    _ACCOUNT
    + [T.StructField("tipo_de_exercicio", T.StringType())]
    + _doubles(CURATED_WORKOUT_MEASURES)
    + [T.StructField("quantidade_no_dia", T.LongType())]
    + _PARTS
)

# Renames from cleaned workout columns to the curated (Portuguese) names.
WORKOUT_RENAMES = {
    "workout_type": "tipo_de_exercicio",
    "start": "data",
    "duration": "duracao",
    "active_energy_kcal": "energia_ativa_kcal",
    "intensity_kcalhrkg": "intensidade_kcal_hr_kg",
    "max_heart_rate_bpm": "batimento_maximo_bpm",
    "avg_heart_rate_bpm": "batimento_medio_bpm",
    "step_count": "quantidade_de_passos",
    "distance_km": "distancia_km",
}

# Stream records as the delivery stream lands them.
STREAM_RECORDS = T.StructType(
    [
        T.StructField("sequence_no", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The metrics the ingestion stream may carry, exact case.
STREAM_METRICS = ("heart_rate", "active_energy", "step_count", "walking_speed", "stand_hour")

# Table names used when the curated folders are exposed in the catalog.
CATALOG_DATABASE = "heath_data"
HEALTH_TABLE = "healthdata"
WORKOUTS_TABLE = "workouts"
