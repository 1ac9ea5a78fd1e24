"""Names, defaults and fixed texts shared by every job of the listing classifier."""

from __future__ import annotations

# The eight canonical listing columns, in the order the feature table keeps them.
CANONICAL_COLUMNS = (
    "price",
    "surface_covered",
    "surface_total",
    "floor",
    "rooms",
    "expenses",
    "neighborhood",
    "property_type",
)

# Original listing header names and the canonical name each one stands for.
COLUMN_ALIASES = {
    "price_aprox_usd": "price",
    "surface_covered_in_m2": "surface_covered",
    "surface_total_in_m2": "surface_total",
    "barrio": "neighborhood",
}

NUMERIC_COLUMNS = ("price", "surface_covered", "surface_total", "floor", "rooms", "expenses")
CATEGORICAL_COLUMNS = ("neighborhood", "property_type")
RATIO_COLUMNS = ("price_per_m2", "room_density", "expenses_ratio")
# The nine columns that are standardized before training.
SCALED_COLUMNS = NUMERIC_COLUMNS + RATIO_COLUMNS
# The eleven model features, in vector order.
FEATURE_COLUMNS = SCALED_COLUMNS + CATEGORICAL_COLUMNS

# Price bands in class order (alphabetical); reports list them as BARATO, REGULAR, CARO.
CLASS_LABELS = ("BARATO", "CARO", "REGULAR")
REPORT_LABEL_ORDER = ("BARATO", "REGULAR", "CARO")

# Quantiles of price per m2 that separate the bands, and the price quantile above which
# listings are trimmed as outliers.
BAND_QUANTILES = (0.33, 0.66)
OUTLIER_QUANTILE = 0.99

# Training repairs: surface per room when a listing has no surface at all.
SURFACE_PER_ROOM = 30.0

# Text cells that mean "missing" when cleaning listings.
LISTING_MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

# Text cells that mean "missing" when reading a raw listings CSV file (the default NA list
# of common dataframe CSV readers).
CSV_MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A plain decimal with optional sign, fraction and exponent (Java regex, whole string).
PLAIN_DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Vocabulary entry that absorbs values never seen in training.
UNKNOWN_CATEGORY = "Unknown"
# Text that stands for a missing category value.
MISSING_CATEGORY = "nan"

# Random forest settings.
SEED = 42
MAX_DEPTH = 15
MIN_SAMPLES_LEAF = 5
MIN_SAMPLES_SPLIT = 10
FEATURES_PER_SPLIT = 3
MAX_BINS = 256
TREE_CANDIDATES = (50, 100, 150, 200)
EARLY_STOP_MIN_GAIN = 0.001
EARLY_STOP_PATIENCE = 2
TEST_FRACTION = 0.2
N_FOLDS = 5
MODEL_VERSION = "1.1.0"

# Drift warning limits.
NUMERIC_DRIFT_LIMIT = 0.5
CATEGORICAL_DRIFT_LIMIT = 0.2

# Stated quality goals of a training run.
TARGET_CV_ACCURACY = 0.75
TARGET_CLASS_PRECISION_RECALL = 0.70
TARGET_CONFIDENCE = 0.60

# Order in which request fields are checked, and the numeric range rule of each.
REQUEST_FIELDS = (
    "price", "surface_covered", "surface_total", "rooms", "floor", "expenses",
    "neighborhood", "property_type",
)
REQUEST_NUMERIC_RANGES = (
    ("price", ">", 0.0),
    ("surface_covered", ">", 0.0),
    ("surface_total", ">", 0.0),
    ("rooms", ">=", 1.0),
    ("floor", ">=", 0.0),
    ("expenses", ">=", 0.0),
)

# User-facing messages (Spanish), as the scoring tool prints them.
MSG_MISSING_FIELD = "❌ Error: Falta campo requerido '{field}' en propiedad {id}"
MSG_INVALID_VALUE = "❌ Error: Valor inválido para '{field}' en propiedad {id}"
MSG_OUT_OF_RANGE = "❌ Error: Valor fuera de rango para '{field}' en propiedad {id}"
UNKNOWN_REQUEST_ID = "desconocida"
MSG_JSON_LINE = "❌ Error JSON línea {line}: "
MSG_JSON_LINE_REASON = "Expecting a single JSON object"
MSG_JSON_UNSUPPORTED = "❌ Error: Formato JSON no soportado para predicciones"
MSG_JSON_INVALID = "❌ Error: JSON inválido en el archivo"
MSG_CSV_OPEN_QUOTE = "❌ Error: Comillas sin cerrar en el archivo CSV"
MSG_CSV_MISSING_COLUMNS = "❌ Error: Faltan columnas requeridas en CSV: "
MSG_MARKDOWN_NO_DATA = (
    "❌ Error: No se encontraron datos válidos en el archivo Markdown. "
    "Incluya un bloque JSON o una tabla con los campos requeridos."
)
MSG_MARKDOWN_BAD_BLOCK = "❌ Error: Bloque JSON inválido en el archivo Markdown"
MSG_UNSUPPORTED_FILE = "❌ Error: Formato de archivo no soportado para predicciones GUI"

# Report texts: title, recommendation per band, and the fallback for any other class.
REPORT_TITLE = "🏠 ANÁLISIS DE PROPIEDAD"
RECOMMENDATIONS = {
    "BARATO": "Excelente oportunidad de compra. Considere ofertar pronto.",
    "REGULAR": "Precio acorde al mercado. Compare con propiedades similares.",
    "CARO": "Precio elevado. Negocie o espere una opción más conveniente.",
}
NO_RECOMMENDATION = "Sin recomendación disponible."
