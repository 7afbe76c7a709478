"""Default parameters of the cleaning, encoding, split and scoring rules.

Every operator takes these as keyword arguments; the values below are the
defaults a training run uses.
"""

# The six raw columns every listings table must carry, case-sensitive.
REQUIRED_COLUMNS = ("name", "company", "year", "Price", "kms_driven", "fuel_type")

# Text columns of raw listings in which CSV NA words are read as null.
TEXT_COLUMNS = REQUIRED_COLUMNS

# NA words that a CSV reader with pandas defaults turns into missing values.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Price text meaning the seller gave no price.
PRICE_SENTINEL = "Ask For Price"

# Fuel types dropped during cleaning (exact, case-sensitive match).
EXCLUDED_FUELS = ("LPG",)

# Number of single-space separated title pieces kept.
TITLE_TOKENS = 3

# Companies whose titles carry a sub-brand word before the model word.
SUB_BRAND_COMPANIES = ("Maruti",)

# Target-encoding smoothing weight.
SMOOTHING = 10.0

# Hold-out split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42

# Accepted request ranges, inclusive.
MIN_YEAR = 1990
MAX_YEAR = 2026
MIN_KMS = 0
MAX_KMS = 1_000_000

# Brands whose estimates are flagged as low confidence.
LOW_CONFIDENCE_BRANDS = ("Audi", "BMW", "Mercedes", "Jaguar", "Mini", "Volvo", "Land")

# Equal-width bins of the residual histogram.
HISTOGRAM_BINS = 30

# Cleaning rules in the order they run, as reported by the audit.
STRICT_REASONS = ("invalid_year", "ask_for_price", "invalid_kms", "missing_fuel_type", "rare_fuel_type")
DROP_MODE_REASONS = (
    "invalid_year", "ask_for_price", "invalid_price", "invalid_kms", "missing_fuel_type", "rare_fuel_type",
)

# Request checks in the order they run.
REQUEST_ERRORS = ("company", "model", "year", "kms_driven", "fuel_type")

# Lookups up to this many rows are broadcast to every task; larger ones are
# joined with a shuffle (AQE then splits skewed partitions).
BROADCAST_MAX_ROWS = 1_000_000
