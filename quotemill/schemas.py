"""Explicit schemas and the constants that define a fact row. Schemas are never inferred."""

# Values of the ``dayoff`` tag.
TRADING = "No"
DAY_OFF = "Yes"

# Moving-average lengths mapped to trend labels. An average of length N covers the current trading
# row and the N preceding ones, so "ma10" is the mean of eleven closes.
MA_TERMS = {10: "short", 20: "medium", 50: "long"}
MA_LENGTHS = tuple(MA_TERMS)

# Lookback of each price change in rows, including days off.
CHANGE_HORIZONS = {"day": 1, "week": 7, "month": 31, "6month": 183, "year": 365}

QUOTE_KEY = ["symbol", "date"]

# Raw inputs.
QUOTE_HISTORY = (
    "symbol string, quote_date date, close_price bigint, volume bigint, dayoff string"
)
DAILY_FILES = "file_id bigint, list_id bigint, folder_date date, landed_at timestamp_ntz, csv_text string"
BOARD_PAYLOADS = "payload_id bigint, list_id bigint, fetched_at timestamp_ntz, http_status int, body string"
BOARD_TICKS = (
    "tick_id bigint, sym string, last_price double, lot bigint, "
    "quoted_at timestamp_ntz, received_at timestamp_ntz"
)
LATE_QUOTES = (
    "quote_id bigint, symbol string, quote_date date, close_price bigint, volume bigint, "
    "arrived_at timestamp_ntz"
)
WATCHLISTS = "list_id bigint, symbol string, added_on date, removed_on date"
CORPORATE_ACTIONS = (
    "notice_id bigint, symbol string, ex_date date, old_shares int, new_shares int, "
    "dividend bigint, announced_at timestamp_ntz"
)
EXCHANGE_HOLIDAYS = "holiday_id bigint, holiday_date date, holiday_name string"

# Warehouse tables.
QUOTE = "symbol string, date date, close bigint, volume bigint, dayoff string"
HISTORY = f"{QUOTE}, run_date date, source string"
COMPACT_QUOTE = f"{QUOTE}, copies bigint, conflicting boolean"
CORRECTION = (
    "symbol string, date date, close bigint, volume bigint, "
    "arrived_at timestamp_ntz, quote_id bigint"
)
FACT = (
    "symbol string, date date, close bigint, volume bigint, "
    "ma10 double, ma20 double, ma50 double, "
    "price_change_in_day float, price_change_in_week float, price_change_in_month float, "
    "price_change_in_6month float, price_change_in_year float"
)
DATE_DIM = "date date, weekday string, day int, month int, year int"
SYMBOL_DIM = (
    "symbol string, first_session date, last_session date, sessions bigint, last_close bigint, "
    "lists bigint, status string"
)
RUN = (
    "run_date date, branch string, responses bigint, quotes bigint, "
    "history_rows bigint, fact_rows bigint"
)
LOAD = "day date, fingerprint bigint"
STALE_SYMBOL = "symbol string, since date"
REJECT = "scope string, origin string, delivered_at timestamp_ntz, reason string, record string"


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column names to types."""
    return dict(field.split() for field in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return list(parse_column_types(schema))
