"""Column names and schemas for every table that the jobs read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from launchcurve.errors import MissingColumnsError

DAYS_PER_WEEK = 7

# Chart column -> source field in a feed's list entry.
FEED_FIELDS = {
    "movie_nm": "movieNm",
    "open_dt": "openDt",
    "audi_cnt": "audiCnt",
    "audi_acc": "audiAcc",
    "scrn_cnt": "scrnCnt",
    "show_cnt": "showCnt",
    "chart_rank": "rank",
    "rank_inten": "rankInten",
    "movie_cd": "movieCd",
}
MEASURES = ("audi_cnt", "audi_acc", "scrn_cnt", "show_cnt", "chart_rank", "rank_inten")

# First-week column suffix (e.g. ``rank`` in ``day3_rank``) -> source chart measure.
DAILY_MEASURES = {
    "audience": "audi_cnt",
    "scrn_cnt": "scrn_cnt",
    "show_cnt": "show_cnt",
    "rank": "chart_rank",
    "rank_inten": "rank_inten",
}

# Feature -> the daily measure that it averages.
MEAN_FEATURES = {
    "avg_screen_count": "scrn_cnt",
    "avg_show_count": "show_cnt",
    "avg_rank": "rank",
    "rank_trend": "rank_inten",
}
DERIVED_FEATURES = (
    "week1_total",
    *MEAN_FEATURES,
    "day_over_day_ratio",
    "weekend_ratio",
)
FILM_IDENTITY_COLUMNS = ("movie_cd", "movie_nm", "open_dt")
TARGET = "target_audience"

# Tensor names for a hidden layer. The output layer has only weight and bias.
HIDDEN_TENSORS = ("weight", "bias", "bn_weight", "bn_bias", "bn_mean", "bn_var")


def daily_columns(measure: str, n_days: int = DAYS_PER_WEEK) -> list[str]:
    return [f"day{day}_{measure}" for day in range(1, n_days + 1)]


def first_week_columns(n_days: int = DAYS_PER_WEEK) -> list[str]:
    day_columns = [
        f"day{day}_{measure}"
        for day in range(1, n_days + 1)
        for measure in DAILY_MEASURES
    ]
    return [*FILM_IDENTITY_COLUMNS, *day_columns, "open_year", "open_month", TARGET]


def feature_names(n_days: int = DAYS_PER_WEEK) -> list[str]:
    """Return the model's input feature names. Scalers and weights depend on this order."""
    return [
        *daily_columns("audience", n_days),
        "open_year",
        "open_month",
        *DERIVED_FEATURES,
    ]


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns if any required column is absent."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


FEATURES = tuple(feature_names())
REQUEST_DAY_COLUMNS = tuple(f"day{day}" for day in range(1, DAYS_PER_WEEK + 1))

# First-week or feature table column -> its alias in tables that use the feed's field names.
FEED_COLUMN_ALIASES = {name: FEED_FIELDS[name] for name in FILM_IDENTITY_COLUMNS} | {
    column: feed_alias
    for measure in ("scrn_cnt", "show_cnt", "rank_inten")
    for column, feed_alias in zip(
        daily_columns(measure), daily_columns(FEED_FIELDS[measure])
    )
}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_MOMENT = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


HYPERPARAMETERS = _struct(
    learning_rate=_DOUBLE,
    num_layers=_INT,
    hidden_units=_INT,
    dropout_rate=_DOUBLE,
    batch_size=_INT,
)
HYPERPARAMETER_NAMES = tuple(HYPERPARAMETERS.names)
HYPERPARAMETER_TYPES = {
    field.name: field.dataType.simpleString() for field in HYPERPARAMETERS
}
VALIDATION_METRICS = ("val_mae", "val_mape", "val_r2")

MARKETS = _struct(
    market_id=_LONG, market_name=_TEXT, collect_start=_DATE, collect_end=_DATE
)
DAILY_CHART = _struct(
    line_no=_LONG,
    market_id=_LONG,
    chart_date=_TEXT,
    **dict.fromkeys(FEED_FIELDS, _TEXT),
)
CHART_PROVENANCE = _struct(
    response_id=_LONG,
    list_pos=_INT,
    run_date=_DATE,
    is_streamed=BooleanType(),
    source_file=_TEXT,
    record_no=_LONG,
)
CHART_RESPONSES = _struct(
    response_id=_LONG,
    market_id=_LONG,
    chart_date=_TEXT,
    fetched_at=_MOMENT,
    attempt=_INT,
    http_status=_INT,
    body=_TEXT,
)
FIRST_WEEKS = _struct(
    **dict.fromkeys(first_week_columns(), _LONG)
    | dict.fromkeys(FILM_IDENTITY_COLUMNS, _TEXT)
    | {"open_year": _INT, "open_month": _INT}
)
FILM_FEATURES = _struct(
    **dict.fromkeys(FILM_IDENTITY_COLUMNS, _TEXT),
    **dict.fromkeys(daily_columns("audience"), _LONG),
    open_year=_INT,
    open_month=_INT,
    week1_total=_LONG,
    **dict.fromkeys(DERIVED_FEATURES[1:], _DOUBLE),
    target_audience=_LONG,
)
FORECAST_REQUESTS = _struct(
    request_id=_LONG,
    requested_at=_MOMENT,
    model_id=_LONG,
    **dict.fromkeys(REQUEST_DAY_COLUMNS, _LONG),
    open_date=_TEXT,
    avg_screen=_DOUBLE,
    avg_show=_DOUBLE,
    avg_rank=_DOUBLE,
    rank_trend=_DOUBLE,
)
MODEL_CONFIGS = _struct(
    model_id=_LONG,
    saved_at=_MOMENT,
    feature_mean=ArrayType(_DOUBLE),
    feature_std=ArrayType(_DOUBLE),
    best_hyperparameters=HYPERPARAMETERS,
    test_performance=_struct(mae=_DOUBLE, mape=_DOUBLE, r2=_DOUBLE),
)
MODEL_WEIGHTS = _struct(
    model_id=_LONG,
    layer=_INT,
    tensor=_TEXT,
    shape=ArrayType(_INT),
    vals=ArrayType(FloatType()),
)
SEARCH_SPACE = _struct(param_name=_TEXT, pool_pos=_INT, param_value=_DOUBLE)
TRIAL_LOG = _struct(
    trial_id=_LONG,
    search_id=_LONG,
    stage=_INT,
    trial=_INT,
    **{field.name: field.dataType for field in HYPERPARAMETERS},
    **dict.fromkeys(VALIDATION_METRICS, _DOUBLE),
    time_seconds=_DOUBLE,
)
EPOCH_LOSSES = _struct(trial_id=_LONG, epoch=_INT, train_loss=_DOUBLE, val_loss=_DOUBLE)
HOLDOUT_SCORES = _struct(
    trial_id=_LONG, split_name=_TEXT, movie_cd=_TEXT, actual=_LONG, pred_log=_DOUBLE
)
