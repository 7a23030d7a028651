"""Tables with declared schemas. Paths ending in ``.csv`` are CSV; all others are Parquet, with or without a commit log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchcurve import schemas
from launchcurve.errors import MissingInputError
from launchcurve.sources import csv_files, files
from launchcurve.sources.commits import read_committed
from launchcurve.sources.splits import read_in_splits

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Table:
    """A table definition. Columns listed in ``optional`` are read as null when missing from a file.

    ``aliases`` holds alternative column names accepted in CSV headers. ``is_dense`` marks a table with
    a high row count relative to its file size, which is therefore read in small input splits.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict, compare=False)
    is_dense: bool = False

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]

    def location(self, base_dir: str, table_format: str = "parquet") -> str:
        """Return this table's path under ``base_dir``."""
        return table_location(base_dir, self.name, table_format)

    def load(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read this table from its default path under ``base_dir``."""
        return self.read(spark, self.location(base_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read with the declared schema; raise if the table or any required column is missing."""
        if is_csv(path):
            return self.read_csv(spark, path)
        committed_df = read_committed(spark, path)
        columns = (
            _parquet_columns(spark, path)
            if committed_df is None
            else committed_df.columns
        )
        schemas.require_columns(columns, self.required, f"table {self.name} at {path}")
        if committed_df is None and self.is_dense:
            return read_in_splits(spark, path, self.schema)
        if committed_df is None:
            return spark.read.schema(self.schema).parquet(path)
        return committed_df.withColumns(
            {name: F.lit(None) for name in self.optional if name not in columns}
        ).to(self.schema)

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Like ``read``, for CSV files with any extension. Each file is read once, and its header is validated."""
        files.require_exists(spark, path)
        csv_files.read_first_header(spark, path)
        chunks = csv_files.read_chunks(spark, path)
        return csv_files.parse_and_validate_rows(
            chunks,
            self.schema,
            self.required,
            self.aliases,
            _STRING_KEY_COLUMNS.get(self.name),
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from a landing directory as they arrive. Also accepts a single file."""
        files.require_exists(spark, path)
        if files.is_file(spark, path):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
            path = files.join(
                files.glob_escape(parent_dir), "{" + files.glob_escape(file_name) + "}"
            )
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        # The default maxFileAge would skip files more than a week older than the newest one.
        return (
            spark.readStream.schema(self.schema)
            .options(**rate_limit_options, maxFileAge="36500d")
            .parquet(path)
        )


MARKETS = Table("markets", schemas.MARKETS, optional=("market_name",))
DAILY_CHART = Table("daily_chart", schemas.DAILY_CHART, is_dense=True)
CHART_RESPONSES = Table("chart_responses", schemas.CHART_RESPONSES)
FIRST_WEEKS = Table(
    "first_weeks", schemas.FIRST_WEEKS, aliases=schemas.FEED_COLUMN_ALIASES
)
FILM_FEATURES = Table(
    "film_features", schemas.FILM_FEATURES, aliases=schemas.FEED_COLUMN_ALIASES
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    schemas.FORECAST_REQUESTS,
    optional=("open_date", "avg_screen", "avg_show", "avg_rank", "rank_trend"),
)
MODEL_CONFIGS = Table("model_configs", schemas.MODEL_CONFIGS)
MODEL_WEIGHTS = Table("model_weights", schemas.MODEL_WEIGHTS)
SEARCH_SPACE = Table("search_space", schemas.SEARCH_SPACE)
TRIAL_LOG = Table("trial_log", schemas.TRIAL_LOG)
STAGE_LOG = Table("stage_log", schemas.TRIAL_LOG[1:])
EPOCH_LOSSES = Table("epoch_losses", schemas.EPOCH_LOSSES)
HOLDOUT_SCORES = Table("holdout_scores", schemas.HOLDOUT_SCORES)

_STRING_KEY_COLUMNS = {FIRST_WEEKS.name: "movie_cd", FILM_FEATURES.name: "movie_cd"}


def table_location(base_dir: str, name: str, table_format: str = "parquet") -> str:
    if table_format not in FORMATS:
        raise ValueError(f"table format must be one of {FORMATS}, not {table_format!r}")
    return files.join(base_dir, f"{name}.{table_format}")


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def detect_film_table(spark: SparkSession, path: str, as_csv: bool = False) -> Table:
    """Detect whether a path holds a feature table or a first-week table from one file's footer or header."""
    files.require_exists(spark, path)
    if as_csv or is_csv(path):
        columns = csv_files.read_first_header(spark, path)
    else:
        committed_df = read_committed(spark, path)
        columns = (
            _parquet_columns(spark, path)
            if committed_df is None
            else committed_df.columns
        )
    return (
        FILM_FEATURES if set(schemas.DERIVED_FEATURES) & set(columns) else FIRST_WEEKS
    )


def save_table(
    df: DataFrame,
    base_dir: str,
    name: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Overwrite one table under ``base_dir`` and return its path. The rest of the directory is unchanged."""
    path = table_location(base_dir, name, table_format)
    _build_writer(df, table_format).save(path, partitionBy=list(partition_by))
    return path


def save_and_reload_table(
    df: DataFrame,
    base_dir: str,
    name: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``save_table``, but read the table back and return it. This triggers a file listing."""
    spark = df.sparkSession
    path = save_table(df, base_dir, name, table_format, partition_by)
    if is_csv(path):
        return csv_files.parse_typed_rows(
            csv_files.read_chunks(spark, path),
            df.schema,
            key=_STRING_KEY_COLUMNS.get(name),
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partition(
    df: DataFrame,
    base_dir: str,
    name: str,
    column: str,
    value: int,
    table_format: str = "parquet",
) -> None:
    """Overwrite the ``column=value`` partition, even if ``df`` is empty. Other partitions are unchanged."""
    partition_path = files.join(
        table_location(base_dir, name, table_format), f"{column}={value}"
    )
    _build_writer(df.drop(column), table_format).save(partition_path)


def _parquet_columns(spark: SparkSession, path: str) -> list[str]:
    files.require_exists(spark, path)
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"there is no table in {path}") from error
        raise


def _build_writer(df: DataFrame, table_format: str) -> DataFrameWriter:
    return (
        csv_files.build_writer(df)
        if table_format == "csv"
        else df.write.format(table_format)
    ).mode("overwrite")
