"""Header CSV readers for sales exports and saved forecasts.

Columns are always chosen by header name, never by position, so extra or
reordered columns in a file cannot shift values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# The sales export columns a forecast needs, by their header names.
SALES_CSV_COLUMNS = ("Date", "Dealer_Region", "Company", "Body Style", "Model", "Color", "Price ($)")

FORECAST_COLUMNS = "run_id BIGINT, level STRING, unique_id STRING, ds DATE, yhat DOUBLE"


def clean_column_name(name: str, lower: bool = True) -> str:
    """Trim, lower-case (unless told not to), turn space and '-' into '_', and delete '(', ')' and '$'."""
    out = name.strip().replace(" ", "_").replace("-", "_")
    for ch in "()$":
        out = out.replace(ch, "")
    return out.lower() if lower else out


# A line of whole fields: each has no quote at all, or is quoted from end to end.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WHOLE_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"


def _one_line_each(spark: SparkSession, path: str) -> bool:
    """Whether every record surely lies on one line, so that files can be split; large files are checked by many tasks."""
    line = F.col("value")
    # Blank lines and carriage returns are read differently when files are split.
    doubtful = ~line.rlike(_WHOLE_LINE) | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")
    return spark.read.option("lineSep", "\n").text(path).where(doubtful).isEmpty()


def _read_text_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    # Every column is read as text; types are applied by name afterwards.
    line_breaks = line_breaks and not _one_line_each(spark, path)
    return (spark.read.option("header", "true").option("multiLine", line_breaks).option("escape", '"')
            .option("inferSchema", "false").csv(path))


def read_sales_csv(spark: SparkSession, path: str, columns: Sequence[str] = SALES_CSV_COLUMNS,
                   price_type: str = "decimal(12,2)", line_breaks: bool = True) -> DataFrame:
    """Keep the named sales columns of a header CSV and give them clean lower-case names.

    Texts are kept exactly (the date stays text, for the date parser); the
    price column is typed as a decimal.  Duplicate clean names are refused.
    Large files are split among tasks if every record lies on one line, which a
    first pass finds out.  If a value holds a line break, each file is read by one
    task.  Without ``line_breaks`` files are split unchecked.
    """
    raw = _read_text_csv(spark, path, line_breaks)
    names = [clean_column_name(c) for c in columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after cleaning: {names}")
    cols = []
    for header, name in zip(columns, names):
        c = F.col(f"`{header}`")
        cols.append((c.cast(price_type) if name.startswith("price") else c).alias(name))
    return raw.select(*cols)


def read_saved_forecast(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a saved forecast CSV by header name; a missing path gives no rows and no error.

    ``line_breaks`` is as for :func:`read_sales_csv`.
    """
    try:
        raw = _read_text_csv(spark, path, line_breaks)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], FORECAST_COLUMNS)
        raise
    return raw.select(F.col("run_id").cast("bigint"), F.col("level"), F.col("unique_id"),
                      F.to_date("ds", "yyyy-MM-dd").alias("ds"), F.col("yhat").cast("double"))


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A header CSV as a table: typed by ``schema`` when given, else by inferring types.

    Inference costs an extra pass over the file; give a schema for large inputs.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", "true").csv(path)


def normalize_columns(df: DataFrame, lower: bool = True) -> DataFrame:
    """Rename every column by :func:`clean_column_name` (optionally keeping case); refuse collisions."""
    names = [clean_column_name(c, lower) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after cleaning: {names}")
    return df.toDF(*names)
