"""Raw shop exports: where they live, what the models consume, how to read them.

An export is one table written by the shop's nightly export: a Parquet file or
folder (the default) or a CSV file or folder with a header, named after the
export. Columns bind by name; extra columns are kept when staging and ignored
by the models.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staging table name -> export name. The staging names are the ones the
# warehouse uses; the exports are named by the shop's export job.
EXPORT_OF_STAGING: dict[str, str] = {
    "users": "shop_users",
    "products": "shop_products",
    "distribution_centers": "distribution_centers",
    "orders": "shop_orders",
    "order_items": "order_items",
    "inventory_items": "inventory_items",
    "events": "web_events",
}


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def schema_of(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE"`` with the few types the exports use."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# The columns each model consumes and the types they are strictly cast to.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": schema_of(
        "id BIGINT, first_name STRING, last_name STRING, email STRING, age INT, gender STRING, "
        "city STRING, state STRING, country STRING, traffic_source STRING, created_at TIMESTAMP_NTZ"
    ),
    "products": schema_of(
        "id BIGINT, name STRING, category STRING, brand STRING, department STRING, "
        "retail_price DOUBLE, cost DOUBLE, distribution_center_id BIGINT"
    ),
    "distribution_centers": schema_of("id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE"),
    "orders": schema_of(
        "order_id BIGINT, user_id BIGINT, status STRING, created_at TIMESTAMP_NTZ, num_of_item BIGINT"
    ),
    "order_items": schema_of(
        "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, inventory_item_id BIGINT, "
        "status STRING, created_at TIMESTAMP_NTZ, sale_price DOUBLE"
    ),
}


def export_path(export_dir: str, export: str, fmt: str = "parquet") -> str:
    return f"{export_dir.rstrip('/')}/{export}.{fmt}"


# Spark maps a field equal to its NULL marker (by default the empty string) to
# NULL, which would also turn quoted empty fields into NULL. A marker that no
# field contains leaves only unquoted empty fields as NULL.
_NO_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read a CSV export with a header, every column as text.

    Doubled quotes and quoted newlines are read as values. An unquoted empty
    field is NULL and a quoted empty field (``""``) is an empty string, so
    blank and missing values stay apart as they were exported. A row with the wrong
    number of fields, or a file whose columns come in another order than those of the
    first, fails the job when the rows are written. ``multiline``
    keeps quoted newlines intact but stops Spark from splitting one file across
    tasks; turn it off for large files without quoted newlines, or export a
    folder of files.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .csv(path)
    )


def read_export(
    spark: SparkSession, export_dir: str, export: str, fmt: str = "parquet", csv_multiline: bool = True
) -> DataFrame:
    """Read one export by its name from ``export_dir``; a missing export raises ``AnalysisException``.

    CSV exports without quoted newlines read faster with ``csv_multiline=False``,
    which lets Spark split each file across tasks.
    """
    path = export_path(export_dir, export, fmt)
    if fmt == "csv":
        return read_csv(spark, path, multiline=csv_multiline)
    return spark.read.format(fmt).load(path)


def missing_exports(
    spark: SparkSession, export_dir: str, exports: list[str], fmt: str = "parquet"
) -> list[str]:
    """The exports of ``exports`` that cannot be opened, in the given order."""
    missing = []
    for export in exports:
        try:
            read_export(spark, export_dir, export, fmt)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                missing.append(export)
            else:
                raise
    return missing


def converted(df: DataFrame, name: str, target: T.DataType, strict: bool = True) -> Column:
    """Column ``name`` of ``df`` as ``target``.

    A value that does not convert, or a whole number with more digits than a
    DOUBLE can hold, fails the job; without ``strict`` it becomes NULL.
    """
    source = df.schema[name].dataType
    col = F.col(name)
    cast = (lambda c, to: c.cast(to)) if strict else (lambda c, to: c.try_cast(to))
    if source == target:
        return col
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.StringType):
        # Text with a UTC offset is moved to UTC; text without one is taken as is.
        session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        as_utc = F.to_utc_timestamp(cast(col, "timestamp"), session_zone).cast("timestamp_ntz")
        has_offset = col.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
        return F.when(has_offset, as_utc).otherwise(cast(col, "timestamp_ntz"))
    if isinstance(target, T.IntegralType) and isinstance(source, (T.FloatType, T.DoubleType)):
        # A fractional value rounds half to even rather than truncating.
        return cast(F.bround(col, 0), target)
    if isinstance(target, T.IntegralType) and isinstance(source, T.StringType):
        return cast(F.round(cast(col, "decimal(38,9)"), 0), target)
    if isinstance(target, T.DoubleType) and isinstance(source, T.LongType):
        as_double = col.cast(target)
        refused = F.raise_error(F.concat(F.lit(f"{name} has more digits than a DOUBLE holds: "), col.cast("string")))
        return F.when(as_double.try_cast(source).eqNullSafe(col), as_double).otherwise(
            refused.cast(target) if strict else F.lit(None)
        )
    return cast(col, target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them strictly.

    With ANSI mode (Spark's default) a value that cannot be converted fails the
    job instead of becoming NULL. A missing column raises ``AnalysisException``.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise AnalysisException(f"missing columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            f.name if types[f.name] == f.dataType else converted(df, f.name, f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )



@dataclass
class Exports:
    """The raw exports of one export folder, read lazily.

    ``raw(name)`` gives an export as it was written (all columns);
    ``typed(name)`` gives the consumed columns, strictly cast, for the models.
    Names are the staging names (``users``, ``orders`` and so on).
    """

    spark: SparkSession
    export_dir: str
    fmt: str = "parquet"
    csv_multiline: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in EXPORT_OF_STAGING:
            raise ValueError(f"unknown table name: {name!r}")
        if name not in self._cache:
            self._cache[name] = read_export(
                self.spark, self.export_dir, EXPORT_OF_STAGING[name], self.fmt, self.csv_multiline
            )
        return self._cache[name]

    def typed(self, name: str) -> DataFrame:
        return conform(self.raw(name), RAW_SCHEMAS[name])

    def row_count(self, name: str) -> int:
        """Rows of an export; for Parquet this reads only file footers."""
        return self.raw(name).count()
