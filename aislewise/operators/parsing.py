"""Parse the raw ``line_text`` of landing files into typed rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from aislewise.algorithms.joins import union_all
from aislewise.algorithms.sizing import repartition_small_input
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.csv_fields import (
    VALUE_FORMATS,
    field_text,
    parse_value,
    split_fields,
)
from aislewise.operators.constraints import first_matching_condition
from aislewise.schemas import DOUBLE, INT, LANDING_SCHEMAS


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a typed ``record``, reporting errors in ``reason`` and ``column_name``.

    On a ``quoting`` or ``field_count`` error, all record fields are null. On a ``bad_value`` error,
    only the unparseable fields are set to null, and ``column_name`` identifies the first one.
    """
    raw_values = {
        field.name: F.col(f"_text_{position}") for position, field in enumerate(schema)
    }
    record = F.struct(
        *(
            parse_value(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    bad_value_conditions = {
        field.name: raw_values[field.name].isNotNull()
        & F.col("record")[field.name].isNull()
        for field in schema
        if field.dataType in VALUE_FORMATS
    }
    error_conditions = {
        "quoting": F.col("_split").isNull(),
        "field_count": F.col("_fields").isNull(),
        "bad_value": F.col("column_name").isNotNull(),
    }
    return (
        lines.withColumn("_split", _split_once())
        .withColumn("_fields", F.when(F.size("_split") == len(schema), F.col("_split")))
        .withColumns(
            {
                f"_text_{position}": field_text(F.col("_fields")[position])
                for position in range(len(schema))
            }
        )
        .withColumn("record", record)
        .withColumn("column_name", first_matching_condition(bad_value_conditions))
        .select(
            *lines.columns,
            "record",
            first_matching_condition(error_conditions).alias("reason"),
            "column_name",
        )
    )


def parse_keeping_faults(lines: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``parse_lines``, retaining ``line_text`` only for malformed lines."""
    return parse_lines(lines, schema).withColumn("line_text", malformed_line_text())


def _split_once() -> Column:
    # Wrapping the split in a generator stops the optimizer from inlining it into every filter on a field.
    return F.explode(F.array(split_fields(F.col("line_text"))))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed.filter(F.col("reason").isNull()).select("record.*")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with parse errors."""
    return parsed.filter(F.col("reason").isNotNull()).drop("record")


def malformed_line_text() -> Column:
    """Return the raw text of a parsed line if it is malformed, otherwise null."""
    return F.when(F.col("reason").isNotNull(), F.col("line_text"))


def rescue_records(parsed: DataFrame) -> DataFrame:
    """Return the parseable fields of every line, with the raw text of malformed lines in ``rescued_line``."""
    return parsed.select("record.*", malformed_line_text().alias("rescued_line"))


def get_archived_data_lines(archive: DataFrame, *datasets: str) -> DataFrame:
    """Return the archived landing lines for ``datasets``, excluding headers and empty lines."""
    return archive.filter(
        F.col("dataset").isin(*datasets)
        & (F.col("line_no") != 1)
        & (F.col("line_text") != "")
    )


def find_archived_rejects(
    archive: DataFrame, schemas: Mapping[str, StructType] = LANDING_SCHEMAS
) -> DataFrame:
    """Return the archived lines that a load would reject, with the rejection reason."""
    malformed_lines = union_all(
        get_malformed_lines(
            parse_lines(get_archived_data_lines(archive, dataset), schema)
        )
        for dataset, schema in schemas.items()
    )
    return malformed_lines.select(
        "line_id",
        "dataset",
        "file_name",
        "line_no",
        "reason",
        "column_name",
        "line_text",
    )


def infer_column_types(
    lines: DataFrame,
    schemas: Mapping[str, StructType] = LANDING_SCHEMAS,
    min_match_ratio: float = 0.99,
) -> DataFrame:
    """Count each column's parseable values per type and infer the narrowest type that meets ``min_match_ratio``.

    ``lines`` holds data lines with their ``dataset``. Only the column names of ``schemas`` are used. Numbers
    with a leading zero are treated as strings, so card digits are not inferred as integers.
    """
    columns_by_dataset = F.create_map(
        *(
            F.lit(item)
            for dataset, schema in schemas.items()
            for item in (dataset, schema.names)
        )
    )
    field_values = (
        repartition_small_input(lines.select("dataset", "line_text"))
        .select("dataset", _split_once().alias("fields"))
        .filter(F.size("fields") == F.size(columns_by_dataset[F.col("dataset")]))
        .select("dataset", F.posexplode("fields").alias("position", "field"))
        .select("dataset", "position", field_text(F.col("field")).alias("text"))
    )

    def count_parseable(data_type: DataType) -> Column:
        text = F.col("text")
        is_candidate = (
            ~text.rlike(r"\A-?0\d") if data_type in (INT, DOUBLE) else F.lit(True)
        )
        return F.count(F.when(is_candidate, parse_value(text, data_type)))

    candidate_types = {
        data_type.simpleString(): data_type for data_type in VALUE_FORMATS
    }
    count_exprs = {"filled": F.count("text")} | {
        f"{name}_values": count_parseable(data_type)
        for name, data_type in candidate_types.items()
    }
    type_counts = field_values.groupBy("dataset", "position").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    declared_columns = (
        lines.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(columns_by_dataset).alias("dataset", "names"))
        .select("dataset", F.posexplode("names").alias("position", "column_name"))
    )
    type_conditions = {
        name: F.try_divide(f"{name}_values", "filled") >= min_match_ratio
        for name in candidate_types
    }
    return (
        union_all([type_counts, declared_columns])
        .groupBy("dataset", "position")
        .agg(
            F.max("column_name").alias("column_name"),
            *(sum_or_zero(name).alias(name) for name in count_exprs),
        )
        .withColumn(
            "inferred_type",
            F.coalesce(first_matching_condition(type_conditions), F.lit("string")),
        )
    )


def build_inferred_schema(column_types: DataFrame, dataset: str) -> StructType:
    """Build a dataset's schema from the output of ``infer_column_types``, which has one row per column."""
    columns = sorted(
        column_types.filter(F.col("dataset") == dataset).collect(),
        key=lambda column: column.position,
    )
    return StructType.fromDDL(
        ", ".join(
            f"`{column.column_name}` {column.inferred_type}" for column in columns
        )
    )
