"""Parse CSV input stored as a table of raw lines, where each file has its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from comptoir.functions.fields import split_fields
from comptoir.model import Table
from comptoir.operators.constraints import cast_columns
from comptoir.operators.joins import join_lookup


def read_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse raw lines into one row per record of ``table``, including invalid records.

    Each row has the columns of ``lines``, the table's typed columns, ``bad_columns`` and
    ``defaulted_columns``. Headers are reduced to column positions and joined to each line, so
    lines never need to be grouped by file, regardless of file size.
    """
    table_lines = lines.filter(col("entity") == table.name)
    fields = split_fields(col("raw_line"))
    positions = (
        table_lines.filter("line_no = 1")
        .select("id_file", fields.alias("header"))
        .selectExpr(
            "id_file",
            *(f"int(array_position(header, '{c}')) AS at_{c}" for c in table.columns),
        )
    )
    records = join_lookup(
        table_lines.filter("line_no > 1 AND raw_line != ''"),
        positions,
        "id_file",
        "left",
    )

    def build_field_expr(column: str) -> str:
        value_expr = f"nullif(get(fields, at_{column} - 1), '')"
        if column in table.defaults:
            return f"if(at_{column} = 0, '{table.defaults[column]}', {value_expr}) AS {column}"
        return f"{value_expr} AS {column}"

    defaulted_exprs = [
        f"if(at_{column} = 0, '{column}', NULL)" for column in table.defaults
    ]
    # Wrap the split in explode so it runs once per line, not again in every filter on a field.
    raw_records = records.withColumn("fields", explode(array(fields))).selectExpr(
        *lines.columns,
        *map(build_field_expr, table.columns),
        f"concat_ws(',', {', '.join(defaulted_exprs) or 'NULL'}) AS defaulted_columns",
    )
    return cast_columns(raw_records, table)
