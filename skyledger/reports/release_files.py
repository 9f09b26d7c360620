"""Type cast and schema audits for raw, unvalidated release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.catalogue.release_rows import split_lines, parse_typed_release_rows
from skyledger.catalogue.spectra import SPECTRUM_TYPES
from skyledger.functions.casts import is_bigint_sql, is_number_sql
from skyledger.operators.keys import aggregate


def cast_audit(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count missing values, failed casts and successful casts per release and non-string column."""
    columns = [
        name for name, data_type in SPECTRUM_TYPES.items() if data_type != "string"
    ]
    counts = aggregate(
        parse_typed_release_rows(headers, lines),
        ["file_name"],
        n_rows="count(*)",
        **{f"present_{name}": f"count(raw.{name})" for name in columns},
        **{f"converted_{name}": f"count({name})" for name in columns},
    )
    audit_structs = (f"""struct(
            '{name}' AS column_name,
            map_contains_key(positions, '{name}') AS in_header,
            n_rows,
            n_rows - present_{name} AS n_missing,
            present_{name} - converted_{name} AS n_bad,
            converted_{name} AS n_converted)""" for name in columns)
    file_stats = headers.join(counts, "file_name", "left").fillna(0)
    return file_stats.selectExpr(
        "file_name", f"inline(array({', '.join(audit_structs)}))"
    )


def inferred_schemas(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each release's schema as ``types``, a map of column to narrowest compatible type."""
    # posexplode_outer avoids Spark's empty-array check, which would split every line twice more.
    cells = split_lines(lines).selectExpr(
        "file_name", "posexplode_outer(listed) AS (position, cell)"
    )
    # Encode each value's type as a bit flag so that a column's types can be combined with bit_or.
    type_flag_expr = f"""CASE
        WHEN {is_bigint_sql("cell")} THEN 1
        WHEN {is_number_sql("cell")} THEN 2
        WHEN cell RLIKE r'^(?i:true|false)\\z' THEN 4
        ELSE 8
    END"""
    narrowest_type_expr = """CASE
        WHEN kinds = 1 THEN 'bigint'
        WHEN kinds <= 3 THEN 'double'
        WHEN kinds = 4 THEN 'boolean'
    END"""
    column_type_flags = aggregate(
        cells.filter("cell != ''"),
        ["file_name", "position"],
        kinds=f"bit_or({type_flag_expr})",
    )
    inferred_types = aggregate(
        column_type_flags,
        ["file_name"],
        found=f"map_from_entries(collect_list(struct(position, {narrowest_type_expr})))",
    )
    types_expr = (
        "transform_values(positions, (_name, _at) -> coalesce(found[_at], 'string'))"
    )
    return headers.join(inferred_types, "file_name", "left").selectExpr(
        "* EXCEPT (positions, found)", f"{types_expr} AS types"
    )


def schema_drift(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Report schema drift per release and column, relative to the feed's previous release."""
    # Each window partition holds only one row per release of a feed.
    window = Window.partitionBy("source_name").orderBy("major", "minor")
    releases = inferred_schemas(headers, lines).withColumn(
        "before", F.lag("types").over(window)
    )
    column_names_expr = (
        "array_union(map_keys(types), coalesce(map_keys(before), array()))"
    )
    drift_expr = """CASE
        WHEN before IS NULL THEN 'first'
        WHEN before[column_name] IS NULL THEN 'added'
        WHEN types[column_name] IS NULL THEN 'removed'
        WHEN types[column_name] != before[column_name] THEN 'retyped'
        ELSE 'same'
    END"""
    return releases.selectExpr(
        "*", f"explode({column_names_expr}) AS column_name"
    ).selectExpr(
        "source_name",
        "version",
        "column_name",
        "types[column_name] AS inferred_type",
        "before[column_name] AS previous_type",
        f"{drift_expr} AS drift",
    )
