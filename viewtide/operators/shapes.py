"""Schema discovery for JSON values with unknown fields, stored as variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps Spark variant type names to JSON types. All other variant types are treated as numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def field_types(df: DataFrame, variant_col: str) -> DataFrame:
    """Replace ``variant_col`` with ``path`` and ``json_type`` columns, returning one row per field.

    Fields nested one object deep are included as 'a.b'. Records that are not objects produce no rows.
    """
    fields_df = _explode_variant(df, variant_col, "field").filter(
        F.col("field_key").isNotNull()
    )
    nested_df = _explode_variant(fields_df, "field_value", "inner")

    # A field with children appears once per child. Infer its type from them, as schema inference would be slow.
    is_first = F.coalesce(F.col("inner_pos") == 0, F.lit(True))
    is_object = F.col("inner_key").isNotNull()
    has_children = F.col("inner_pos").isNotNull()
    outer_type = (
        F.when(is_object, "object")
        .when(has_children, "array")
        .otherwise(_json_type("field_value"))
    )
    outer_field = F.col("field_key"), F.when(is_first, outer_type)
    inner_field = F.concat_ws(".", "field_key", "inner_key"), F.when(
        is_object, _json_type("inner_value")
    )
    stacked_fields = F.stack(F.lit(2), *outer_field, *inner_field).alias(
        "path", "json_type"
    )
    return nested_df.select(*df.drop(variant_col).columns, stacked_fields).filter(
        F.col("json_type").isNotNull()
    )


def _explode_variant(df: DataFrame, variant_col: str, prefix: str) -> DataFrame:
    """Explode a variant into one row per object field or array element, or one row with nulls if it has none."""
    exploded_df = df.sparkSession.tvf.variant_explode_outer(F.col(variant_col).outer())
    return df.lateralJoin(exploded_df).withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in ("pos", "key", "value")}
    )


def _json_type(variant_col: str) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(variant_col), "<", 1)
        ),
        F.lit("number"),
    )
