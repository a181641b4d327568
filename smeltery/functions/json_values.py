"""Parse JSON with dynamically typed fields using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches through the next number that a variant would serialize differently from its source text:
# one with a fraction or an exponent, negative zero, or an integer of more than 38 digits.
_REFORMATTED_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,37}+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# A much cheaper prefilter that matches any text containing such a number as a field value.
_REFORMATTED_FIELD_PREFILTER = r":\s*+(?:-0|-?\d++[.eE]|-?\d{39})"


def parse_json_array(text: Column, element_type: str = "variant") -> Column:
    """Parse a complete, valid JSON array, returning null for any other input.

    Elements or nested values that cannot be cast to ``element_type`` become null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an outer array with its own hash appended as a sentinel. The input is valid only if the
    sentinel is parsed as the second and last element.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def validate_and_unwrap(outer_array: Column) -> Column:
        is_fully_parsed = (
            F.try_variant_get(outer_array, "$[1]", "bigint") == sentinel
        ) & F.isnull(F.try_variant_get(outer_array, "$[2]", "variant"))
        return F.when(
            is_fully_parsed,
            F.try_variant_get(outer_array, "$[0]", f"array<{element_type}>"),
        )

    # Bind the result to a lambda variable so the text is parsed once regardless of plan rewrites.
    return F.transform(F.array(F.try_parse_json(wrapped_json)), validate_and_unwrap)[0]


def preserve_number_format(text: Column) -> Column:
    """Quote JSON numbers such as ``1.50`` or ``1e3`` so that parsing preserves their format."""
    quoted = F.regexp_replace(text, _REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    return F.when(text.rlike(_REFORMATTED_FIELD_PREFILTER), quoted).otherwise(text)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null if the value is missing.

    The name is ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``.
    """
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.isNotNull(), "number")
    )


def scalar_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string. Return null for any other type."""
    return F.when(~F.schema_of_variant(value).contains("<"), value.cast("string"))
