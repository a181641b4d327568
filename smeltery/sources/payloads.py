"""Parse JSON pages from the users API into bronze rows and report on their contents.

Spark parses each page once. A page that fails to parse but starts and ends like an array may just
exceed Spark's parser limits, so it is retried with an exact fallback parser (see ``large_json``).
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType, StructType, VariantType

from smeltery.functions.json_values import (
    json_type,
    preserve_number_format,
    parse_json_array,
    scalar_text,
)
from smeltery.functions.text import null_unless_matches, trim_text
from smeltery.functions.times import iso_text
from smeltery.operators.combine import union_all
from smeltery.schemas import BIGINT, STRING, columns
from smeltery.session import apply_defaults, materialize, repartition_to_cores
from smeltery.sources import large_json
from smeltery.sources.folders import read_all_files
from smeltery.sources.inputs import read_input

# Fields to load. Each may contain any JSON value without affecting the others.
API_USER = columns(
    id=BIGINT,
    name=STRING,
    username=STRING,
    email=STRING,
    address=columns(city=STRING),
    company=columns(name=STRING),
)
TEXT_FIELDS = {
    "name": "name",
    "username": "username",
    "email": "email",
    "city": "address_city",
    "company_name": "company_name",
}
# Default values for missing or invalid user fields.
DEFAULT_ID = 0
DEFAULT_TEXT = ""

HTTP_OK = 200
PAGE_SUFFIX = "json"

_PAGE_COLUMNS = ("payload_id", "fetched_at", "http_status")

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(large_json)


def read_pages(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read pages from the .json files under ``folder`` if given, else from ``user_payloads``."""
    if folder is None:
        return read_input(spark, input_dir, "user_payloads")
    return files_as_pages(read_all_files(spark, folder, PAGE_SUFFIX))


def files_as_pages(files: DataFrame) -> DataFrame:
    """Convert files to pages, using the path hash as ID and modification time as fetch time."""
    return files.select(
        F.xxhash64("path").alias("payload_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class ParsedPages:
    """One record per array element, or one with a null ``element_index`` if a page has none."""

    records: DataFrame

    def elements(self) -> DataFrame:
        """Return the array elements of usable pages, with ``is_object`` and the schema fields."""
        elements_df = self.records.where(F.isnotnull("element_index"))
        return elements_df.drop("fetched_at", "http_status", "is_usable")

    def users(self) -> DataFrame:
        """Return one bronze row per JSON object, filling missing fields with defaults."""
        return self.records.where("is_object").select(
            "payload_id",
            "element_index",
            F.coalesce("id", F.lit(DEFAULT_ID)).alias("id"),
            *(
                F.coalesce(field, F.lit(DEFAULT_TEXT)).alias(name)
                for name, field in TEXT_FIELDS.items()
            ),
            iso_text("fetched_at").alias("ingested_at"),
        )

    def rejected_pages(self) -> DataFrame:
        """Return rejected pages, labeled as ``failed`` fetches or ``unreadable`` payloads."""
        reason = F.when(_is_http_ok(), "unreadable").otherwise("failed")
        return self.records.where(~F.col("is_usable")).select(
            *_PAGE_COLUMNS, reason.alias("problem")
        )

    def load_report(self) -> DataFrame:
        """Report bad pages per fetch run, and missing values that defaults mask downstream."""
        is_user = F.col("is_object")

        def count_defaults(field: str, default: int | str) -> Column:
            return F.count_if(is_user & (F.coalesce(field, F.lit(default)) == default))

        return self.records.groupBy("fetched_at").agg(
            F.count_if(F.zeroifnull("element_index") == 0).alias("pages"),
            F.count_if(~_is_http_ok()).alias("failed_pages"),
            F.count_if(_is_http_ok() & ~F.col("is_usable")).alias("unreadable_pages"),
            F.count_if(is_user).alias("users"),
            F.count_if(F.isnotnull("element_index") & ~is_user).alias(
                "skipped_elements"
            ),
            count_defaults("id", DEFAULT_ID).alias("default_ids"),
            count_defaults("email", DEFAULT_TEXT).alias("default_emails"),
        )


def parse_pages(pages_df: DataFrame, schema: StructType = API_USER) -> ParsedPages:
    """Extract the ``schema`` fields from each array element and materialize them for reuse.

    Nested fields are flattened into columns such as ``address_city``. String fields accept any
    scalar verbatim; integer fields accept a JSON integer or digit string. Other values become null.
    """
    first_pass_df = materialize(parse_with_spark(pages_df, schema), "pages")
    resolved_df = first_pass_df.where(F.isnull("doubtful")).drop("doubtful")
    fallback_df = first_pass_df.where(F.isnotnull("doubtful"))
    if fallback_df.isEmpty():
        return ParsedPages(resolved_df)
    return ParsedPages(
        resolved_df.unionByName(_parse_with_fallback(fallback_df, schema))
    )


def parse_with_spark(pages_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse pages with Spark, keeping text that needs the fallback parser in ``doubtful``."""
    apply_defaults(pages_df.sparkSession)
    payload = F.when(_is_http_ok(), preserve_number_format(F.col("payload")))
    parsed_df = _parse_elements(
        pages_df, parse_json_array(payload, _with_variant_leaves(schema).simpleString())
    )

    def get_scalar(path: tuple[str, ...]) -> tuple[Column, Column]:
        value = reduce(lambda parent, key: parent[key], path, F.col("element"))
        return scalar_text(value), F.schema_of_variant(value) == "STRING"

    return _explode_records(parsed_df, schema, get_scalar, "doubtful")


def detect_schema_drift(pages_df: DataFrame) -> DataFrame:
    """Report the field paths and JSON types in each fetch run, flagging new ones.

    Elements with the same variant schema have the same fields, so only one sample per schema is
    flattened, one nesting level at a time.
    """
    apply_defaults(pages_df.sparkSession)
    schemas_df = (
        _parse_elements(
            pages_df.where(_is_http_ok()), parse_json_array(F.col("payload"))
        )
        .withColumn("element", F.explode_outer("elements"))
        .groupBy(
            "fetched_at", "doubtful", F.schema_of_variant("element").alias("shape")
        )
        .agg(F.count("*").alias("elements"), F.first("element").alias("value"))
    )
    schemas_df = materialize(schemas_df, "json-shapes")
    objects_df = schemas_df.where(F.col("shape").startswith("OBJECT")).withColumns(
        {"shape": F.sha1("shape"), "field_path": F.lit(None).cast("string")}
    )
    level_dfs = []
    while not level_dfs or not objects_df.isEmpty():
        members_df = objects_df.select(
            "*",
            F.explode(F.col("value").cast("map<string, variant>")).alias(
                "key", "member"
            ),
        )
        fields_df = members_df.select(
            "fetched_at",
            "shape",
            "elements",
            F.concat_ws(".", "field_path", "key").alias("field_path"),
            json_type(F.col("member")).alias("json_type"),
            F.col("member").alias("value"),
        )
        level_dfs.append(materialize(fields_df, "json-fields"))
        objects_df = level_dfs[-1].where(F.col("json_type") == "object")

    # Keys containing dots can produce the same path twice in one element, so deduplicate.
    fields_df = union_all(level_dfs).drop("value").distinct().drop("shape")
    if not (fallback_df := schemas_df.where(F.isnotnull("doubtful"))).isEmpty():
        fields_df = fields_df.unionByName(_extract_fields_with_fallback(fallback_df))
    first_seen_at = F.min("fetched_at").over(
        Window.partitionBy("field_path", "json_type")
    )
    return (
        fields_df.groupBy("fetched_at", "field_path", "json_type")
        .agg(F.sum("elements").alias("occurrences"))
        .withColumn("is_new", F.col("fetched_at") == first_seen_at)
    )


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def _parse_elements(pages_df: DataFrame, elements: Column) -> DataFrame:
    """Return pages with parsed ``elements``, or their text if they need the fallback parser."""
    text = trim_text("payload")
    needs_fallback = (
        _is_http_ok() & F.isnull("elements") & text.startswith("[") & text.endswith("]")
    )
    parsed_df = repartition_to_cores(pages_df).withColumn("elements", elements)
    return parsed_df.select(
        *_PAGE_COLUMNS, "elements", F.when(needs_fallback, text).alias("doubtful")
    )


def _iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name), field.dataType


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return columns(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    return VariantType()


def _explode_records(
    parsed_df: DataFrame,
    schema: StructType,
    get_scalar: Callable[[tuple], tuple],
    *passthrough_cols: str,
) -> DataFrame:
    """Explode ``elements``. ``get_scalar`` maps a field path to ``(text, is_string)`` columns."""

    def cast_field(path: tuple[str, ...], data_type: DataType) -> Column:
        text, is_string = get_scalar(path)
        if isinstance(data_type, IntegralType):
            text = F.when(
                ~(is_string & text.startswith("-")), null_unless_matches(text, r"-?\d+")
            )
        return text.try_cast(data_type).alias("_".join(path))

    flagged_df = parsed_df.withColumn("is_usable", F.isnotnull("elements"))
    exploded_elements = F.posexplode_outer("elements").alias("element_index", "element")
    return flagged_df.select("*", exploded_elements).select(
        *_PAGE_COLUMNS,
        "is_usable",
        "element_index",
        F.isnotnull("element").alias("is_object"),
        *(cast_field(*leaf) for leaf in _iter_leaf_fields(schema)),
        *passthrough_cols,
    )


def _extract_with_fallback_parser(
    extract: Callable[[list], list], result_type: str
) -> Column:
    """Reparse ``doubtful`` and apply ``extract`` to its elements; return null if parsing fails."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def parse_and_extract(payloads: pa.Array) -> pa.Array:
        arrays = (large_json.read_array(payload.as_py()) for payload in payloads)
        return pa.array(
            [None if array is None else extract(array) for array in arrays], arrow_type
        )

    return parse_and_extract(F.make_valid_utf8("doubtful"))


def _parse_with_fallback(fallback_df: DataFrame, schema: StructType) -> DataFrame:
    paths = [path for path, _ in _iter_leaf_fields(schema)]

    def extract_scalars(elements: list) -> list:
        return [
            (
                [large_json.get_scalar_at_path(element, path) for path in paths]
                if isinstance(element, dict)
                else None
            )
            for element in elements
        ]

    def get_scalar(path: tuple[str, ...]) -> tuple[Column, Column]:
        scalar = F.col("element")[paths.index(path)]
        return scalar["text"], scalar["is_string"]

    elements = _extract_with_fallback_parser(
        extract_scalars, "array<array<struct<text: string, is_string: boolean>>>"
    )
    return _explode_records(
        fallback_df.select(*_PAGE_COLUMNS, elements.alias("elements")),
        schema,
        get_scalar,
    )


def _extract_fields_with_fallback(fallback_df: DataFrame) -> DataFrame:
    def count_fields(elements: list) -> list:
        counts = Counter(
            field
            for element in elements
            for field in large_json.collect_field_types(element)
        )
        return [(*field, count) for field, count in counts.items()]

    result_type = (
        "array<struct<field_path: string, json_type: string, on_page: bigint>>"
    )
    fields_df = fallback_df.withColumn(
        "fields", _extract_with_fallback_parser(count_fields, result_type)
    )
    return fields_df.select("fetched_at", "elements", F.inline("fields")).select(
        "fetched_at",
        "field_path",
        "json_type",
        F.expr("elements * on_page AS elements"),
    )
