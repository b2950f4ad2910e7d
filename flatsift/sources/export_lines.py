"""Parse the scraper's JSON Lines export, which has one nested object per line."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from flatsift.distributed.columns import with_columns_once
from flatsift.schemas import RAW_COLUMNS

STATUS_OK = "ok"

_DATA_FIELDS = (
    "title",
    "description",
    "arrangement",
    "offerType",
    "type",
    "priceTotal",
    "priceCurrency",
    "livingArea",
    "url",
    "address",
    "city",
    "district",
)
ADVERT_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("createdAt", StringType())
    .add(
        "data",
        StructType(
            [StructField(field_name, StringType()) for field_name in _DATA_FIELDS]
        ),
    )
    .add(
        "googleGeometry",
        StructType().add(
            "location", StructType().add("coordinates", ArrayType(StringType()))
        ),
    )
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 captures everything before the next number outside a string; group 2 captures the number.
_UNQUOTED_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches a JSON string, structural character or other literal, including leading whitespace.
_JSON_TOKEN_PATTERN = r'\s*+(?:"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++)'


def flatten_export_lines(lines: DataFrame) -> DataFrame:
    """Add a parse `status` and the raw listing columns, which are null unless the status is "ok".

    The status is "malformed" if `payload` is not exactly one JSON object, and "no_id" if it has no id.
    """
    payload = col("payload")
    parsed = with_columns_once(
        lines, {"_advert": when(_is_single_json_object(payload), _parse_json(payload))}
    )
    advert = col("_advert")
    has_id = advert["id"] != ""
    status = (
        when(advert.isNull(), "malformed").when(has_id, STATUS_OK).otherwise("no_id")
    )
    parsed_fields = dict(_flatten_fields(advert, ADVERT_SCHEMA))

    # Spark also reformats objects and arrays found where a scalar is expected. For these rare lines, parse again
    # with closing bracket positions added to find each value's last token and recover its original text.
    may_be_nested = exists(
        array(*parsed_fields.values()),
        lambda value: substring(value, 1, 1).isin("{", "["),
    )
    tokens = col("_tokens")
    parsed = with_columns_once(
        parsed,
        {
            "_tokens": when(
                may_be_nested, regexp_extract_all(payload, lit(_JSON_TOKEN_PATTERN), 0)
            )
        },
    )
    parsed = with_columns_once(
        parsed, {"_numbered": _parse_json(_add_closing_bracket_positions(tokens))}
    )
    annotated_fields = dict(_flatten_fields(col("_numbered"), ADVERT_SCHEMA))

    def restore_source_text(value: Column, annotated_value: Column) -> Column:
        end = regexp_extract(annotated_value, r'"(\d++)".\z', 1).try_cast("int")
        length = regexp_count(value, lit(_JSON_TOKEN_PATTERN))
        source_text = regexp_replace(
            array_join(F.slice(tokens, end - length + 1, length), ""), r"\A\s++", ""
        )
        return when(value != annotated_value, source_text).otherwise(value)

    values, annotated_values = (
        array(*[fields[name] for name in RAW_COLUMNS])
        for fields in (parsed_fields, annotated_fields)
    )
    parsed = with_columns_once(
        parsed,
        {
            "_sources": when(
                tokens.isNotNull(),
                zip_with(values, annotated_values, restore_source_text),
            )
        },
    )
    listing_columns = [
        when(has_id, coalesce(get("_sources", index), parsed_fields[name])).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return parsed.select(*lines.columns, status.alias("status"), *listing_columns)


def _parse_json(line: Column) -> Column:
    """Parse a JSON line, quoting numbers first so Spark does not reformat them (e.g. 15.120000 to 15.12)."""
    return from_json(
        regexp_replace(line, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'), ADVERT_SCHEMA
    )


def _add_closing_bracket_positions(tokens: Column) -> Column:
    """Rebuild the line, appending to each object and array the 1-based position of its closing bracket in `tokens`."""

    def annotate_token(token: Column, index: Column) -> Column:
        separator = when(
            right(get(tokens, index - 1), lit(1)).isin("{", "["), ""
        ).otherwise(",")
        key_prefix = when(token.endswith("}"), '"":').when(token.endswith("]"), "")
        return coalesce(
            concat(separator, key_prefix, (index + 1).cast("string"), token), token
        )

    return array_join(transform(tokens, annotate_token), "")


def _is_single_json_object(payload: Column) -> Column:
    """Check that `payload` is exactly one JSON object.

    Spark ignores anything after the first value, so wrap the payload in an array with a trailing sentinel
    and check that the sentinel is the second element.
    """
    sentinel = uuid4().hex
    wrapped_payload = concat(lit("["), payload, lit(f',{{"end_mark":"{sentinel}"}}]'))
    end_marks = from_json(
        wrapped_payload, "array<struct<end_mark:string>>", _STRICT_JSON_OPTIONS
    )["end_mark"]
    return payload.rlike(r"\A\s*+\{") & (get(end_marks, 1) == sentinel)


def _flatten_fields(
    value: Column, data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, Column]]:
    """Yield (lowercase path, column) for each leaf field. The schema's only array is a coordinate pair."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_fields(
                value[field.name], field.dataType, (*path, field.name)
            )
    elif isinstance(data_type, ArrayType):
        for index in (0, 1):
            yield from _flatten_fields(
                get(value, index), data_type.elementType, (*path, str(index))
            )
    else:
        yield "_".join(path).lower(), value
