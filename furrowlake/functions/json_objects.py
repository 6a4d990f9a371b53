"""Strict field-by-field parsing of JSON objects in the JVM.

Spark's JSON reader accepts single quotes and trailing content, explodes a top-level array into multiple rows, drops
fields that are not in the schema, and parses fractional numbers as doubles. Bronze tables need one row per line with
every field preserved exactly. So before a document is parsed, each string ``"abc"`` is tagged as ``":abc"`` and each
number ``1.10`` as ``"1.10:"``. The parser then sees only strings, which preserve the original text and JSON type.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    replace,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)

from furrowlake.functions.casts import finite_or_null, read_text

# Spark JSON reader options that allow non-standard syntax. All are disabled unless a flow enables them.
_LENIENT_PARSER_OPTIONS = (
    "allowBackslashEscapingAnyCharacter",
    "allowComments",
    "allowNonNumericNumbers",
    "allowNumericLeadingZeros",
    "allowSingleQuotes",
    "allowUnquotedControlChars",
    "allowUnquotedFieldNames",
)
_STRICT_PARSER_OPTIONS = {
    **dict.fromkeys(_LENIENT_PARSER_OPTIONS, "false"),
    "timeZone": "UTC",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# A string with no escapes, whose opening quote cannot be mistaken for a closing quote before a separator.
_PLAIN_STRING = r'"(?![:,])[^"\\]*+"'
_PLAIN_OBJECT = rf"^\{{{_PLAIN_STRING}(?:[:,]{_PLAIN_STRING})*+\}}\z"


def _add_type_tags(json: Column) -> Column:
    """Tag strings and numbers. A number before a colon is skipped, as quoting would make it a valid field name.

    Compact objects of plain strings use a fast path that adds the same tags by replacing the separators.
    """
    fast_tagged = substr(json.cast("binary"), lit(3)).cast("string")
    for separator in ('":"', '","'):
        fast_tagged = replace(fast_tagged, lit(separator), lit(f"{separator}:"))
    regex_tagged = regexp_replace(
        json, rf'"({_STRING_CONTENT})"|({_NUMBER})(?!\s*:)', '"$2:$1"'
    )
    return when(json.rlike(_PLAIN_OBJECT), concat(lit('{":'), fast_tagged)).otherwise(
        regex_tagged
    )


def _strip_type_tags(json: Column) -> Column:
    return regexp_replace(json, rf'("):({_STRING_CONTENT}")|"([^":]++):"', "$1$2$3")


def _quote_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _parse_strict_object(document: Column) -> Column:
    """Parse exactly one JSON object. Spark ignores trailing content, so the document is wrapped in an array with an
    untagged sentinel, which is the second element only if the document contains a single value and nothing else.
    """
    parsed = from_json(
        concat(lit('{"values":['), _add_type_tags(document), lit('\n,{"end":""}]}')),
        "values array<map<string,string>>, unparsed string",
        {**_STRICT_PARSER_OPTIONS, "columnNameOfCorruptRecord": "unparsed"},
    )

    def extract_single_value(result: Column) -> Column:
        return when(
            result["unparsed"].isNull() & get(result["values"], 1)["end"].isNotNull(),
            result["values"][0],
        )

    # Bind the result to a lambda variable so the document is parsed once rather than once per field.
    return transform(array(parsed), extract_single_value)[0]


@dataclass(frozen=True)
class JsonField:
    """The value of one JSON field. A missing field is treated as null."""

    tagged: Column

    @property
    def is_null(self) -> Column:
        return self.tagged.isNull()

    @property
    def is_string(self) -> Column:
        return self.tagged.startswith(":")

    @property
    def number(self) -> Column:
        """The original text of a number, or null for any other JSON type."""
        return when(
            self.tagged.endswith(":") & ~self.is_string,
            substring_index(self.tagged, ":", 1),
        )

    @property
    def text(self) -> Column:
        """The unquoted value of a string, or the JSON text of any other value."""
        non_string_text = coalesce(self.number, _strip_type_tags(self.tagged))
        return when(self.is_string, substr(self.tagged, lit(2))).otherwise(
            non_string_text
        )

    @property
    def json(self) -> Column:
        return (
            when(self.is_null, "null")
            .when(self.is_string, _quote_json_string(self.text))
            .otherwise(self.text)
        )

    @property
    def kind(self) -> Column:
        """The JSON type: ``null``, ``boolean``, ``string``, ``integer``, ``number``, ``object`` or ``array``."""
        return (
            when(self.is_null, "null")
            .when(self.is_string, "string")
            .when(self.tagged.startswith("{"), "object")
            .when(self.tagged.startswith("["), "array")
            .when(self.tagged.isin("true", "false"), "boolean")
            .when(self.tagged.rlike("[.eE]"), "number")
            .otherwise("integer")
        )


@dataclass(frozen=True)
class JsonFields:
    """Accessor for the fields of a JSON object parsed by ``JsonReader.parse``."""

    parsed: Column

    def __getitem__(self, name: str | Column) -> JsonField:
        return JsonField(self.parsed[concat(lit(":"), lit(name))])

    @property
    def names(self) -> Column:
        return array_distinct(
            transform(map_keys(self.parsed), lambda name: substr(name, lit(2)))
        )

    def as_json(self, names: Column) -> Column:
        """Serialize the named fields as a JSON object."""
        entries = transform(
            names,
            lambda name: concat(_quote_json_string(name), lit(":"), self[name].json),
        )
        return concat(lit("{"), array_join(entries, ","), lit("}"))


@dataclass(frozen=True)
class JsonReader:
    """Parses JSON objects using a flow's reader ``options``. Option keys must be lowercase."""

    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _leniencies(self) -> dict[str, str]:
        return {
            name: "true"
            for name in _LENIENT_PARSER_OPTIONS
            if self.options.get(name.lower(), "").lower() == "true"
        }

    def parse(self, document: Column) -> Column:
        """Parse a document into a column for ``JsonFields``, or null if it is not exactly one object.

        Documents that require a lenient parser option are normalized by Spark first.
        """
        if not self._leniencies:
            return _parse_strict_object(document)
        values = from_json(
            concat(lit("["), document, lit("\n]")),
            "array<string>",
            _STRICT_PARSER_OPTIONS | self._leniencies,
        )
        normalized = when(
            ~document.rlike(r"""^\s*["']"""), array_join(values, ",", "null")
        )
        return coalesce(
            _parse_strict_object(document), _parse_strict_object(normalized)
        )

    def typed(self, value: JsonField, data_type: DataType) -> Column:
        """Cast a field to ``data_type``, or null on a type mismatch or overflow. Any JSON type can be cast to string."""
        match data_type:
            case VariantType():
                return try_parse_json(when(~value.is_null, value.json))
            case BooleanType():
                return when(value.kind == "boolean", value.tagged == "true")
            case IntegralType() | DecimalType():
                return value.number.try_cast(data_type)
            case FractionalType() if "allowNonNumericNumbers" in self._leniencies:
                is_non_finite = value.text.isin("NaN", "Infinity", "-Infinity")
                return (
                    when(is_non_finite, value.text)
                    .otherwise(value.number)
                    .try_cast(data_type)
                )
            case FractionalType():
                return finite_or_null(value.number.try_cast(data_type))
            case StructType() | MapType():
                return from_json(
                    when(value.kind == "object", value.text),
                    data_type,
                    _STRICT_PARSER_OPTIONS,
                )
            case ArrayType():
                return from_json(
                    when(value.kind == "array", value.text),
                    data_type,
                    _STRICT_PARSER_OPTIONS,
                )
            case BinaryType():
                return try_to_binary(value.text, lit("base64"))
        return read_text(value.text, data_type, self.options)


STRICT_JSON = JsonReader()
