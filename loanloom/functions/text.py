"""Header normalization, CSV parsing and strict JSON parsing for string columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite_or_null
from loanloom.functions.sql import ColumnOrName, bind, to_column
from loanloom.schema import HEADER_ALIASES

# Spark's JSON reader accepts single quotes and unquoted NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"
# Matches a comma and the following cell. A quoted cell may contain commas up to its closing quote.
_CSV_CELL_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def normalize_header(header: str) -> str:
    """Lowercase a header and remove everything except ASCII letters and digits."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", header.lower())


def normalize_headers(headers: ColumnOrName) -> Column:
    """Normalize every element of an array column in the same way as ``normalize_header``."""
    return F.transform(
        headers,
        lambda header: F.regexp_replace(F.lower(header), _NON_ALPHANUMERIC_PATTERN, ""),
    )


def get_header_aliases(name: str) -> list[str]:
    """Return the normalized header aliases of a canonical column, in priority order."""
    return [normalize_header(alias) for alias in HEADER_ALIASES.get(name, (name,))]


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of columns into an array of cells, preserving their quotes."""
    line = to_column(line)
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote_sql(cell: str) -> str:
    """Return SQL that strips the enclosing quotes from a CSV cell and unescapes doubled quotes."""
    inner = f"substr({cell}, 2, length({cell}) - 2)"
    return f"""IF({cell} LIKE '"%"', replace({inner}, '""', '"'), {cell})"""


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a string into a struct of ``fields`` (in DDL), returning null unless it is exactly one JSON object.

    The result is also null if a field cannot be converted to its type. For duplicate keys, the last value is used.
    ``from_json`` ignores trailing content after the first value, so the input is wrapped in an array between two
    sentinels. These contain the input's own SHA-256, so an input that closes the array early cannot forge them.
    """
    text = to_column(text)
    schema = f"body array<struct<{fields}, _mark string>>, error string"

    def parse(digest: Column) -> Column:
        def extract_payload(parsed: Column) -> Column:
            body = parsed["body"]
            sentinels_match = (F.get(body, 0)["_mark"] == digest) & (
                F.get(body, 2)["_mark"] == digest
            )
            return F.when(
                sentinels_match & parsed["error"].isNull(), body[1].dropFields("_mark")
            )

        sentinel = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
        envelope = F.concat(
            F.lit('{"body":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        return bind(
            F.from_json(
                envelope,
                schema,
                STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
            ),
            extract_payload,
        )

    return bind(F.sha2(text, 256), parse)


def parse_json_numbers(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse ``keys`` as doubles using ``parse_json_object``. Values that are not finite JSON numbers become null."""

    def cast_to_doubles(parsed: Column) -> Column:
        fields = [
            finite_or_null(parsed[f"_{key}"].try_cast("double")).alias(key)
            for key in keys
        ]
        return F.when(parsed.isNotNull(), F.struct(*fields))

    return bind(
        parse_json_object(
            prefix_json_strings(text), ", ".join(f"_{key} string" for key in keys)
        ),
        cast_to_doubles,
    )


def prefix_json_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON key and string value with an underscore.

    Parsing a value as a string discards its JSON type. The prefix distinguishes strings from numbers and objects.
    """
    return F.regexp_replace(to_column(text), _JSON_STRING_PATTERN, '"_$1"')
