"""Column functions for raw event payloads: JSON decoding and event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

# Event-time text accepted by the clean tables: an ISO date, optionally a time
# of hh:mm[:ss[.fraction up to 6 digits]] after T or a space, and after the
# time optionally Z or a +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)
# The zone suffix of an accepted event time.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# A JSON string (its opening quote, its text) or a JSON number.
JSON_STRING_OR_NUMBER = (
    r'(")([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"|(?<![\w.+-])(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity)(?![\w.+-])"
)
# What marked strings and numbers begin with.
STRING_MARK, NUMBER_MARK = '"n', "\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_object(value: Column, object_type: str) -> Column:
    """The single JSON object in message bytes as ``object_type``, null for anything else.

    Spark's JSON reader turns any value into text, rewrites numbers and ignores what
    follows the first value.  So every string and number is marked first: as a string
    that begins with :data:`STRING_MARK` or :data:`NUMBER_MARK`, then its text as sent.
    An unmarked object after the payload shows that the reader got past its end.
    Keys are strings too, and so are marked.
    """
    marked = F.regexp_replace(value.cast("string"), JSON_STRING_OR_NUMBER, r'"\\$1n$2$3"')
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":"end"}]'))
    parsed = F.from_json(wrapped, f"array<{object_type}>", {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & F.get(p, F.lit(1))["end"].isNotNull())
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _typed(marked: Column, data_type: DataType) -> Column:
    """A marked JSON value as its field's type; null where the JSON type is another."""
    number = F.when(marked.startswith(NUMBER_MARK), F.substring(marked, 2, 2**31 - 1))
    if isinstance(data_type, StringType):
        return F.when(marked.startswith(STRING_MARK), F.substring(marked, 3, 2**31 - 1)).otherwise(number)
    if isinstance(data_type, IntegerType):
        number = F.when(number.rlike(r"^-?\d+\z"), number)
    return number.try_cast(data_type)


def decode_json(value: Column | str, schema: StructType) -> Column:
    """Decode message bytes as one JSON object of ``schema``, permissively.

    A payload that is not a single JSON object, or a null value, gives a struct of
    nulls; a field of the wrong JSON type is null alone; a JSON number in a
    string field keeps its text as sent; a bare ``NaN`` is a number; names match
    case-sensitively and extra fields are ignored.
    """
    fields = ",".join(f"`{STRING_MARK}{f.name}`:string" for f in schema)
    payload = _strict_object(_col(value), f"struct<{fields},end:string>")
    typed = F.transform(
        F.array(payload),
        lambda p: F.struct(*[_typed(p[f"{STRING_MARK}{f.name}"], f.dataType).alias(f.name) for f in schema]),
    )
    return F.get(typed, F.lit(0))


def json_field_names(value: Column | str) -> Column:
    """Top-level field names of the single JSON object in message bytes; null for anything else."""
    names = F.map_keys(_strict_object(_col(value), "map<string,string>"))
    return F.transform(names, lambda name: F.substring(name, 3, 2**31 - 1))


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text to a timestamp, null for anything but the ISO form.

    Text without a zone is read in the session zone, which jobs pin to UTC;
    an offset is applied.  Impossible dates such as 30 February give null.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_EVENT_TIME), F.try_to_timestamp(c))


def event_time_has_zone(text: Column | str) -> Column:
    """True when accepted event-time text carries Z or an explicit offset."""
    c = _col(text)
    return c.rlike(ZONE_SUFFIX)
