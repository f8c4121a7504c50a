"""The raw JSON event feed: validation, typed parsing and quarantine.

Each feed row carries one delivered line in ``value``. A line is *well formed*
when it is exactly one JSON object (surrounding white space aside); it is
*valid* when it is well formed and every known field is absent, null or of
its declared JSON type. Parsing uses Spark's variant type, which keeps the JSON
type of every value, so a quoted number is told apart from a number and a
number from a string. Field names match case-insensitively; of a repeated field the last
value counts; unknown keys are ignored; JSON escapes are decoded; strings are kept exactly.

Everything here is a column expression evaluated row by row on executors, so
it parallelises with the input and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

STRING, INTEGER, NUMBER = "string", "integer", "number"


@dataclass(frozen=True)
class FeedField:
    key: str        # name in the JSON line
    column: str     # column of the typed event table
    kind: str       # STRING, INTEGER (JSON integer within 64 bits) or NUMBER


# The event fields of the feed, in the column order of the typed event table.
EVENT_FIELDS = (
    FeedField("userId", "userId", STRING),
    FeedField("sessionId", "sessionId", INTEGER),
    FeedField("ts", "ts", INTEGER),
    FeedField("page", "page", STRING),
    FeedField("artist", "artist", STRING),
    FeedField("song", "song", STRING),
    FeedField("length", "length", NUMBER),
    FeedField("gender", "gender", STRING),
    FeedField("level", "level", STRING),
    FeedField("firstName", "firstname", STRING),
    FeedField("lastName", "lastname", STRING),
    FeedField("itemInSession", "itemInSession", INTEGER),
    FeedField("auth", "auth", STRING),
    FeedField("method", "method", STRING),
    FeedField("status", "status", INTEGER),
    FeedField("location", "location", STRING),
    FeedField("userAgent", "userAgent", STRING),
    FeedField("registration", "registration", INTEGER),
)

SPARK_TYPE = {STRING: "string", INTEGER: "bigint", NUMBER: "double"}

# Variant type names (as reported by schema_of_variant) of JSON integers
# within 64 bits, of other JSON numbers, and of JSON null.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTION_TYPES = ("DOUBLE", "FLOAT")
_NULL_TYPE = "VOID"

EVENT_COLUMNS = ["line_id", "received_at"] + [f.column for f in EVENT_FIELDS]

# The declared schema of an event line, with the key names of the feed.
DECLARED_SCHEMA = ", ".join(f"{f.key} {SPARK_TYPE[f.kind]}" for f in EVENT_FIELDS)


#: Reading options that accept JSON and nothing else.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(value: Column | str = "value", kind: str = "variant") -> Column:
    """The line's JSON object as a map of ``kind``, or null unless the line is exactly one JSON object.

    A key that is repeated occurs in the map as often as in the line. A JSON parser stops
    after the first complete value, so trailing text would go unnoticed. The line is therefore
    parsed twice, inside ``[ ... ]`` and inside ``{"k": ... }``, and both must succeed. After the
    first value the array expects ``,`` or ``]`` and the object expects ``,`` or ``}``: a ``]``
    breaks the object, a ``}`` the array, any other text both, and after a comma the array wants a
    value where the object wants a ``"key": value`` pair, which no text is at once.
    """
    v = F.col(value) if isinstance(value, str) else value
    as_array = F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<map<string,{kind}>>", _STRICT)
    as_member = F.from_json(F.concat(F.lit('{"k":'), v, F.lit("}")), "map<string,map<string,string>>", _STRICT)
    return F.when(as_member.isNotNull() & (F.size(as_array) == 1), F.get(as_array, F.lit(0)))


def is_single_object(value: Column | str = "value") -> Column:
    """True when the line is exactly one JSON object (surrounding white space aside)."""
    return json_object(value, "string").isNotNull()


def variant_type(x: Column) -> Column:
    """The variant's type name: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID ..."""
    return F.schema_of_variant(x)


def _values_of(field: FeedField) -> Column:
    """All values of a field in a line's entries, whose keys are in lower case."""
    named = F.filter("_entries", lambda e: e["key"] == F.lit(field.key.lower()))
    return F.transform(named, lambda e: e["value"])


def _has_type(kind: str):
    return lambda x: _type_ok(x, kind)


def _type_ok(x: Column, kind: str) -> Column:
    t = variant_type(x)
    if kind == STRING:
        allowed = t.isin("STRING", _NULL_TYPE)
    elif kind == INTEGER:
        allowed = t.isin(*_INTEGER_TYPES, _NULL_TYPE)
    else:
        allowed = t.isin(*_INTEGER_TYPES, *_FRACTION_TYPES, _NULL_TYPE) | t.startswith("DECIMAL")
    return x.isNull() | allowed


def _type_pattern(kind: str) -> str:
    names = {STRING: ["STRING"], INTEGER: list(_INTEGER_TYPES),
             NUMBER: list(_INTEGER_TYPES) + list(_FRACTION_TYPES) + [r"DECIMAL\(\d+,\d+\)"]}[kind]
    return "(?:" + "|".join(names + [_NULL_TYPE]) + ")"


# Matches the variant schema of the line parsed as the only member ``k`` of an
# object, when the line is an object whose keys are all exact field names and
# whose values all have their field's JSON type. Together with the line also
# parsing inside ``[ ... ]`` it proves the line is that one object and nothing
# more (see ``json_object``).
_FIELD = "(?:" + "|".join(f"{re.escape(f.key)}: {_type_pattern(f.kind)}" for f in EVENT_FIELDS) + ")"
KNOWN_MEMBER_PATTERN = f"^OBJECT<k: OBJECT<(?:{_FIELD}(?:, {_FIELD})*)?>>$"


def parse_event_lines(lines: DataFrame, carried: Sequence[str] = ("line_id", "received_at")) -> DataFrame:
    """Validate and type every feed line.

    Returns the ``carried`` columns, ``value``, ``valid`` and one typed
    column per event field (null on invalid lines). A line is valid when it is
    exactly one JSON object and every field has its JSON type.

    Nearly every line names only exact field names. For those, one regular
    expression over the variant schema of the line (parsed as the only member
    of an object) proves that every key is a field of its JSON type, the
    second parse inside ``[ ... ]`` proves nothing follows the object, and the
    fields are read by ``from_json`` with the declared schema (nothing is
    coerced, the types being proved). Other lines (unknown or repeated keys, field names in
    another letter case, anything malformed) are read through their keys in lower
    case. If a field comes more than once, all its values need its type and the last one counts.
    """
    member = F.try_parse_json(F.concat(F.lit('{"k":'), F.col("value"), F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    pattern_ok = F.coalesce(F.schema_of_variant(member).rlike(KNOWN_MEMBER_PATTERN), F.lit(False))
    # the array parse runs only where the pattern matched (AND short-circuits)
    fast = pattern_ok & in_array.isNotNull()
    staged = lines.select(*carried, "value", fast.alias("_fast"))
    # only lines that fail the one-pattern check are parsed again, exactly
    staged = staged.withColumn("_object", F.when(~F.col("_fast"), json_object("value")))
    staged = staged.withColumn("_entries", F.transform(F.map_entries("_object"), lambda e: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    values = {f: _values_of(f) for f in EVENT_FIELDS}
    slow_ok = F.col("_object").isNotNull()
    for f in EVENT_FIELDS:
        slow_ok = slow_ok & F.forall(values[f], _has_type(f.kind))
    valid = F.col("_fast") | F.coalesce(slow_ok, F.lit(False))
    staged = staged.withColumn("valid", valid)
    staged = staged.withColumn(
        "_read", F.when(F.col("_fast"), F.from_json(F.col("value"), DECLARED_SCHEMA)))
    typed = []
    for f in EVENT_FIELDS:
        fast = F.col("_read").getField(f.key)
        slow = F.try_variant_get(F.try_element_at(values[f], F.lit(-1)), "$", SPARK_TYPE[f.kind])
        typed.append(F.when(F.col("_fast"), fast).when(F.col("valid"), slow).alias(f.column))
    return staged.select(*carried, "value", "valid", *typed)


def typed_events(parsed: DataFrame) -> DataFrame:
    """The valid lines as the typed event table (line_id, received_at, fields)."""
    return parsed.where(F.col("valid")).select(*EVENT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The invalid lines, raw: line_id, received_at, value."""
    return parsed.where(~F.col("valid")).select("line_id", "received_at", "value")


def line_counts(lines: DataFrame) -> DataFrame:
    """Feed rows and corrupt rows (not exactly one JSON object), in one pass.

    A plain aggregate, so a retried task never counts a line twice.
    """
    corrupt = ~is_single_object("value")
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(corrupt).alias("corrupt"))


def inferred_key_types(lines: DataFrame) -> DataFrame:
    """The schema a JSON reader would infer from the well-formed lines.

    One row per key name as written (case-sensitive): ``bigint`` when every
    non-null value, also of a repeated key, is a JSON integer within 64 bits, ``double`` when all
    non-null values are numbers and one has a fraction or exponent, ``boolean``
    when all are booleans, else ``string`` (also when all values are null).
    Keys are exploded per line and counted with partial aggregation, so the
    shuffle carries one row per key and partition.
    """
    entries = (lines.select(F.explode(json_object("value")).alias("key", "v"))
               .select("key", variant_type(F.col("v")).alias("t")))
    non_null = F.col("t") != F.lit(_NULL_TYPE)
    integer = F.col("t").isin(*_INTEGER_TYPES)
    number = integer | F.col("t").isin(*_FRACTION_TYPES) | F.col("t").startswith("DECIMAL")
    counts = entries.groupBy("key").agg(
        F.count_if(non_null).alias("n"),
        F.count_if(integer).alias("n_int"),
        F.count_if(number).alias("n_num"),
        F.count_if(F.col("t") == F.lit("BOOLEAN")).alias("n_bool"))
    kind = (F.when(F.col("n") == 0, F.lit("string"))
            .when(F.col("n_int") == F.col("n"), F.lit("bigint"))
            .when(F.col("n_num") == F.col("n"), F.lit("double"))
            .when(F.col("n_bool") == F.col("n"), F.lit("boolean"))
            .otherwise(F.lit("string")))
    return counts.select(F.col("key").alias("column"), kind.alias("type"),
                         F.lit(True).alias("nullable"))
