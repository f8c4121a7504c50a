"""Recovers events from invalid feed lines whose defect leaves no doubt about what was meant.

Three defects are mended: several objects on one line, one comma after an object's last
member, and quotes around the integer of an integer field. The mended text then goes through
the usual validation of the feed, so whatever else makes a line invalid still does. Text
inside other strings never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.sources import event_feed as ef

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGER_KEYS = "|".join(f.key for f in ef.EVENT_FIELDS if f.kind == ef.INTEGER)
_QUOTED_INTEGER = rf'(?i)("(?:{_INTEGER_KEYS})"{_SPACE}:{_SPACE})"(-?)0*([0-9]+)"'
# The first group holds what stays: strings, and a comma that follows no member.
_LAST_COMMA = rf"(?s)({_STRING}|\{{{_SPACE},)|,({_SPACE}\}})"
# Everything up to a closing brace that only white space parts from an opening one.
_OBJECT_BEFORE_NEXT = rf'(?s)\G((?:[^"}}]++|{_STRING}|\}}(?!{_SPACE}\{{))*+\}}){_SPACE}(?=\{{)'
# JSON never holds this character unescaped, so it can part the objects of a line.
_MARK = "\u0001"


def mended_objects(value: Column | str = "value") -> Column:
    """The mended texts of the objects on a line, in order; a line of another kind as a single text."""
    line = F.col(value) if isinstance(value, str) else value
    text = F.regexp_replace(line, _LAST_COMMA, "$1$2")
    text = F.regexp_replace(text, _QUOTED_INTEGER, "$1$2$3")
    parted = F.split(F.regexp_replace(text, _OBJECT_BEFORE_NEXT, f"$1{_MARK}"), _MARK)
    return F.when(line.contains(_MARK) | line.isNull(), F.array(line)).otherwise(parted)


def recover_lines(quarantine: DataFrame) -> DataFrame:
    """Sort quarantined lines (line_id, received_at, value) into recovered events and lines that stay.

    A recovered line has one row per object, with its ``position`` on the line, the event columns
    and the outcome ``recovered``. It needs all its objects to be valid. Any other line has
    one row with its raw ``value`` and the outcome ``quarantine``. Repeated lines are treated
    each for itself.
    """
    objects = (quarantine.withColumn("line", F.monotonically_increasing_id())
               .select("line", "line_id", "received_at", F.col("value").alias("raw"),
                       F.posexplode(mended_objects()).alias("position", "value"))
               .withColumn("raw", F.when(F.col("position") == 0, F.col("raw"))))  # once for each line
    parsed = ef.parse_event_lines(objects, ("line", "line_id", "position", "received_at", "raw"))
    recovered = F.min("valid").over(Window.partitionBy("line"))
    return (parsed.withColumn("recovered", recovered).where(F.col("recovered") | (F.col("position") == 0))
            .select("line_id", "position", "received_at",
                    *(F.when(F.col("recovered"), F.col(f.column)).alias(f.column) for f in ef.EVENT_FIELDS),
                    F.when(~F.col("recovered"), F.col("raw")).alias("value"),
                    F.when(F.col("recovered"), "recovered").otherwise("quarantine").alias("outcome")))
