"""Column expressions built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the plan."""

from cadence.functions.text import (
    concat_text, lower_text, markup_count, title_body, token_count, tokens,
)
from cadence.functions.time import hour_of_day
from cadence.functions.flags import event_flag, is_blank

__all__ = [
    "concat_text", "lower_text", "markup_count", "title_body", "token_count", "tokens",
    "hour_of_day", "event_flag", "is_blank",
]
