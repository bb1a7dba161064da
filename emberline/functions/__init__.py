"""Column expressions shared by the batch and streaming analyses."""

from emberline.functions.text import characters, line_text, tokens
from emberline.functions.timeparse import (
    DATE_COLUMNS,
    DATETIME_COLUMNS,
    parse_date,
    parse_datetime,
    seconds_between,
)

__all__ = [
    "DATE_COLUMNS",
    "DATETIME_COLUMNS",
    "characters",
    "line_text",
    "parse_date",
    "parse_datetime",
    "seconds_between",
    "tokens",
]
