"""Quoted-CSV helpers: the quote state at line ends, and splitting one record into fields.

Rules: fields are separated by commas; a field that starts with a double quote runs to the
next quote that is not followed by another quote, may hold commas and line breaks, and '""'
inside it stands for one quote. Characters after the closing quote, up to the next comma, stay
part of the field. A quote anywhere else is an ordinary character.

Both helpers are small pure functions applied in Arrow batches; grouping lines into records
is done with Spark windows in :mod:`reviewlens.operators.quoted`.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

# Ship this module's code with the functions that run on executors, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_START, _UNQUOTED, _QUOTED, _QUOTE_SEEN = range(4)

# Only quotes and commas change the state; a run of other characters acts as one step, so the
# scanner jumps from one of them to the next instead of visiting every character.
_SPECIAL = re.compile(r'[",]')


def _after_text(state: int) -> int:
    """State after a non-empty run of ordinary characters."""
    return _QUOTED if state == _QUOTED else _UNQUOTED


def _after_special(state: int, ch: str) -> int:
    if state == _QUOTED:
        return _QUOTE_SEEN if ch == '"' else _QUOTED
    if state == _QUOTE_SEEN:
        return _QUOTED if ch == '"' else _FIELD_START
    if state == _FIELD_START:
        return _QUOTED if ch == '"' else _FIELD_START
    return _FIELD_START if ch == "," else _UNQUOTED


def _run(line: str, state: int) -> int:
    pos = 0
    for m in _SPECIAL.finditer(line):
        i = m.start()
        if i > pos:
            state = _after_text(state)
        state = _after_special(state, line[i])
        pos = i + 1
    if pos < len(line):
        state = _after_text(state)
    return state


def ends_inside_quotes(line: str, starts_inside: bool) -> bool:
    """Whether a quoted field is still open at the end of ``line``.

    ``starts_inside`` says whether the line continues a quoted field of the previous line.
    """
    return _run(line, _QUOTED if starts_inside else _FIELD_START) == _QUOTED


def line_transition_code(line: str) -> int:
    """Encode the line's effect on the quote state as two bits.

    Bit 0: ends inside quotes when it starts outside. Bit 1: ends inside when it starts inside.
    So 0 and 3 reset the state, 1 flips it and 2 keeps it.
    """
    return int(ends_inside_quotes(line, False)) | (int(ends_inside_quotes(line, True)) << 1)


def split_record(text: str) -> list[str] | None:
    """Fields of one record (its lines joined with '\\n'); None if a quote is left open."""
    fields: list[str] = []
    buf: list[str] = []
    state = _FIELD_START
    pos = 0
    for m in _SPECIAL.finditer(text):
        i = m.start()
        if i > pos:
            buf.append(text[pos:i])
            state = _after_text(state)
        ch = text[i]
        if state == _QUOTED:
            if ch == '"':
                state = _QUOTE_SEEN
            else:
                buf.append(ch)
        elif state == _QUOTE_SEEN:
            if ch == '"':
                buf.append('"')
                state = _QUOTED
            else:
                fields.append("".join(buf))
                buf = []
                state = _FIELD_START
        elif state == _FIELD_START:
            if ch == '"':
                state = _QUOTED
            else:
                fields.append("")
        elif ch == ",":
            fields.append("".join(buf))
            buf = []
            state = _FIELD_START
        else:
            buf.append(ch)
        pos = i + 1
    if pos < len(text):
        buf.append(text[pos:])
        state = _after_text(state)
    if state == _QUOTED:
        return None
    fields.append("".join(buf))
    return fields


@F.pandas_udf(T.IntegerType())
def _transition(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: line_transition_code(s if s is not None else ""))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fields(records: pd.Series) -> pd.Series:
    return records.map(lambda s: None if s is None else split_record(s))


def transition_code(line: Column) -> Column:
    return _transition(line)


def record_fields(record: Column) -> Column:
    return _fields(record)
