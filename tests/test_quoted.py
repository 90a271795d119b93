"""Quoted-CSV parsing of review files against a sequential reference parse."""

import datetime as dt
import os

import duckdb
import pytest

from frames import rows
from reviewlens.functions.csv_records import ends_inside_quotes, split_record

HEADER = "listing_id,id,date,reviewer_id,reviewer_name,comments"


def reference_parse(lines):
    """Sequential parse of (file_path, line_no, value) rows, file by file."""
    out, cur, inside, recs = [], None, False, []
    for fp, ln, v in sorted(lines):
        name = fp.split("/")[-1]
        if not (name.endswith("reviews.csv.gz") and len(name) > 14):
            continue
        if fp != cur:
            cur, inside = fp, False
        if not inside:
            recs.append([fp, ln, [v]])
        else:
            recs[-1][2].append(v)
        inside = ends_inside_quotes(v, inside)
    headers = {}
    for fp, ln, parts in recs:
        headers.setdefault(fp, "\n".join(parts))
    for fp, ln, parts in recs:
        text = "\n".join(parts)
        if text == headers[fp] or text == "":
            continue
        f = split_record(text)
        if f is None or len(f) != 6:
            continue
        name = fp.split("/")[-1]
        as_int = lambda s: int(s) if s.lstrip("+-").isdigit() and s.strip() == s else None
        try:
            date = dt.date.fromisoformat(f[2]) if len(f[2]) == 10 and f[2][4] == "-" and f[2][7] == "-" else None
        except ValueError:
            date = None
        out.append((fp, ln, name[:-15], f[0], as_int(f[1]), date.isoformat() if date else None,
                    as_int(f[3]), f[4], f[5]))
    return sorted(out, key=repr)


# Record cases made up for the tests: escaped quotes, line breaks, bare quotes, unterminated.
CASES = [
    ('a,"b,c",d', ["a", "b,c", "d"]),
    ('a,"say ""hi""",d', ["a", 'say "hi"', "d"]),
    ('a,Jo "JJ" Smith,d', ["a", 'Jo "JJ" Smith', "d"]),
    ('a,"line1\nline2",d', ["a", "line1\nline2", "d"]),
    ('a,"open', None),
    ("", [""]),
    ('"x"y,z', ["xy", "z"]),
]


@pytest.mark.parametrize("text, fields", CASES)
def test_split_record(text, fields):
    assert split_record(text) == fields


def _char_machine(text, state):
    """Per-character reference of the quote rules: (state, fields) after ``text``."""
    fields, buf = [], []
    for ch in text:
        if state == "quoted":
            if ch == '"':
                state = "quote_seen"
            else:
                buf.append(ch)
        elif state == "quote_seen":
            if ch == '"':
                buf.append('"')
                state = "quoted"
            elif ch == ",":
                fields.append("".join(buf))
                buf, state = [], "start"
            else:
                buf.append(ch)
                state = "plain"
        elif state == "start":
            if ch == '"':
                state = "quoted"
            elif ch == ",":
                fields.append("")
            else:
                buf.append(ch)
                state = "plain"
        elif ch == ",":
            fields.append("".join(buf))
            buf, state = [], "start"
        else:
            buf.append(ch)
    return state, fields + ["".join(buf)]


def test_fast_scanner_agrees_with_character_rules(data_dir):
    root = os.path.join(data_dir, "odd")
    values = [v for (v,) in duckdb.sql(f"SELECT value FROM '{root}/review_lines.parquet'").fetchall()]
    # Made-up edge lines on top of the table's lines.
    values += ['"', '""', '"""', 'a,"', '",', '"a""', ',,', 'x"y', '"a"b,"c""d"', ""]
    for v in values:
        for start in ("start", "quoted"):
            state, fields = _char_machine(v, start)
            assert ends_inside_quotes(v, start == "quoted") == (state == "quoted"), v
        state, fields = _char_machine(v, "start")
        assert split_record(v) == (None if state == "quoted" else fields), v
