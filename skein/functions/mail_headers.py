"""Message header extraction and decoding, as one Arrow-batched UDF over header blocks.

Spark cuts each message's header block (everything before the first blank line) on the JVM
side and hands it over as Latin-1 text, which maps every byte to one character, so the bytes
are recovered exactly here and the body never leaves the JVM. The UDF reads Subject, From and
Date once per message and returns every derived field, so one parse serves all mail results.

Rules:

* Header names match in any case; the first occurrence wins. Folding line breaks are removed
  and the single blank after the colon is dropped. Raw values are the bytes read as UTF-8,
  with invalid bytes replaced.
* A subject is split into chunks: runs of RFC 2047 encoded words in one charset, separated
  only by blanks, and stretches of other text. ``subject`` is the first chunk decoded,
  ``subject_full`` all chunks joined. Unencoded bytes are read as UTF-8. A missing header, an
  unknown charset or undecodable bytes give NULL and an error text.
* A date is an RFC 5322 date-time (weekday and seconds optional, two-digit years 00-49 in the
  2000s and 50-99 in the 1900s, any zone, a trailing comment) taken at its written wall-clock
  time with the zone ignored; failing that, a whole ``M-D-YYYY`` value at midnight.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import datetime as dt
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

HEADER_FIELDS = StructType(
    [
        StructField("subject_raw", StringType()),
        StructField("sender", StringType()),
        StructField("date_raw", StringType()),
        StructField("subject", StringType()),
        StructField("subject_full", StringType()),
        StructField("subject_error", StringType()),
        StructField("charset", StringType()),
        StructField("encoding", StringType()),
        StructField("sent_at", StringType()),
        StructField("date_error", StringType()),
    ]
)

_WANTED = {b"subject": "subject", b"from": "from", b"date": "date"}

# An RFC 2047 encoded word: =?charset?B|Q?text?=
_ENCODED_WORD = re.compile(rb"=\?([^?\s]+)\?([bBqQ])\?([^?\s]*)\?=")
_BLANKS = re.compile(rb"[ \t]*")

# English month abbreviations, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_RFC5322_DATE = re.compile(
    r"""^\s*
    (?:[A-Za-z]{3}\s*,\s*)?                 # optional weekday
    (\d{1,2})\s+([A-Za-z]{3})\s+(\d{2,4})\s+ # day month year
    (\d{1,2}):(\d{2})(?::(\d{2}))?          # hour minute [second]
    (?:\s+(?:[+-]\d{4}|[A-Za-z]{1,5}))?     # optional zone: offset or name
    \s*(?:\([^()]*\))?\s*$                  # optional trailing comment
    """,
    re.VERBOSE,
)
_MONTH_DAY_YEAR = re.compile(r"^(\d{1,2})-(\d{1,2})-(\d{4})$")


def header_block(raw: Column) -> Column:
    """The header block of a raw message as Latin-1 text (byte-exact), computed in the JVM."""
    return F.substring_index(F.decode(raw, "ISO-8859-1"), "\r\n\r\n", 1)


def first_headers(block: bytes) -> dict[str, bytes]:
    """First Subject, From and Date values of a header block, unfolded, leading blank dropped."""
    end = block.find(b"\r\n\r\n")
    if end < 0:
        end = block.find(b"\n\n")
    if end >= 0:
        block = block[:end]
    found: dict[str, bytes] = {}
    current = None
    for line in re.split(rb"\r?\n", block):
        if line[:1] in (b" ", b"\t"):
            if current is not None:
                found[current] += line
            continue
        current = None
        colon = line.find(b":")
        if colon <= 0:
            continue
        key = _WANTED.get(line[:colon].strip().lower())
        if key is None or key in found:
            continue
        value = line[colon + 1 :]
        if value[:1] == b" ":
            value = value[1:]
        found[key] = value
        current = key
    return found


def _decode_word(charset: bytes, encoding: bytes, text: bytes) -> bytes:
    if encoding in (b"b", b"B"):
        padded = text + b"=" * (-len(text) % 4)
        return base64.b64decode(padded, validate=True)
    out = bytearray()
    i = 0
    while i < len(text):
        c = text[i]
        if c == 0x5F:  # '_' is a space in Q encoding
            out.append(0x20)
            i += 1
        elif c == 0x3D and i + 2 < len(text) and re.fullmatch(rb"[0-9A-Fa-f]{2}", text[i + 1 : i + 3]):
            out.append(int(text[i + 1 : i + 3], 16))
            i += 3
        else:
            out.append(c)
            i += 1
    return bytes(out)


def subject_chunks(value: bytes) -> list[tuple[bytes, str | None]]:
    """Split a subject into ``(bytes, charset)`` chunks; ``charset`` is None for plain text."""
    chunks: list[tuple[bytes, str | None]] = []
    pos = 0
    last_was_word = False
    for m in _ENCODED_WORD.finditer(value):
        between = value[pos : m.start()]
        if between and not (last_was_word and _BLANKS.fullmatch(between)):
            chunks.append((between, None))
            last_was_word = False
        charset = m.group(1).decode("ascii", "replace").split("*", 1)[0].lower()
        data = _decode_word(m.group(1), m.group(2), m.group(3))
        if last_was_word and chunks and chunks[-1][1] == charset:
            chunks[-1] = (chunks[-1][0] + data, charset)
        else:
            chunks.append((data, charset))
        last_was_word = True
        pos = m.end()
    tail = value[pos:]
    if tail or not chunks:
        chunks.append((tail, None))
    return chunks


def _decode_chunk(data: bytes, charset: str | None) -> str:
    if charset is None:
        return data.decode("utf-8")
    codecs.lookup(charset)
    text = data.decode(charset)
    # Some charsets decode to lone surrogates, which no UTF-8 column can hold.
    text.encode("utf-8")
    return text


def decode_subject(value: bytes | None) -> tuple[str | None, str | None, str | None]:
    """``(first chunk, all chunks, error)`` of a raw Subject value."""
    if value is None:
        return None, None, "missing Subject header"
    try:
        chunks = subject_chunks(value)
    except (binascii.Error, ValueError) as e:
        return None, None, f"undecodable encoded word: {e}"
    decoded = []
    first_error = None
    for data, charset in chunks:
        try:
            decoded.append(_decode_chunk(data, charset))
        except LookupError:
            decoded.append(None)
            first_error = first_error or f"unknown charset {charset}"
        except ValueError:
            decoded.append(None)
            first_error = first_error or f"undecodable bytes in {charset or 'unencoded text'}"
    first = decoded[0]
    full = None if any(d is None for d in decoded) else "".join(decoded)
    error = None if first is not None else first_error
    return first, full, error


def subject_encoding(value: bytes | None) -> tuple[str | None, str | None]:
    """Charset (lower-case) and encoding letter (upper-case) of the first encoded word."""
    if value is None:
        return None, None
    m = _ENCODED_WORD.search(value)
    if m is None:
        return "none", None
    charset = m.group(1).decode("ascii", "replace").lower()
    return charset, m.group(2).decode("ascii").upper()


def parse_mail_date(value: str | None) -> dt.datetime | None:
    """Wall-clock send time of a Date value, zone ignored; ``M-D-YYYY`` means midnight."""
    if value is None:
        return None
    m = _RFC5322_DATE.match(value)
    if m:
        day, mon, year, hh, mm, ss = m.groups()
        month = mon.lower()
        if month in MONTHS:
            y = int(year)
            if len(year) == 2:
                y += 2000 if y < 50 else 1900
            elif len(year) == 3:
                y += 1900
            try:
                return dt.datetime(y, MONTHS.index(month) + 1, int(day), int(hh), int(mm), int(ss or 0))
            except ValueError:
                pass
    m = _MONTH_DAY_YEAR.match(value)
    if m:
        try:
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def _iso_text(t: dt.datetime) -> str:
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d} {t.hour:02d}:{t.minute:02d}:{t.second:02d}"


def _text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def parse_header_block(block: str | None) -> dict:
    """All header fields of one message, from its Latin-1 header block."""
    found = first_headers(block.encode("latin-1")) if block is not None else {}
    subj = found.get("subject")
    date_text = _text(found.get("date"))
    first, full, subject_error = decode_subject(subj)
    charset, encoding = subject_encoding(subj)
    sent = parse_mail_date(date_text)
    if sent is not None:
        date_error = None
    elif date_text is None:
        date_error = "missing Date header"
    else:
        date_error = "unparseable Date header"
    return {
        "subject_raw": _text(subj),
        "sender": _text(found.get("from")),
        "date_raw": date_text,
        "subject": first,
        "subject_full": full,
        "subject_error": subject_error,
        "charset": charset,
        "encoding": encoding,
        "sent_at": None if sent is None else _iso_text(sent),
        "date_error": date_error,
    }


@F.pandas_udf(HEADER_FIELDS)
def parse_headers(blocks: pd.Series) -> pd.DataFrame:
    """Arrow UDF: header fields of each Latin-1 header block (see :func:`header_block`)."""
    return pd.DataFrame([parse_header_block(b) for b in blocks], columns=HEADER_FIELDS.fieldNames())


def header_fields(raw: Column) -> Column:
    """Struct of every header field (see :data:`HEADER_FIELDS`) for a raw-message column."""
    return parse_headers(header_block(raw))


@F.pandas_udf(StructType([StructField("first", StringType()), StructField("full", StringType())]))
def _decode_subject_udf(values: pd.Series) -> pd.DataFrame:
    out = [decode_subject(None if v is None else v.encode("latin-1"))[:2] for v in values]
    return pd.DataFrame(out, columns=["first", "full"])


def decode_subject_column(raw_subject: Column, full: bool = False) -> Column:
    """Decode an RFC 2047 Subject column (raw header text, bytes as Latin-1 characters).

    ``full=False`` gives the first decoded chunk, ``full=True`` all chunks joined.
    """
    decoded = _decode_subject_udf(raw_subject)
    return decoded["full"] if full else decoded["first"]


@F.pandas_udf(StringType())
def _parse_date_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if (t := parse_mail_date(v)) is None else _iso_text(t) for v in values], dtype=object)


def parse_mail_date_column(date_value: Column) -> Column:
    """Parse a Date header column to a wall-clock ``timestamp_ntz`` (zone ignored)."""
    return F.to_timestamp_ntz(_parse_date_udf(date_value), F.lit("yyyy-MM-dd HH:mm:ss"))
