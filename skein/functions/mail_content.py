"""Body text and attached files of whole messages, as one Arrow-batched UDF.

A message is read once. Its body is the first text/plain part that isn't an attachment, at any depth, else
the first such text/html part. Of attached files only digest, size and name leave the UDF, so that file
contents never pass through a shuffle. A message that can't be read gives an error text, never a failed job.
"""

from __future__ import annotations

import hashlib
from email import message_from_bytes
from email.message import Message
from email.utils import collapse_rfc2231_value

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

ATTACHMENT = StructType(
    [StructField("sha256", StringType()), StructField("size_bytes", LongType()), StructField("file_name", StringType())]
)
CONTENT = StructType(
    [
        StructField("content_type", StringType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
        StructField("attachments", ArrayType(ATTACHMENT)),
    ]
)
BODY_TYPES = ("text/plain", "text/html")


def decode_body(part: Message) -> tuple[str | None, str | None]:
    """Text of a part and an error: its charset applied strictly, line ends as ``\\n``, outer blanks dropped."""
    charset = part.get_content_charset("utf-8")
    try:
        text = part.get_payload(decode=True).decode(charset)
        # Some charsets decode to lone surrogates, which no UTF-8 column can hold.
        text.encode("utf-8")
    except LookupError:
        return None, f"unknown charset {charset}"
    except ValueError:
        return None, f"bytes that are invalid in {charset}"
    return text.replace("\r\n", "\n").strip(), None


def _file(part: Message) -> dict:
    # An attached message is kept as it was written; other parts have their transfer encoding undone.
    inner = part.get_payload()
    content = b"".join(m.as_bytes() for m in inner) if part.is_multipart() else part.get_payload(decode=True)
    name = part.get_param("filename", header="content-disposition")
    return {
        "sha256": hashlib.sha256(content).hexdigest(),
        "size_bytes": len(content),
        "file_name": None if name is None else collapse_rfc2231_value(name).encode("utf-8", "replace").decode(),
    }


def read_message(raw: bytes | None) -> dict:
    """Body and attached files of one message."""
    out = {"content_type": None, "body": None, "error": "no text part", "attachments": []}
    try:
        parts = list(message_from_bytes(raw or b"").walk())
        attached = [p.get_content_disposition() == "attachment" for p in parts]
        out["attachments"] = [_file(p) for p, is_file in zip(parts, attached) if is_file]
        for kind in BODY_TYPES:
            found = [p for p, is_file in zip(parts, attached) if not is_file and p.get_content_type() == kind]
            if found:
                out["content_type"] = kind
                out["body"], out["error"] = decode_body(found[0])
                break
    except Exception as e:  # a malformed message is data, not a fault of the job
        out["error"] = f"unreadable message: {type(e).__name__}"
    return out


@F.pandas_udf(CONTENT)
def message_content(raw: pd.Series) -> pd.DataFrame:
    """Arrow UDF: ``content_type, body, error, attachments`` of each raw message."""
    return pd.DataFrame([read_message(m) for m in raw], columns=CONTENT.fieldNames())


def letter_runs(text: Column, content_type: Column) -> Column:
    """Lower-cased words of a body, in order: runs of letters of any script, HTML tags taken as blanks."""
    plain = F.when(content_type == "text/html", F.regexp_replace(text, "<[^>]*>", " ")).otherwise(text)
    return F.transform(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def linked_hosts(text: Column) -> Column:
    """Lower-cased hosts of all http and https links in a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit("(?i)https?://([a-z0-9.-]+)"), F.lit(1)), F.lower)
