"""URL and HTTP-answer expressions.

Images are saved under the text after the last ``/`` of their URL, query
strings and fragments included, with no extension added and no decoding.
Users match saved files to annotation rows by that name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: File names that cannot be written as a file inside the images folder.
UNUSABLE_FILE_NAMES = ("", ".", "..")

#: Longest file name, in bytes, that common file systems take.
MAX_NAME_BYTES = 255

#: Statuses after which a request is worth repeating (besides no answer at all).
RETRYABLE_STATUS = 429


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(url: str | Column) -> Column:
    """Text after the last '/'; a URL without '/' is its own file name."""
    return F.substring_index(_col(url), "/", -1)


def output_path(name: str | Column, folder: str = "images") -> Column:
    return F.concat(F.lit(folder + "/"), _col(name))


def is_valid_file_name(name: str | Column, max_bytes: int | None = None) -> Column:
    """Whether a file of that name can lie in the images folder; ``max_bytes`` limits its UTF-8 length."""
    usable = ~_col(name).isin(*UNUSABLE_FILE_NAMES)
    return usable if max_bytes is None else usable & (F.octet_length(_col(name)) <= max_bytes)


def host(url: str | Column) -> Column:
    """Text between the first '://' and the next '/', '?' or '#', lower-cased ('' without '://')."""
    return F.lower(F.regexp_extract(_col(url), r"://([^/?#]*)", 1))


def status_class(status: str | Column) -> Column:
    s = _col(status)
    return (F.when(s.isNull(), F.lit("none"))
            .otherwise(F.concat((F.floor(s / 100)).cast("string"), F.lit("xx"))))


def is_retryable(status: str | Column) -> Column:
    """429, any 5xx, or no answer: the request may succeed later."""
    s = _col(status)
    return s.isNull() | (s == RETRYABLE_STATUS) | s.between(500, 599)


def is_usable_answer(status: str | Column, error: str | Column) -> Column:
    """An answer whose body can be kept: no error and a status outside 400-599."""
    s = _col(status)
    return _col(error).isNull() & s.isNotNull() & ~s.between(400, 599)


def retry_after_seconds(error: str | Column) -> Column:
    """The N of an error text 'retry-after: N', else null."""
    text = F.regexp_extract(_col(error), r"^retry-after: (\d+)$", 1)
    return F.when(text != "", text.cast("bigint"))
