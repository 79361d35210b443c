"""Expressions for normalizing and comparing strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_FILE_TOKEN_LENGTH = 64


def stripped(text: Column) -> Column:
    """Trim all leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    # Fast path: most values start and end with visible ASCII, and checking is much cheaper than trimming.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def letters_key(text: Column) -> Column:
    """Normalize ``text`` by keeping only its ASCII letters, lowercased."""
    return ascii_lower(F.regexp_replace(text, "[^A-Za-z]+", ""))


def caption_key(text: Column) -> Column:
    """Normalize ``text`` by keeping only its ASCII letters and digits, lowercased."""
    return ascii_lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def file_token(text: Column) -> Column:
    """Sanitize ``text`` into a portable file name component that is safe from path traversal.

    The result never starts with '_', which Spark and Hadoop treat as hidden. If sanitizing changes the
    value, a hash of the original is appended to avoid name collisions.
    """
    sanitized = F.regexp_replace(
        F.regexp_replace(text, "[^A-Za-z0-9 _-]", "_"), r"\A_", "x"
    )
    sanitized = F.substring(sanitized, 1, _FILE_TOKEN_LENGTH)
    return F.when(sanitized == text, text).otherwise(
        F.concat_ws("-", sanitized, F.substring(F.sha2(text, 256), 1, 24))
    )
