"""Unicode-aware text cleaning. Spark's ``trim`` and ``initcap`` only recognize the ASCII space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    initcap,
    lit,
    nullif,
    regexp_replace,
    replace,
    rlike,
    upper,
    when,
)

# The 29 whitespace characters, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_MARKER = "\x01"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return _when_already_trimmed(text).otherwise(btrim(text, lit(WHITE_SPACE)))


def title(text: Column | str) -> Column:
    """Title-case each run of cased letters: ``o'neil-3m`` becomes ``O'Neil-3M``.

    ``initcap`` only starts a word after a space, so a marker and a space are temporarily inserted at the other
    word boundaries. Marker characters already in the text are escaped the same way to preserve them.
    """
    delimited = regexp_replace(
        text, f"{_MARKER}|[^ {_CASED}](?=[{_CASED}])", f"$0{_MARKER} "
    )
    return replace(initcap(delimited), lit(f"{_MARKER} "))


def strip_title(text: Column | str) -> Column:
    """Trim and title-case text. Used for names and places."""
    return title(strip(text))


def strip_upper(text: Column | str) -> Column:
    """Trim and uppercase text. Used for codes and categories."""
    return upper(strip(text))


def clean_id(text: Column | str) -> Column:
    """Normalize a business id for use as a join key: trim it, preserve case and convert blanks to null."""
    return _when_already_trimmed(text).otherwise(
        nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    )


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return clean_id(text).isNotNull()


def full_match(text: Column | str, pattern: str) -> Column:
    r"""Match the entire string. ``\z`` is needed because ``$`` also matches before a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return an escaped SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _when_already_trimmed(text: Column | str) -> Column:
    """Build a fast-path ``when`` for text with printable ASCII at both ends. Several times faster than trimming."""
    text = col(text) if isinstance(text, str) else text
    last_byte = text.cast("binary").substr(-1, 1)
    return when(text.between("!", "~") & last_byte.between(b"!", b"~"), text)
