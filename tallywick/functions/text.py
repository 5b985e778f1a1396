"""Column expressions for line splitting, tokenization and word length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    encode,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    split,
    when,
)


def split_fields(line: Column, separator: str) -> Column:
    """Split on ``separator`` (a space or a comma) and drop trailing empty fields.

    Leading and interior empty fields are preserved. An empty line yields one empty field, while a
    line containing only separators yields none.
    """
    trimmed = regexp_replace(line, rf"(?<!{separator}){separator}++\z", "")
    return (
        when(~line.endswith(separator), split(line, separator))
        .when(trimmed != "", split(trimmed, separator))
        .otherwise(array())
    )


def split_words(text: Column | str) -> Column:
    """Split text into space-separated words, preserving case and punctuation."""
    return split_fields(col(text) if isinstance(text, str) else text, " ")


def split_lines(text: Column) -> Column:
    """Split text into lines the way a text file reader does.

    Lines end at LF, CR or CRLF. A trailing line ending adds no line, and empty text has no lines.
    """
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    lines = split(normalized, "\n")
    is_last_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.slice(lines, 1, array_size(lines) - is_last_empty.cast("int"))


def utf16_length(word: Column | str) -> Column:
    """Return the length in UTF-16 code units; characters above U+FFFF count as 2."""
    is_ascii = length(word) == octet_length(word)
    code_units = shiftright(octet_length(encode(word, "UTF-16BE")), 1)
    return when(is_ascii, octet_length(word)).otherwise(code_units)
