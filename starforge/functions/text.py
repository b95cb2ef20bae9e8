"""Column expressions for strings."""

import codecs
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement through Latin Extended-B.
_ACCENTED_LATIN = range(0xC0, 0x250)


def concat_name_parts(*parts: str) -> Column:
    """Concatenate name columns with single spaces. Nulls become empty strings, so their separators remain."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def fixed_width(text: Column, width: int) -> Column:
    """Truncate or right-pad with spaces to `width` code points, like a `char(width)` column."""
    return F.rpad(text, width, " ")


def ignoring_case(text: Column) -> Column:
    """Normalize text to emulate a collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def match_form(text: Column) -> Column:
    """Build a match key of lowercase letters and digits without Latin accents, or null if none remain."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in _ACCENTED_LATIN
    }
    unaccented = _translate_non_ascii(F.lower(text), base_chars)
    return F.nullif(
        F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]|[\u0300-\u036f]", ""),
        F.lit(""),
    )


def decode_text(data: Column, encoding: str) -> Column:
    """Decode UTF-8 or any single-byte code page. Undefined bytes become U+FFFD.

    Spark supports only a few character sets, so a code page is first decoded as Latin-1, which preserves
    byte values, and the characters that differ between the two encodings are then translated.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(data.cast("string"))
    decoder = codecs.getincrementaldecoder(encoding)
    char_map = {
        chr(byte): decoder("replace").decode(bytes([byte])) for byte in range(256)
    }
    if not all(char_map.values()):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte code page")
    return _translate_non_ascii(F.decode(data, "ISO-8859-1"), char_map)


def _translate_non_ascii(text: Column, char_map: dict[str, str]) -> Column:
    replacements = {old: new for old, new in char_map.items() if old != new}
    translated = F.translate(
        text, "".join(replacements), "".join(replacements.values())
    )
    if any(old.isascii() for old in replacements):
        return translated
    # Translation costs a lookup per character, so skip it in the common all-ASCII case.
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(translated)
