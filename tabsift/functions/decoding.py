"""Decode file contents from UTF-8 or any single-byte code page that extends ASCII.

Spark's built-in ``decode`` supports few encodings, and its string functions silently replace invalid UTF-8.
Code pages are therefore decoded as Latin-1, which preserves every byte, and translated character by character.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ASCII = bytes(range(128)).decode()


def try_decode(raw: Column, encoding: str) -> Column:
    """Decode the bytes in ``raw``, or return null if they are invalid in ``encoding``."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return F.try_validate_utf8(raw)
    char_map = dict(zip(map(chr, range(256)), _code_page(encoding), strict=True))
    text = F.decode(raw.cast("binary"), "ISO-8859-1")
    if undefined := "".join(
        byte for byte, char in char_map.items() if char == _REPLACEMENT_CHAR
    ):
        text = F.when(~text.rlike(f"[{undefined}]"), text)
    translations = {
        byte: char
        for byte, char in char_map.items()
        if char not in (byte, _REPLACEMENT_CHAR)
    }
    return (
        F.translate(text, "".join(translations), "".join(translations.values()))
        if translations
        else text
    )


def _code_page(encoding: str) -> list[str]:
    """Return the decoded character for each of the 256 byte values."""
    decoder = codecs.getincrementaldecoder(encoding)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if set(map(len, characters)) != {1} or not "".join(characters).startswith(_ASCII):
        raise ValueError(
            f"An encoding must be UTF-8, or extend ASCII with one byte per character: {encoding}"
        )
    return characters
