"""Text normalization for fuzzy matching. The warehouse load always compares text exactly."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_unaccented(text: Column | str) -> Column:
    """Apply ``normalize_text``, collapse whitespace and strip composed or decomposed accents."""
    cleaned = F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), r"\s+", " ")
    return F.translate(
        normalize_text(cleaned),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
