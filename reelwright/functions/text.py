"""Text cleaning and tokenization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A term is a sequence of two or more letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Prefixes of the promotional footers in the service's video descriptions.
FOOTER_MARKERS = (
    "\n\nSUBSCRIBE",
    "\n\nWatch on Quorvane",
    "\r\n\r\nAbout Quorvane",
    "\n\nAbout Quorvane",
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would only remove plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def terms(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase terms, preserving order, duplicates and stop words."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def match_key(title: Column | str) -> Column:
    """Normalize ``title`` into a join key: lowercase it and collapse punctuation and whitespace to single spaces."""
    return F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]+", " "))


def cut_footer(
    description: Column | str, markers: tuple[str, ...] = FOOTER_MARKERS
) -> Column:
    """Truncate ``description`` at the first occurrence of any of ``markers`` and strip surrounding whitespace."""
    return strip(F.split(description, "|".join(map(re.escape, markers)), 2)[0])


def show_name(video_title: Column | str) -> Column:
    """Extract the show name from a video title such as ``Name | Official Trailer``."""
    return F.substring_index(video_title, " | ", 1)
