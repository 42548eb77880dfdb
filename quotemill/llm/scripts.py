"""Map Unicode code points to scripts (writing systems)."""

import unicodedata
from functools import cache

import numpy as np

from quotemill.llm.words import NUM_CODE_POINTS

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)],
}

# Script names, indexed by script id. "other" covers the letters of all unlisted scripts.
SCRIPTS = ("no letter", "other", *SCRIPT_RANGES)


@cache
def script_table() -> np.ndarray:
    """Return the script id of each letter and combining mark, and 0 for other code points."""
    table = np.ones(NUM_CODE_POINTS, np.uint8)
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(script)
    categories = map(unicodedata.category, map(chr, range(NUM_CODE_POINTS)))
    return table * np.fromiter((category[0] in "LM" for category in categories), bool)
