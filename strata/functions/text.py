"""Label normalisation.

Hand-filled sheets pad labels with ordinary spaces, no-break spaces (U+00A0) and em
spaces (U+2003). Spark's ``trim`` removes only U+0020, so the edges are stripped with the
Unicode class of space separators instead. Tabs are control characters, not space
separators, and are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode space separators (category Zs). `\z` anchors at the
# very end of the text, so a label ending in a line break is not trimmed.
EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def trim_unicode_spaces(col: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators; NULL stays NULL."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_SPACES, "")


def normalize_label(col: Column | str) -> Column:
    """Trim Unicode space separators from both ends, then lower-case."""
    return F.lower(trim_unicode_spaces(col))
