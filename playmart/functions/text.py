"""Text normalization for titles and names, and user agent parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, nullif, regexp_extract, trim

# Example: App/12.6 (Phone; System 13) Engine/412, optionally wrapped in quotes.
_USER_AGENT = r'^"?([^/"]+)/[^ ]+ \(([^;)]+)'


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def canonicalize_name(name: str) -> Column:
    """Convert the name to Unicode NFC, then apply ``normalize_text``.

    Spark has no built-in NFC function, so non-ASCII text is passed to its bundled ICU library.
    """
    nfc_sql = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {name}, false)"
    return normalize_text(
        expr(f"IF(octet_length({name}) > length({name}), {nfc_sql}, {name})")
    )


def parse_user_agent(user_agent: Column | str) -> dict[str, Column]:
    """Extract the ``app`` and ``device`` type from a user agent; null for unrecognized formats."""
    return {
        name: nullif(regexp_extract(user_agent, _USER_AGENT, group), lit(""))
        for group, name in enumerate(("app", "device"), start=1)
    }
