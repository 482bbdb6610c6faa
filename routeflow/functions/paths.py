"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uri_to_path(uri: Column) -> Column:
    """Decode a percent-encoded URI reported by Spark into a file system path."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def safe_folder_name(text: Column) -> Column:
    """Return ``text`` if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(text.rlike(r"\A[A-Za-z0-9][\w.-]{0,62}\z"), text).otherwise(
        F.sha2(text, 256)
    )
