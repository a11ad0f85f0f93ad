"""Formatting for chat messages and their webhook payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, struct, to_json

from lateline.functions.columns import ColumnOrName, as_column

# Markdown message templates. Names are interpolated without escaping.
MESSAGE_HEADER = "🚄 **Active {} trips with delays**:\n"
TRIP_HEADER = "\n**From {} to {}**\n"
STOP_LINE = "- **{}**: Arrival: {}, Delay: +{} min\n"
ERROR_MESSAGE = "❌ Error fetching real-time data: {}"
BAD_DOWNLOAD_MESSAGE = "❌ Error downloading or extracting GTFS files: {}"
MISSING_FILES_MESSAGE = "❌ Required GTFS files are missing."
DIGEST_MESSAGE = "🚄 **{} on {}**: {} of {} runs were late."

# Maximum number of characters that a chat webhook accepts in one post.
CHUNK_LIMIT = 2000


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Replace each `{}` in the template with the next value, returning null if any value is null."""
    first, *rest = template.split("{}")
    parts = [lit(first)]
    for value, text in zip(values, rest, strict=True):
        parts += [as_column(value).cast("string"), lit(text)]
    return concat(*parts)


def json_payload(message: ColumnOrName) -> Column:
    """Build the webhook request body: a JSON object with the single key `content`."""
    return to_json(struct(as_column(message).alias("content")))


def text_chunks(message: ColumnOrName, limit: int = CHUNK_LIMIT) -> Column:
    """Split a message losslessly into an array of chunks of at most `limit` code points.

    Each chunk is the remaining text if it fits, otherwise as many whole lines as fit, otherwise
    `limit` code points of a line that is too long.
    """
    chunk_pattern = rf"(?s).{{1,{limit}}}+\z|.{{0,{limit - 1}}}\n|.{{{limit}}}"
    return regexp_extract_all(message, lit(chunk_pattern), 0)
