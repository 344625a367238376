"""Parse numbered language model replies and extract question topics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatline.functions.text import strip
from karatline.rules import TOPICS

# Matches any number followed by a dot and whitespace, even mid-sentence.
_LOOSE_ITEM_PATTERN = r"(?U)(?<!\d)\d++\.\s+"
# Fragments up to this length are noise from the split, not answers.
_MAX_NOISE_LENGTH = 2


def _strip_reply(reply: Column | str) -> Column:
    return strip(F.coalesce(reply, F.lit("")))


def split_reply_loosely(reply: Column | str) -> Column:
    """Split a reply on every marker such as `12. ` into an array whose n-th element answers question n.

    The stored answers were parsed this way. A sentence that ends in a price is also split,
    which shifts all later answers; `extract_numbered_item` avoids this problem.
    """
    fragments = F.transform(F.split(_strip_reply(reply), _LOOSE_ITEM_PATTERN), strip)
    return F.filter(fragments, lambda fragment: F.length(fragment) > _MAX_NOISE_LENGTH)


def extract_numbered_item(reply: Column | str, item_number: int) -> Column:
    """Extract the first item whose line starts with `item_number`, a dot and whitespace; null if none."""
    pattern = rf"(?Umsd)^{item_number}\.(?=\s)(.*?)(?=^[0-9]++\.\s|\z)"
    return F.nullif(strip(F.regexp_extract(_strip_reply(reply), pattern, 1)), F.lit(""))


def extract_topic(question: Column | str) -> Column:
    """Return the first keyword in `TOPICS` that the question contains, ignoring case; null if none."""
    lowered = F.lower(question)
    return F.coalesce(*(F.when(lowered.contains(topic), topic) for topic in TOPICS))
