"""XML column functions for client A transaction documents.

Documents may lack a root element, carry comments (some with tag-like text) and
hold truncated records, so records are cut out of the text with a regular
expression and only then parsed one by one with ``from_xml``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge import schemas as S

# A complete comment. An unterminated "<!--" is left in place.
COMMENT_PATTERN = r"(?s)<!--.*?-->"

# Opening tag of a record: <Transaction> or <Transaction attr="...">, never <TransactionID>.
OPEN_TAG_PATTERN = r"<Transaction(?:\s[^>]*)?>"

# A complete record: an opening tag, then text and tags that are neither the closing tag
# nor another opening tag, then </Transaction>. The body is an unrolled, possessive loop
# so that matching long records never backtracks or recurses per character.
RECORD_PATTERN = (
    r"<Transaction(?:\s[^>]*+)?>[^<]*+(?:<(?!/Transaction>|Transaction[\s>])[^<]*+)*+</Transaction>"
)


def strip_comments(text: Column) -> Column:
    return F.regexp_replace(text, COMMENT_PATTERN, "")


def records(text: Column) -> Column:
    """Array of complete <Transaction> records in a comment-free document, in text order."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0))


def count_open_tags(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(OPEN_TAG_PATTERN), F.lit(0)))


# Element names the parser binds to. The parser matches names ignoring case, so a tag
# that equals one of these only when case is ignored (e.g. <transactionID>) is renamed
# with a leading underscore first; it then counts as the unknown element it is.
KNOWN_ELEMENTS = (
    "TransactionID", "Transaction", "OrderID", "OrderDate", "Order", "CustomerID", "Customer",
    "FirstName", "LastName", "Name", "Email", "Items", "Item", "SKU", "Description", "Quantity",
    "UnitPrice", "Payment", "Method", "Amount",
)
_NAMES = "|".join(KNOWN_ELEMENTS)
CASE_VARIANT_TAG = r"<(/?)(?!(?:" + _NAMES + r")[\s/>])((?i:" + _NAMES + r"))(?=[\s/>])"


def exact_names_only(record: Column) -> Column:
    """Rename tags that match a known element name only when case is ignored."""
    return F.regexp_replace(record, CASE_VARIANT_TAG, "<$1_$2")


def parse_transaction(record: Column, extra_options: dict | None = None) -> Column:
    """Parse one record into the silver-facing struct; unknown elements are ignored.

    Text is entity-decoded by the parser; attributes stay as written. Malformed
    records give a struct of NULLs.
    """
    options = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
    options.update(extra_options or {})
    return F.from_xml(exact_names_only(record), S.XML_TRANSACTION_DDL, options)


def text(c: Column) -> Column:
    """Element text without surrounding white space; NULL when absent or empty."""
    return F.nullif(F.trim(c, F.lit(" \t\r\n")), F.lit(""))
