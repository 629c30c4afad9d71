"""HTML removal as an Arrow-batched pandas UDF.

Spark has no HTML parser, so this is one of the few Python kernels: the
standard library's ``html.parser`` keeps every text node (script and style
bodies included, comments and tags excluded), each followed by one space, and
decodes named and numeric character references.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vitrine.session import ship_package


#: Formatting tags without attributes. They only end a text node, so texts with no other markup need no parser.
_PLAIN_TAG = re.compile(r"</?(?:p|br|b|i|u|em|strong|ul|ol|li|div|span|h[1-6]|table|tbody|tr|td|th)>|<br ?/>")


class _TextNodes(HTMLParser):
    """Collects text nodes. The parser may hand over one node in pieces; only markup ends a node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [""]

    def handle_data(self, data: str) -> None:
        self.nodes[-1] += data

    def _end_node(self, *_) -> None:
        self.nodes.append("")

    handle_starttag = handle_endtag = handle_startendtag = _end_node
    handle_comment = handle_decl = handle_pi = unknown_decl = _end_node


def strip_html_text(value: str | None) -> str | None:
    """Visible text of an HTML fragment, references decoded, outer white space removed."""
    if value is None:
        return None
    nodes = _PLAIN_TAG.split(value) if "<" in value else [value]
    if any("<" in node for node in nodes):
        parser = _TextNodes()
        parser.feed(value)
        parser.close()
        nodes = parser.nodes
    elif "&" in value:
        nodes = map(unescape, nodes)
    return " ".join(filter(None, nodes)).strip()


@pandas_udf(StringType())
def _strip_html_udf(values: pd.Series) -> pd.Series:
    return values.map(strip_html_text, na_action="ignore")


def strip_html(text: Column) -> Column:
    """Column form of :func:`strip_html_text`; NULL stays NULL."""
    ship_package()
    return _strip_html_udf(text)
