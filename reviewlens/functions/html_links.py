"""Anchor extraction from HTML pages with the standard-library HTML parser.

A regular expression would misread anchors written inside comments, scripts and styles,
unquoted or single-quoted attributes and character references, so each page goes through a
real parser. This is the one per-row Python step of link extraction; it runs in Arrow
batches on the executors, and everything after it is built-in Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

# Ship this module's code with the functions that run on executors, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _AnchorCollector(HTMLParser):
    """Collects the href of every <a> start tag, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                # An attribute written without a value is present and empty.
                href = "" if value is None else value
                break
        self.hrefs.append(href)


def anchor_hrefs(html: str) -> list[str | None]:
    """href of each <a> element (None when it has none), as an HTML parser sees the page."""
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@F.pandas_udf(T.ArrayType(T.StringType()))
def _page_hrefs(html: pd.Series) -> pd.Series:
    return html.map(lambda h: None if h is None else anchor_hrefs(h))


def page_hrefs(html: Column) -> Column:
    """``array<string>`` of the page's anchor hrefs in document order (NULL for NULL html)."""
    return _page_hrefs(html)
