"""HTML post bodies to plain text.

``html_to_text`` runs inside the JVM as two kinds of built-in expressions:
one regular-expression pass removes markup, then a fixed table of entities
is decoded, ``&amp;`` last so that ``&amp;lt;`` becomes ``&lt;``.  No
separator replaces a removed tag, blanks and line breaks stay, and a ``<``
that does not start a tag stays.

Markup removed, scanning left to right, case-insensitive, shortest match:
a comment; a script or style element with its content; any other tag
(``<``, optional ``/``, a letter or ``!``, then anything but ``>`` up to
``>``).  A ``>`` inside an attribute value ends the tag early; the exact
mode (``html_to_text_exact``) uses Python's HTML parser in Arrow batches for
such pages and decodes every named entity.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Markup to delete: comments, script and style elements, then any tag.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|</?[a-z!][^>]*>"
)

# Entities decoded after markup removal, in this order; "&amp;" comes last.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&copy;", "©"),
    ("&middot;", "·"),
    ("&amp;", "&"),
]


def html_to_text(col: Column | str) -> Column:
    """Plain text of an HTML column; a NULL page gives an empty string."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.coalesce(c, F.lit("")), MARKUP_PATTERN, "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _exact_udf():
    """Arrow-batched UDF around Python's HTML parser.

    Everything the workers run is defined here, so it ships with the UDF and
    the workers need no copy of this package.
    """

    def page_text(page):
        from html.parser import HTMLParser

        if page is None:
            return ""

        class Text(HTMLParser):
            def __init__(self):
                super().__init__(convert_charrefs=True)
                self.parts = []
                self.skip = 0

            def handle_starttag(self, tag, attrs):
                if tag in ("script", "style"):
                    self.skip += 1

            def handle_endtag(self, tag):
                if tag in ("script", "style") and self.skip:
                    self.skip -= 1

            def handle_data(self, data):
                if not self.skip:
                    self.parts.append(data)

        parser = Text()
        parser.feed(page)
        parser.close()
        return "".join(parser.parts)

    def texts(pages):
        return pages.map(page_text)

    return F.pandas_udf(texts, StringType())


def html_to_text_exact(col: Column | str) -> Column:
    """Plain text by Python's HTML parser, run on Arrow batches of rows.

    Comments, scripts and styles are dropped and every named or numeric
    entity is decoded; a NULL page gives an empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _exact_udf()(c)


class HtmlToText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that writes the plain text of an HTML column.

    ``exact=False`` keeps the work in the JVM (``html_to_text``);
    ``exact=True`` uses the HTML parser (``html_to_text_exact``).
    """

    exact = Param(Params._dummy(), "exact", "use a full HTML parser", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, exact: bool = False):
        super().__init__()
        self._setDefault(exact=False)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str | None = None, outputCol: str | None = None, exact: bool = False):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        conv = html_to_text_exact if self.getOrDefault(self.exact) else html_to_text
        return dataset.withColumn(self.getOutputCol(), conv(F.col(self.getInputCol())))
