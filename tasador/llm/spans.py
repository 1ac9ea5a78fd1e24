"""Columns of text spans: arrays of kind, code-point start, exclusive end, score and origin."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"
SPANS_ARROW = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("base", pa.bool_())]
    )
)

#: kind, start, end, score, and whether the span comes from a base pattern.
Span = tuple[str, int, int, float, bool]


def found_spans(text: Column, find: Callable[[str], list[Span]]) -> Column:
    """The spans that ``find`` returns for each text; an empty array for a null text."""
    names = ("kind", "start", "end", "score", "base")

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = ([dict(zip(names, span)) for span in find(text.as_py() or "")] for text in texts)
        return pa.array(list(rows), SPANS_ARROW)

    return spans(text)


def joined_spans(spans: Column) -> Column:
    """kind:start:end of the spans in their order, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Number of base spans of a kind."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("long")
