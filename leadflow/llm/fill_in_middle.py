"""Fill-in-the-middle training texts: a document's middle lines moved behind its end.

The lines of a text form an indexable skip list. Its bottom lane has one node for each
line, and every lane above has one for `STRIDE` nodes of the lane below; each node carries
its width in lines and in code points. Going down from the top lane, the widths passed
add up to the exact place of any line boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STRIDE = 16
FIELDS = {"n_lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "text": pa.string()}


class LineSkipList:
    """Finds the code point at which any number of whole lines of a text end."""

    def __init__(self, text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.flatnonzero(data == ord("\n")) + 1
        starts = np.append(0, ends) if len(data) and data[-1] != ord("\n") else np.append(0, ends[:-1])
        chars = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64) if len(data) else np.empty(0, np.int64)
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(self.lanes[-1][0]) > STRIDE:
            self.lanes.append(tuple(np.add.reduceat(width, np.arange(0, len(width), STRIDE)) for width in self.lanes[-1]))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def chars_before(self, line: int) -> int:
        """The code points in the first `line` lines."""
        node = chars = 0
        for lines, widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(lines) and lines[node] <= line:
                line -= int(lines[node])
                chars += int(widths[node])
                node += 1
        return chars


def rearrange(text: str, first: int, second: int, plain: bool, suffix_first: bool) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, code points of prefix and middle, and the new text; cuts are `first` and `second` modulo lines + 1."""
    lines = LineSkipList(text)
    if plain or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(lines), "plain", None, None, text
    start, end = (lines.chars_before(cut) for cut in sorted((first % (len(lines) + 1), second % (len(lines) + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if suffix_first:
        return len(lines), "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(lines), "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text", out_col: str = "filled") -> DataFrame:
    """`docs` with each whole text cut at two line boundaries and rearranged, as struct `out_col`.

    Its fields are `n_lines`; `form`; `prefix_chars` and `middle_chars`, in code points;
    and the new `text`. About `percent` of the documents are rearranged, and of these
    `suffix_first_percent` start with the suffix (form `spm`) and the others with the
    prefix (`psm`). `seed` and the id alone decide, so that a repeated run gives the same
    texts, repeated rows are cut alike, and all rows without an id draw the same numbers.
    Texts that are null, empty or hold one of the marks stay as they are (`plain`; null
    becomes empty), with null widths. `out_col` replaces an input column of that name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    first, second, rate, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))

    @F.arrow_udf("struct<n_lines: long, form: string, prefix_chars: long, middle_chars: long, text: string>")
    def rearranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *choices in batches:
            rows = [rearrange(text.as_py(), *choice) for text, *choice in zip(texts, *(column.to_pylist() for column in choices))]
            yield pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*rows) if rows else [()] * len(FIELDS), FIELDS.values())], [*FIELDS])

    return docs.withColumn(out_col, rearranged(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), first, second,
                                               rate % 100 >= percent, order % 100 < suffix_first_percent))


def restored(text: Column | str, form: Column | str) -> Column:
    """The original text of a rearranged one."""
    text, form = (F.col(value) if isinstance(value, str) else value for value in (text, form))
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
