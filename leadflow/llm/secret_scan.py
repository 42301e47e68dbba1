"""Secret detection with a trigram index in front of regular expressions.

From each rule's expression a Boolean query is derived: which trigrams, in which
alternatives, every match must contain. Each block of documents gets an inverted index
of the trigrams that the rules ask for; intersecting its postings leaves the candidates
that the expression itself then verifies. A rule without mandatory trigrams reads every
document of the block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `least` characters are secrets."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Forms that only secrets have: key files, signed web tokens, access tokens of code hosts and chats.
MORE_RULES = (
    # Up to the END line, whatever lies between; without one, as far as headers, base64 and (escaped) line breaks go.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
                        r"|(?:(?:Proc-Type|DEK-Info):[^\n\\]*+|[A-Za-z0-9+/=\s\\])*+)"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<kind: string, start: int, end: int>>"


def literal_runs(pattern: str, most: int = 64) -> list[set[str]]:
    """For each stretch of fixed text in `pattern` its spellings, one of which every match contains."""
    runs, current = [], {""}

    def close() -> None:
        nonlocal current
        runs.append(current)
        current = {""}

    def spellings(items) -> set[str] | None:
        """All that `items` can match, if these are few."""
        found = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                options = {chr(value)}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                options = {chr(v) for _, v in value}
            elif kind is op.SUBPATTERN:
                options = spellings(value[-1])
            elif kind is op.BRANCH:
                parts = [spellings(part) for part in value[1]]
                options = None if None in parts else set().union(*parts)
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                options = spellings(value[2])
                options = None if options is None else options | {""}
            else:
                options = None
            if options is None or len(found) * len(options) > most:
                return None
            found = {a + b for a in found for b in options}
        return found

    for item in parser.parse(pattern):
        options = spellings([item])
        if options is None or len(current) * len(options) > most:
            close()
        if options is not None:
            current = {a + b for a in current for b in options}
    close()
    return runs


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What each match contains, in lower case: for every stretch, all trigrams of one alternative."""
    query = []
    for run in literal_runs(pattern):
        ways = {frozenset(way.lower()[i:i + 3] for i in range(len(way) - 2)) for way in run}
        if frozenset() not in ways:
            query.append([way for way in sorted(ways, key=sorted) if not any(other < way for other in ways)])
    return query


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


class BlockIndex:
    """For each trigram marked in `asked` its postings: the texts of a block that have it."""

    def __init__(self, texts: list[bytes], asked: np.ndarray):
        self.everything = np.arange(len(texts))
        ends = np.cumsum([len(text) + 1 for text in texts])
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n\n\n", np.uint8).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(asked[codes])
        self.postings = {}
        found, owners = codes[at], np.searchsorted(ends, at, side="right")
        for code in np.unique(found):
            self.postings[int(code)] = np.unique(owners[found == code])

    def candidates(self, query: list[list[frozenset[str]]]) -> np.ndarray:
        found = self.everything
        for ways in query:
            having = [reduce(np.intersect1d, (self.postings.get(_code(t), found[:0]) for t in way)) for way in ways]
            found = np.intersect1d(found, np.concatenate(having))
        return found


def _blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """`texts` in blocks of about `size` characters, so that an index stays small."""
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars > size:
            yield block
            block, chars = [], 0
    yield block


class Scanner:
    """Finds the spans of some rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.plans = [(n, rule, rule.compiled(), trigram_query(rule.pattern)) for n, rule in enumerate(rules)]
        self.asked = np.zeros(1 << 24, bool)
        self.asked[[_code(t) for *_, query in self.plans for ways in query for way in ways for t in way]] = True

    def spans(self, texts: list[str]) -> list[list[dict]]:
        index = BlockIndex([text.encode() for text in texts], self.asked)
        found = [[] for _ in texts]
        for n, rule, pattern, query in self.plans:
            for i in index.candidates(query):
                found[i] += [(m.start(), n, m.end(), rule.kind) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(row)] for row in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                 out_col: str = "spans") -> DataFrame:
    """`docs` with the kind, start and end of every secret in its whole text as array `out_col`.

    Positions count code points and the end is the first behind the secret; spans are in
    order of start, then of the rules, and those of different rules may overlap. A null
    or empty text has none. Every row is scanned by itself, repeated or without an id;
    an input column named `out_col` is replaced.
    """
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array([row for block in _blocks(texts) for row in scanner.spans(block)], kind)

    return docs.withColumn(out_col, scan(F.col(f"`{text_col}`")))


def redacted(text: str | None, spans: list[dict], mark: str) -> str | None:
    """`text` with `mark` in place of each stretch that `spans`, in order of start, cover."""
    if not spans:
        return text
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end:span["start"]], mark]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def redact_secrets(docs: DataFrame, mark: str = "[secret]", text_col: str = "text",
                   spans_col: str = "spans") -> DataFrame:
    """`docs` with the spans in `spans_col` replaced by `mark` in `text_col`; null texts stay null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([redacted(text.as_py(), row.as_py(), mark) for text, row in zip(texts, spans)], pa.string())

    found = F.size(F.col(f"`{spans_col}`")) > 0
    text = F.col(f"`{text_col}`")
    return docs.withColumn(text_col, F.when(found, redact(text, F.col(f"`{spans_col}`"))).otherwise(text))
