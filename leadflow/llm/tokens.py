"""Byte-level BPE: documents to token ids and back to their bytes.

Encoding runs in the tiktoken library with a local vocabulary file. Long texts are
first cut where no match of the split pattern can reach across, so that one very
long document doesn't need one very long call, and the ids stay the same.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.common import tokenizer_file

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Between a word and a space before another word: a match ends here and the next begins.
SAFE_CUT = re.compile(r"(?<=\w)(?= \w)")
PIECE_CHARS = 1 << 16
#: A run of what the split pattern takes for blanks that is too long for its look-ahead.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{%d,}" % PIECE_CHARS)


def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def json_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary saved by the tokenizers library.

    Its tokens spell bytes as printable characters: printable bytes stand for
    themselves and the others, in order, for the characters from 256 on. Ids are in
    order of merging, so they serve as ranks. Special tokens are ordinary text.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_file(path)
    special = {token.content for token in vocabulary.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in vocabulary.get_vocab().items() if token not in special}
    return tiktoken.Encoding("json", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """`text` in pieces of about `size` characters that encode apart as they do together."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text. The pattern takes a run of blanks but for its last, if text follows, as one match."""
    parts, start = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) > PIECE_CHARS else ():
        end = run.end() - (run.end() < len(text))
        parts += map(encoding.encode_ordinary, safe_pieces(text[start:run.start()]))
        parts.append(encoding._encode_single_piece(text[run.start():end]))
        start = end
    parts += map(encoding.encode_ordinary, safe_pieces(text[start:]))
    return np.concatenate([np.array(part, np.int32) for part in parts])


def encode_batch(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    """The ids of each text; the parts they are joined from are freed on return."""
    ids = [encode_text(encoding, text.as_py()) for text in texts]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode_documents(docs: DataFrame, rank_file: str | None = None, text_col: str = "text",
                     out_col: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text as array `out_col`.

    A null or empty text gives an empty array; repeated rows are encoded alike.
    `out_col` replaces an input column of that name. `rank_file` is a path that every
    executor can open (default: byte_bpe_50k.tiktoken in TOKENIZER_DIR).
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = rank_encoding(tokenizer_file(rank_file, "byte_bpe_50k.tiktoken"))
        for texts in batches:
            yield encode_batch(encoding, texts)

    return docs.withColumn(out_col, encode(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def decode_documents(docs: DataFrame, rank_file: str | None = None, ids_col: str = "token_ids",
                     out_col: str = "decoded") -> DataFrame:
    """`docs` with the bytes that the ids in `ids_col` stand for as binary `out_col`.

    Bytes, not text: ids cut anywhere decode too, even within a character. Null ids
    give no bytes.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = rank_encoding(tokenizer_file(rank_file, "byte_bpe_50k.tiktoken"))
        for ids in batches:
            yield pa.array([encoding.decode_bytes(row.values.to_numpy().tolist()) for row in ids], pa.binary())

    return docs.withColumn(out_col, decode(F.coalesce(F.col(f"`{ids_col}`"), F.array().cast("array<int>"))))
