"""The digests that the corpus jobs return for given tables with odd rows, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadflow.llm import jobs
from leadflow.llm.tokens import json_encoding, rank_encoding

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows_of(df):
    return {row.doc_id: row for row in df.collect()}


def test_even_shards(spark, folder, texts):
    rows = jobs.even_shards(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(texts.keys())
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) and row.size == len(texts[row.doc_id].encode()) + 8 for row in rows)
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    first = min(min(own) for own in slots.values())
    assert all(sorted(own) == [*range(first, first + len(own))] for own in slots.values())


def test_near_copies(spark, folder, texts):
    sets, holders = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text.translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].add(doc_id)
    component = {doc_id: doc_id for doc_id in texts}

    def top(doc_id):
        while component[doc_id] != doc_id:
            doc_id = component[doc_id]
        return doc_id

    for doc_id, own in sets.items():
        shared = Counter(other for shingle in own for other in holders[shingle] if other > doc_id)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                one, two = sorted((top(doc_id), top(other)))
                component[two] = one
    for row in jobs.near_copies(spark, folder).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), top(row.doc_id), top(row.doc_id) == row.doc_id)


def test_token_round_trip(spark, folder, texts):
    encoding = rank_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = rows_of(jobs.token_round_trip(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = encoding.encode_ordinary(text)
        assert tuple(rows[doc_id])[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(text))


def test_packed_sequences(spark, folder, texts):
    encoding = json_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_sequences(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = np.array(encoding.encode_ordinary(texts[doc_id]) + [1], "<u4"), 0
        for row in sorted(own, key=lambda row: row.start):
            assert row.start == at and row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for places in map(sorted, sequences.values()):
        assert [offset for offset, _ in places] == [0, *np.cumsum([length for _, length in places])[:-1]] and sum(n for _, n in places) <= 2048


def test_nearest_embeddings(spark, folder):
    rows = [row for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if row.embedding and all(x is not None and np.isfinite(x) for x in row.embedding)]
    ids, vectors = np.array([row.vec_id for row in rows]), np.floor(1024 * np.array([row.embedding for row in rows], float)).astype(int)
    expected = set()
    for query in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:10]
        expected |= {(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(row) for row in jobs.nearest_embeddings(spark, folder).collect()} == expected


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.translate(LOWER)].append(doc_id)
    expected = {(doc_id, max(group), len(group), doc_id == max(group), sha(text)) for text, group in groups.items() for doc_id in group}
    assert {tuple(row)[:5] for row in jobs.exact_copies(spark, folder).collect()} == expected


def test_secret_spans(spark, folder, texts):
    kinds = [("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24)]
    rows = rows_of(jobs.secret_spans(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(match.start(), order, kind, match.end()) for order, (kind, pattern, least) in enumerate(kinds)
                 for match in pattern.finditer(text) if len(match[match.lastindex or 0]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert tuple(rows[doc_id])[1:5] == (*(counts[kind] for kind, *_ in kinds), sha(",".join(base)))
        assert set(base) <= set(rows[doc_id].spans.split(","))


def test_deduplicated_lines(spark, folder, texts):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    rows = rows_of(jobs.deduplicated_lines(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id]
        assert tuple(rows[doc_id])[1:4] == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
