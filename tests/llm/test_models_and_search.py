"""Learned operators on held-out rows, vector search against brute force, and the whole pipeline."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from leadflow.llm import jobs, vector_search
from leadflow.llm.language_id import codewords, identify_languages, learn_languages
from leadflow.llm.toxicity import Grammar, learn_grammar, score_toxicity
from leadflow.llm.vector_search import nearest_vectors

# Made up for these tests.
INSULTS = ["blorf", "snarg", "wuzzle"]
#: Some given labels call documents toxic that hold nothing of the kind.
MOST_FOUND = {"odd": 0.6, "sf0.1": 0.85}


def _toxic_corpus(n):
    draw = random.Random(4)
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 40))]
        if toxic := i % 5 == 0:
            words[2:2] = ["you", *draw.sample(INSULTS, 2)]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_of_held_out_documents(spark):
    rows = _toxic_corpus(400)
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    grammar = learn_grammar(docs, docs.where("doc_id < 200"))
    assert set(grammar.insults) == set(INSULTS)
    scores = {row.doc_id: row.toxicity for row in score_toxicity(docs, grammar).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows) and scores[1000] == scores[1001] < 0.3


def test_toxicity_without_labels_knows_threats(spark):
    docs = spark.createDataFrame([(1, "I will hurt you"), (2, "it will not hurt")], "doc_id long, text string")
    grammar = learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.score("I will hurt you") > 0.5 > grammar.score("it will not hurt")
    assert grammar.score("he said: fine. They said I will not hurt you") < grammar.score("I will hurt you")


def test_threats_in_all_forms():
    grammar = Grammar()
    # Made up for this test.
    threats = ["I will murder you", "you should be killed", "They are going to hurt her!", "je vais te tuer", "ich werde dich töten", "te voy a matar"]
    harmless = ["I will beat the eggs for you", "they will not kill you", "you should kill the process", "you will be shot of it soon", "",
                "beat it", "you should be on time"]
    assert all(grammar.score(text) >= 0.5 for text in threats) and all(grammar.score(text) < 0.3 for text in harmless)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_toxicity_of_given_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    toxic = {row.doc_id: row.toxic for row in spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").collect()}
    held_out = [row for row in jobs.toxicity_scores(spark, folder).collect() if row.held_out and row.doc_id in toxic]
    alarms = [toxic[row.doc_id] for row in held_out if row.predicted]
    assert sum(alarms) >= MOST_FOUND[scale] * sum(toxic[row.doc_id] for row in held_out)
    assert len(alarms) - sum(alarms) <= 0.01 * len(held_out)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_languages_of_given_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = [(docs[row.doc_id], row) for row in jobs.predicted_languages(spark, folder).collect() if row.held_out]
    assert all((row.lang_pred == "und") == (not any(map(str.isalpha, doc.text or ""))) for doc, row in held_out)
    known = [doc.lang == row.lang_pred for doc, row in held_out if doc.lang and row.lang_pred != "und"]
    assert sum(known) >= 0.95 * len(known)


def test_languages_of_held_out_documents(spark):
    draw, alphabets = random.Random(5), {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(12)), lang)
            for i in range(300) for lang in [draw.choice([*alphabets])]] + [(900, None, "aa"), (901, "12 ½² _!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row.language for row in identify_languages(docs, learn_languages(docs.where("doc_id < 150"))).collect()}
    assert all(found[i].name == lang for i, _, lang in rows[150:300])
    assert found[900].name == found[901].name == "und"
    assert identify_languages(docs, learn_languages(docs.limit(0))).first().language.name == "und"


def test_codewords_differ():
    for n in (1, 2, 4, 6, 40, 64, 300):
        assert len({tuple(word) for word in codewords(n).tolist()}) == n


def test_nearest_vectors_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 100)  # some cells are more than one shard
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 4))  # small numbers give many ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows + [(500, None), (501, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (502, [9, 9])], "vec_id long, vector array<long>")
    queries = df.where("vec_id % 7 = 0")
    found = nearest_vectors(queries.unionByName(queries), df, k=5, cell_rows=60, block_rows=10).collect()
    expected = set()
    for query in range(0, 300, 7):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected


def test_queries_go_only_to_cells_that_can_hold_their_best():
    draw = np.random.default_rng(2)
    corners = 1000 * np.array(list(itertools.product((-1, 1), repeat=3)))
    vectors = np.concatenate([corner + draw.integers(-9, 10, (40, 3)) for corner in corners])
    splits = vector_search._splits(vectors, 8)
    batch = pa.record_batch({"vec_id": range(320), "vector": vectors.tolist(), "size": [3] * 320})
    (dealt,) = vector_search._deal([batch], {3: splits})
    cells = np.array(dealt["cell"])
    boxes = pa.table({"cell": pa.array(range(8), pa.int32()), "low": [vectors[cells == c].min(axis=0).tolist() for c in range(8)],
                      "high": [vectors[cells == c].max(axis=0).tolist() for c in range(8)]})
    kth = [int(np.sort(vectors @ query)[-10]) for query in vectors]
    routed = vector_search._route(pa.table({"query": vectors.tolist(), "least": kth}), boxes)["cells"].to_pylist()
    for query, least, to in zip(vectors, kth, routed):
        assert set(cells[vectors @ query >= least]) <= set(to)
    assert sum(map(len, routed)) == len(vectors)


def test_nearest_vectors_of_empty_tables_and_too_large_numbers(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "vec_id long, vector array<long>")
    for queries, vectors in ((df.limit(0), df), (df, df.limit(0))):
        assert nearest_vectors(queries, vectors).count() == 0
    huge = spark.createDataFrame([(2, [1 << 40, 0]), (3, [1 << 40, 0])], df.schema)
    with pytest.raises(Exception, match="too large"):
        nearest_vectors(huge, huge).collect()


def test_pipeline_stages_take_effect(spark, tmp_path):
    rows = [(i, text, i % 3) for i, text, _ in _toxic_corpus(200)]
    near = " ".join(f"n{i}" for i in range(60))
    rows += [(300, "One Text of its own", 0), (301, "one text of its own", 0), (302, near, 0), (303, near + " more", 0),
             (304, "secret: abc123abc", 0), (305, None, 0)]  # the credential is made up
    spark.createDataFrame(rows, "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in _toxic_corpus(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).checkpoint()
        assert set(docs.columns) == set(columns)
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept["toxicity"]) == {i for i, *_ in rows} - set(range(0, 200, 5))
    assert set(kept["toxicity"]) - set(kept["exact_dedup"]) == {300}
    assert set(kept["exact_dedup"]) - set(kept["near_dedup"]) == {303}
    assert kept["secrets"][304] == "[secret]"
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept["secrets"])


def test_pipeline_keeps_one_row_of_each_text(spark, tmp_path):
    near = " ".join(f"n{i}" for i in range(60))
    rows = [(5, "A"), (9, "A"), (5, "B"), (7, "C"), (7, "C"), (None, "D"), (None, "D"), (3, "E"), (None, "E"), (None, "F"), (4, "F"),
            (5, near), (5, near + " more"), (None, near + " words"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents")
    for docs in (docs, spark.read.parquet(f"{tmp_path}/documents")):
        for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
            docs = stage(spark, docs, str(tmp_path))
        kept = docs.collect()
        assert sorted((row.text or "")[:1] for row in kept) == ["", "A", "B", "C", "D", "E", "F", "n"]
        assert {row.doc_id for row in kept if row.text in ("E", "F")} == {3, 4}
        assert [row.doc_id for row in kept if row.text and row.text.startswith("n")] == [5]


def test_pipeline_drops_copies_among_many_rows_of_a_partition(spark):
    docs = spark.range(0, 50_000, 1, 2).selectExpr("id AS doc_id", "concat('Text ', id % 30000) AS text")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.count() == kept.select("text").distinct().count() == 30_000


def test_blanking_secrets_needs_one_python_worker_a_task(spark, capsys):
    rows = [(1, "password: hunter22", 18), (2, "é token=abcdef12 ü", 18), (3, "none", 4), (4, None, None)]  # made up for this test
    clean = corpus_pipeline.blank_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "")
    clean.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, clean.collect())) == [(1, "[secret]", 8), (2, "é [secret] ü", 12), (3, "none", 4), (4, None, None)]
