"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause side by side: one looks for insults, one
for threats (an intent to harm somebody, or that somebody should be harmed), and others
for a target, a negation before the insult or threat, and reported speech. Together their outputs name
the path that a clause takes, and the document's path is that of its surest clause, with a
mark if more words insult. Labelled documents teach which words do so and how often the
documents on each path are toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import documents, labelled_sample, saved

WORD = re.compile(r"\w+")
CLAUSE = re.compile(r"[.!?;:,\n]+")

#: Words with a role in the grammar, in English, French, German and Spanish. An object stands before its verb.
ROLES = {
    "target": "you your yours yourself he him she her they them everyone everybody vous tu toi ton il elle ils elles du dir ihr "
              "usted ustedes ti él ella ellos ellas",
    "object": "te dich euch",
    "negation": "not no never isn aren wasn don doesn didn won ne pas jamais nicht kein keine nie nunca jamás",
    "speech": "said says say told called wrote claims quoted accused dit disent sagte sagt schrieb dijo dice escribió",
    "intent": "will ll shall gonna going want vais veux werde will voy quiero",
    "duty": "should must deserve deserves ought devrais mérites solltest sollte musst deberías mereces",
    "passive": "be être werden ser",
    "harm": "kill killed killing hurt hurting beat beaten beating stab stabbed shoot shot burn burned burnt destroy destroyed "
            "murder murdered strangle strangled slaughter slaughtered hang hanged choke choked torture tortured hunt "
            "tuer tué frapper frappé égorger égorgé töten getötet schlagen geschlagen umbringen umgebracht erschießen erschossen "
            "matar matado golpear golpeado asesinar asesinado",
}
#: State and role of the next word (other: none) give the next state; without an entry the state stays.
TRANSDUCERS = {
    "insult": {("", "insult"): "insult"},
    "threat": {("", "intent"): "intent", ("intent", "harm"): "harm", ("harm", "other"): "intent", ("harm", "target"): "threat",
               ("", "object"): "object", ("object", "intent"): "aimed", ("intent", "object"): "aimed", ("aimed", "harm"): "threat",
               ("", "target"): "who", ("who", "intent"): "intent", ("who", "duty"): "due", ("due", "passive"): "done",
               ("done", "harm"): "threat"},
    "target": {("", "target"): "targeted", ("", "object"): "targeted"},
    "negation": {("", "negation"): "before", ("before", "insult"): "negated", ("before", "harm"): "negated"},
    "speech": {("", "speech"): "reported"},
}
#: How likely a clause on each path makes a document toxic, before labels are seen.
PRIOR = {"insult": 0.7, "threat": 0.8}
SOFTER = {"negated": 0.3, "reported": 0.6}
PRIOR_DOCS = 4


def path_prior(path: str) -> float:
    outputs = path.split("+")
    weight = max(PRIOR.get(output, 0) for output in outputs)
    for stronger in ("targeted", "repeated"):
        weight += 0.3 * (1 - weight) * (stronger in outputs)
    return weight * math.prod(SOFTER.get(output, 1) for output in outputs)


@dataclass(frozen=True)
class Grammar:
    """`insults`: how surely each word insults; `paths`: the weights of paths; `otherwise`: without a match."""

    insults: dict[str, float] = field(default_factory=dict)
    paths: dict[str, float] = field(default_factory=dict)
    otherwise: float = 0.01

    def __post_init__(self):
        roles = {word: role for role, words in ROLES.items() for word in words.split()}
        object.__setattr__(self, "roles", roles | dict.fromkeys(self.insults, "insult"))
        object.__setattr__(self, "starts", {*self.insults, *ROLES["harm"].split()})

    def clauses(self, text: str) -> Iterator[tuple[str, dict[str, float]]]:
        """The path of each clause that insults or threatens, and how sure each of its insults is."""
        text = text.lower()
        if self.starts.isdisjoint(WORD.findall(text)):
            return
        for clause in CLAUSE.split(text):
            words = WORD.findall(clause)
            if self.starts.isdisjoint(words):
                continue
            states = dict.fromkeys(TRANSDUCERS, "")
            for word in words:
                role = self.roles.get(word, "other")
                for name, steps in TRANSDUCERS.items():
                    states[name] = steps.get((states[name], role), states[name])
            if states["insult"] or states["threat"] == "threat":
                outputs = {"insult", "threat", "targeted", "negated", "reported"}.intersection(states.values())
                sure = {word: self.insults[word] for word in words if word in self.insults}
                yield "+".join(sorted(outputs)), sure | ({"threat": 1.0} if "threat" in outputs else {})

    def match(self, text: str) -> tuple[str, float]:
        """The path of the whole text, empty without a match, and how sure its words are."""
        found = [*self.clauses(text)]
        if not found:
            return "", 0.0
        path = max((max(sure.values()), path) for path, sure in found)[1]
        every = {word: sure for _, words in found for word, sure in words.items()}
        return path + "+repeated" * (len(every) > 1), 1 - math.prod(1 - sure for sure in every.values())

    def score(self, text: str) -> float:
        path, sure = self.match(text)
        return max(self.otherwise, sure * self.paths.get(path, path_prior(path))) if path else self.otherwise


def _counted(keys_of, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents for each key, added up for the batch."""
    for batch in batches:
        docs, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            keys = keys_of(text.as_py())
            docs.update(keys)
            if label:
                toxic.update(keys)
        yield pa.RecordBatch.from_pydict({"key": pa.array(docs, pa.string()), "docs": pa.array(docs.values(), pa.int64()),
                                          "toxic": pa.array([toxic[key] for key in docs], pa.int64())})


def _counts(docs: DataFrame, keys_of) -> DataFrame:
    return (docs.select("text", "toxic").mapInArrow(partial(_counted, keys_of), "key string, docs long, toxic long")
            .groupBy("key").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")))


def _evidence(rate: float) -> Column:
    """The log-likelihood that a word's share of toxic documents is its own and not the common `rate`."""
    own = (F.col("toxic") + rate) / (F.col("docs") + 1)
    return F.col("toxic") * F.log(own / rate) + (F.col("docs") - F.col("toxic")) * F.log((1 - own) / (1 - rate))


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least_docs: int = 3,
                  least_evidence: float = 3) -> Grammar:
    """A grammar for documents like `docs` (`doc_id`, `text`) from `labels` (`doc_id`, `toxic`).

    Learns from at most `sample_rows` labels and all words whose evidence, a log-likelihood,
    is at least `least_evidence`. A word is an insult if in `least_docs` toxic documents no
    other word has more than twice its evidence, so words that merely stand beside insults
    don't count. Without labels of both kinds only threats are known.
    """
    labels = labels.select("doc_id", "toxic").where("toxic IS NOT NULL")
    sample = saved(labelled_sample(documents(docs, "doc_id", "text"), labels, sample_rows))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return Grammar()
    rate = toxic / total
    words = _counts(sample, lambda text: set(WORD.findall(text.lower())))
    more = F.col("toxic") / F.col("docs") > rate
    other_roles = " ".join(ROLES.values()).split()
    known = {row.key: row for row in words.where(more & (F.col("toxic") >= least_docs) & ~F.col("key").isin(other_roles))
             .withColumn("evidence", _evidence(rate)).where(F.col("evidence") >= least_evidence).collect()}

    def strongest(text: str) -> list[str]:
        found = known.keys() & set(WORD.findall(text.lower()))
        most = max((known[word].evidence for word in found), default=0)
        return [word for word in found if known[word].evidence >= most / 2]

    insults = {row.key: (known[row.key].toxic + rate) / (known[row.key].docs + 1)
               for row in _counts(sample.where("toxic = 1"), strongest).where(F.col("toxic") >= least_docs).collect()}
    grammar = Grammar({word: sure for word, sure in insults.items() if sure > 0.5})
    paths = {row.key: row for row in _counts(sample, lambda text: [grammar.match(text)[0]]).collect()}
    none = paths.pop("", None)
    weights = {path: (row.toxic + PRIOR_DOCS * path_prior(path)) / (row.docs + PRIOR_DOCS) for path, row in paths.items()}
    return replace(grammar, paths=weights, otherwise=min(0.2, (none.toxic + 0.01) / (none.docs + 1)) if none else 0.01)


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """`docs` with the score of each whole text, 0 to 1, as `out_col`; higher is likelier toxic.

    A null or empty text scores as one without a match. Equal texts score alike, and an
    input column named `out_col` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(text.as_py() or "") for text in texts], pa.float64())

    return docs.withColumn(out_col, score(F.col(f"`{text_col}`")))
