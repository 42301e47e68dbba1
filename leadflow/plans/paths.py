"""Sequences of call dispositions that buyers have in common, grown one disposition at a time."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.calls import dedupe_attempts
from leadflow.sources.storage import stored

# Functions for tasks travel with their code: executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _calls(attempts: DataFrame, sales: DataFrame) -> DataFrame:
    """Attempts on buyers up to the day of their first sale, and on phones that no sale names."""
    first_sale = (sales.where(F.col("sale_phone").isNotNull()).groupBy(F.col("sale_phone").alias("phone"))
                  .agg(F.min(F.to_date("sale_ts")).alias("sale_day"), F.lit(True).alias("named")))
    calls = dedupe_attempts(attempts.where(F.col("phone").isNotNull() & F.col("status").isNotNull()), "phone", "status", "call_ts")
    return (calls.join(first_sale, "phone", "left").where(F.col("named").isNull() | (F.to_date("call_ts") <= F.col("sale_day")))
            .select("phone", F.col("named").isNotNull().alias("buyer"), "status", F.struct("call_ts", "call_id").alias("at")))


def needed_calls(calls: str, longest: int) -> str:
    """Only those of `calls`, one letter each, at which a path of up to `longest` of them can first end.

    The others add no such path, however often a phone is called.
    """
    if len(calls) <= longest:
        return calls
    shortest, needed = dict.fromkeys(calls, 0), []  # the shortest path that ends at or after the last call with each letter
    for letter in calls:
        length = shortest[letter] + 1
        for other, least in shortest.items():
            if least > length:
                shortest[other] = length
        shortest[letter] = length
        if length <= longest:
            needed.append(letter)
    return "".join(needed)


def _sequences(calls: DataFrame, letters: dict[str, str], longest: int) -> DataFrame:
    """The different sequences of calls, and how many buyers and others have each.

    Calls are put in order for each phone and hour first, so that a phone with very many is
    shared out and only the needed ones come together.
    """
    @F.arrow_udf("string")
    def needed(sequences: pa.Array) -> pa.Array:
        return pa.array([needed_calls(sequence, longest) for sequence in sequences.to_pylist()], pa.string())

    def joined(parts: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(parts), lambda part: part["calls"]), "")

    letter = F.element_at(F.create_map(*(F.lit(text) for pair in letters.items() for text in pair)), F.col("status"))
    hours = (calls.where(F.col("status").isin(*letters))
             .groupBy("phone", "buyer", F.date_trunc("hour", "at.call_ts").alias("hour"))
             .agg(joined(F.collect_list(F.struct("at", letter.alias("calls")))).alias("calls"))
             .withColumn("calls", needed("calls")))
    phones = hours.groupBy("phone", "buyer").agg(joined(F.collect_list(F.struct("hour", "calls"))).alias("calls"))
    return phones.groupBy(needed("calls").alias("calls")).agg(
        F.count_if("buyer").alias("buyers"), F.count_if(~F.col("buyer")).alias("others"))


def _longer(paths: list[str], letters: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts buyers and others who have one of `paths` and then one more of `letters`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buyers, others = Counter(), Counter()
            for calls, n_buyers, n_others in zip(*(batch[name].to_pylist() for name in ("calls", "buyers", "others"))):
                for path in paths:
                    end = 0  # of the earliest place of the path
                    for letter in path:
                        end = calls.find(letter, end) + 1
                        if not end:
                            break
                    else:
                        for letter in letters:
                            if calls.find(letter, end) >= 0:
                                buyers[path + letter] += n_buyers
                                others[path + letter] += n_others
            yield pa.RecordBatch.from_pydict({"path": pa.array(buyers, pa.string()), "buyers": pa.array(buyers.values(), pa.int64()),
                                              "others": pa.array(others.values(), pa.int64())})
    return count


def paths_to_sale(attempts: DataFrame, sales: DataFrame, least_buyers: int = 5, least_percent: int = 10) -> DataFrame:
    """Every path that `least_buyers` buyers and `least_percent` of all buyers have, and how many others have it.

    A path is a sequence of statuses that occur in this order, with or without others in
    between. Phones with the same sequence of calls are counted as one, and only paths that
    enough buyers have are continued, since no longer one can have more.
    """
    calls = stored(_calls(attempts, sales))
    statuses = stored(calls.groupBy("phone", "buyer", "status").agg(F.count("*").alias("n")))
    totals = {row.buyer: row.n for row in statuses.groupBy("buyer").agg(F.count_distinct("phone").alias("n")).collect()}

    def enough(buyers: Column | int) -> Column | bool:
        return (buyers >= least_buyers) & (buyers * 100 >= least_percent * totals.get(True, 0))

    single = (statuses.groupBy("status").agg(F.count_if("buyer").alias("buyers"), F.count_if(~F.col("buyer")).alias("others"))
              .where(enough(F.col("buyers"))).collect())
    found = [([row.status], row.buyers, row.others) for row in single]
    if single:
        letters = {row.status: chr(ord("0") + i) for i, row in enumerate(single)}  # longer paths hold no other statuses
        names = {letter: status for status, letter in letters.items()}
        lengths = (statuses.where(F.col("status").isin(*letters)).groupBy("phone", "buyer").agg(F.sum("n").alias("n"))
                   .groupBy("n").agg(F.count_if("buyer").alias("buyers")).orderBy(F.desc("n")).collect())
        reached = accumulate(row.buyers for row in lengths)
        longest = next(row.n for row, buyers in zip(lengths, reached) if enough(buyers))
        sequences = stored(_sequences(calls, letters, longest))
        paths = [*names]
        while paths:
            rows = (sequences.mapInArrow(_longer(paths, "".join(names)), "path string, buyers long, others long")
                    .groupBy("path").agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others"))
                    .where(enough(F.col("buyers"))).collect())
            paths = [row.path for row in rows]
            found += [([names[letter] for letter in row.path], row.buyers, row.others) for row in rows]
    share = (F.col("buyers") / totals.get(True, 1)) / F.nullif(F.col("others") / totals.get(False, 1), F.lit(0.0))
    return (attempts.sparkSession.createDataFrame(found, "path array<string>, buyers long, others long")
            .select("path", "buyers", "others", share.alias("lift")))
