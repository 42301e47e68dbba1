"""Balanced shards that keep linked documents together, by label propagation with quotas.

Documents with equal texts stay together, and texts that share a long line are linked. All
texts start in the shard that a hash gives them. In every round each shared line looks
where most of its texts are, and each text asks for the shard that most of its lines, rare
ones above all, have found; as many texts move from one shard to another as move back.

Then the labels are settled to the row. The largest groups of equal texts are placed first,
each whole in the fullest shard that still holds it; only a group that no shard has room
for is split, over the shards with the most room. The others go where they have moved, or
to another shard if that one is full. What is left and texts without links fill up the
shards.

Groups are counted, never gathered: rows are lined up by where their group belongs, and
the line is cut where a shard's share of it ends. So no step needs one group or one shard
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import documents, saved

#: Units asking for a shard are admitted by these many batches.
BATCHES = 256
#: Groups of more than this part of a shard are placed one by one; there are at most as many for each shard.
LARGE = 64


def place_largest(sizes: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """For each group, the largest first, the shards it goes to and how many of its rows each gets; `room` shrinks."""
    places = []
    for size in sizes:
        places.append([])
        while size:
            holding = [shard for shard, free in enumerate(room) if free >= size]
            shard = min(holding, key=room.__getitem__) if holding else max(range(len(room)), key=room.__getitem__)
            rows = min(size, room[shard])
            places[-1].append((shard, rows))
            room[shard] -= rows
            size -= rows
    return places


def shared_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """`text_hash` and `line` (a hash) of the lines of at least `min_chars` characters that several texts hold."""
    lines = (docs.select(F.unhex(F.md5("text")).alias("text_hash"), F.explode(F.split("text", "\n")).alias("line"))
             .where(F.char_length("line") >= min_chars).select("text_hash", F.xxhash64(F.btrim("line")).alias("line")).distinct())
    lines = saved(lines)
    return lines.join(lines.groupBy("line").agg(F.count("*").alias("texts")).where("texts > 1").select("line"), "line", "left_semi")


def _found_by_lines(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Each shared `line` with its texts and the `found` shard that holds most of them; ties go by chance."""
    held = links.join(labels.select("text_hash", "shard"), "text_hash").groupBy("line", "shard").agg(F.count("*").alias("n"))
    return held.groupBy("line").agg(F.sum("n").alias("texts"), F.max(F.struct("n", F.xxhash64("line", "shard"), "shard")).alias("most")).select(
        "line", "texts", "most.n", F.col("most.shard").alias("found"))


def cut_links(links: DataFrame, labels: DataFrame) -> float:
    """The share of links between lines and texts that lead out of the shard with most texts of the line."""
    texts, inside = _found_by_lines(links, labels).agg(F.sum("texts"), F.sum("n")).first()
    return 1 - inside / texts if texts else 0.0


def move_towards_neighbours(labels: DataFrame, links: DataFrame) -> DataFrame:
    """One round: `labels` (`text_hash`, `n` rows, `shard`) after the moves that keep all shards as large as they were."""
    asked = (links.join(_found_by_lines(links, labels), "line").groupBy("text_hash", "found").agg(F.sum(1 / F.col("texts")).alias("weight"))
             .groupBy("text_hash").agg(F.max(F.struct("weight", F.xxhash64("text_hash", "found"), "found")).alias("best"))
             .select("text_hash", F.col("best.found").alias("wish")))
    batch = F.pmod(F.xxhash64("text_hash", F.lit("batch")), F.lit(BATCHES)).cast("int")
    wishes = labels.join(asked, "text_hash", "left").withColumn("batch", batch)
    flows = wishes.where("wish <> shard").groupBy("shard", "wish", "batch").agg(F.sum("n").alias("n"))  # a small table
    upto = F.sum("n").over(Window.partitionBy("shard", "wish").orderBy("batch"))
    back = flows.groupBy(F.col("wish").alias("shard"), F.col("shard").alias("wish")).agg(F.sum("n").alias("back"))
    admitted = (flows.withColumn("upto", upto).join(back, ["shard", "wish"]).where(F.col("upto") <= F.col("back"))
                .select("shard", "wish", "batch", F.lit(True).alias("moves")))
    return (wishes.join(F.broadcast(admitted), ["shard", "wish", "batch"], "left")
            .select("text_hash", "n", F.when(F.col("moves"), F.col("wish")).otherwise(F.col("shard")).alias("shard")))


def _settle(units: DataFrame, room: list[int], turn: int) -> DataFrame:
    """One round: units without a `shard` ask for their choice number `turn` and get it if there is room."""
    other = F.pmod(F.xxhash64("text_hash", F.lit(turn)), F.lit(len(room))).cast("int")
    asking = units.where("shard IS NULL").select(
        "text_hash", "n", F.coalesce(F.get("choices", F.lit(turn)), other).alias("wish"),
        F.pmod(F.xxhash64("text_hash"), F.lit(BATCHES)).cast("int").alias("batch"))
    taken = units.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("n").alias("taken"))
    sizes = asking.groupBy("wish", "batch").agg(F.sum("n").alias("n"))  # at most shards * BATCHES rows
    before = (sizes.alias("a").join(sizes.alias("b"), (F.col("a.wish") == F.col("b.wish")) & (F.col("b.batch") <= F.col("a.batch")))
              .groupBy("a.wish", "a.batch").agg(F.sum("b.n").alias("upto")))
    admitted = (before.join(taken, before["wish"] == taken["shard"], "left")
                .where(F.col("upto") + F.coalesce("taken", F.lit(0)) <= F.get(F.array(*map(F.lit, room)), F.col("wish")))
                .select("wish", "batch", F.col("wish").alias("new_shard")))
    moved = asking.join(F.broadcast(admitted), ["wish", "batch"]).select("text_hash", "new_shard")
    return (units.join(moved, "text_hash", "left")
            .withColumn("shard", F.coalesce("shard", "new_shard")).drop("new_shard"))


def settle_labels(units: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """`units` with the `shard` where each settles, within the `room` of all shards; null where none had any."""
    units = units.withColumn("shard", F.lit(None).cast("int"))
    for turn in range(rounds):
        units = saved(_settle(units, room, turn))
        if not units.where("shard IS NULL").limit(1).count():
            break
    return units


def balanced_shards(docs: DataFrame, shards: int = 24, rounds: int = 4, min_chars: int = 40, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row of `docs` with its `shard`, 0 to `shards` - 1, and its `slot` there, gapless from 0.

    Shards differ by one row at most. Equal texts share a shard unless none has room for
    all of them; then they fill as few as possible. In `rounds` rounds texts move to those
    with which they share lines of `min_chars` characters or more. Also returns `doc_id`, `size` (UTF-8
    bytes of the text and eight for the id) and `text_crc32`. A null text counts as an
    empty one; repeated rows and rows without an id take a slot each; other columns take
    no part.
    """
    rows = saved(documents(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.unhex(F.md5("text")).alias("text_hash")))
    total = rows.count()
    links = saved(shared_lines(documents(docs, id_col, text_col), min_chars))
    start = F.pmod(F.xxhash64("text_hash"), F.lit(shards)).cast("int").alias("shard")
    groups = rows.groupBy("text_hash").agg(F.count("*").alias("n"))
    linked = links.select("text_hash", F.lit(True).alias("linked")).distinct()
    units = saved(groups.join(linked, "text_hash", "left").where("n > 1 OR linked").select("text_hash", "n", start))
    for _ in range(rounds):
        units = saved(move_towards_neighbours(units, links))
    units = units.select("text_hash", "n", F.array("shard").alias("choices"))
    is_large = F.col("n") * (LARGE * shards) > total
    large = sorted((-row.n, bytes(row.text_hash)) for row in units.where(is_large).select("text_hash", "n").collect())
    size = [total // shards + (shard < total % shards) for shard in range(shards)]
    room = [*size]
    places = place_largest([-less for less, _ in large], room)
    settled = settle_labels(units.where(~is_large), room, rounds)
    whole = {row.shard: row.n for row in settled.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("n").alias("n")).collect()}

    # The line: split groups with labels below 0, whole ones by shard, groups without a shard, and the other documents.
    labels, stretches = [], []
    for (_, text_hash), parts in zip(large, places):
        if len(parts) == 1:
            (shard, n), = parts
            whole[shard] = whole.get(shard, 0) + n
            labels.append((text_hash, shard))
        else:
            labels.append((text_hash, -len(large) + len(labels)))
            stretches += parts
    stretches += sorted(whole.items())
    for shard, n in stretches:
        size[shard] -= n
    stretches += sorted(enumerate(size), key=lambda rest: -rest[1])
    large = F.broadcast(docs.sparkSession.createDataFrame(labels, "text_hash binary, large_label int"))
    # The rows of a large group need no partner in the second join and are spread over its tasks.
    part = F.when(F.col("large_label").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)))
    labelled = (rows.join(large, "text_hash", "left").withColumn("part", part.cast("int"))
                .join(settled.select("text_hash", F.lit(0).alias("part"), F.coalesce("shard", F.lit(shards)).alias("label")),
                      ["text_hash", "part"], "left"))
    line = ("label", "text_hash", "doc_id")
    placed = saved(labelled.withColumn("label", F.coalesce("large_label", "label", F.lit(shards + 1)))
                   .select("size", "text_crc32", *line).repartitionByRange(*line).sortWithinPartitions(*line)
                   .withColumn("place", F.monotonically_increasing_id()).drop("label", "text_hash"))
    # A place is the partition's number and, in the lower 33 bits, the row's within it.
    ends = {row.part: row.n for row in placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n")).collect()}
    first, filled, cuts = 0, [0] * shards, []
    for shard, n in stretches:
        cuts.append((first, first + n, shard, filled[shard] - first))
        first += n
        filled[shard] += n
    before, pieces = 0, []
    for part in sorted(ends):
        pieces += [(part, before, *cut) for cut in cuts if cut[0] < before + ends[part] and cut[1] > before]
        before += ends[part]
    pieces = docs.sparkSession.createDataFrame(pieces, "part long, before long, first long, end long, shard int, shift long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (placed.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(pieces), "part")
            .where((rank >= F.col("first")) & (rank < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard", (rank + F.col("shift")).alias("slot")))
