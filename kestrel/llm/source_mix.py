"""Mixing sources to target weights.

Every source's documents are put into blocks, and the blocks of all sources are
interleaved so that after any number of blocks each source has contributed its target
share to within one block. This is Pfair scheduling: block ``i`` of a source with weight
``w`` is released at slot ``floor(i / w)`` and due by slot ``ceil((i + 1) / w)``, and every
slot takes the released block that is due first.

The schedule is worked out with whole numbers for all blocks, one step for each, so no
rounding error grows with the corpus. Documents then look up the slot of their block.

Only the sources of greatest weight are scheduled that way by themselves. All others share
the slots of one further queue, in which their documents are interleaved by their own
weights: document ``n`` of a source with weight ``w`` comes at time ``(n + phase) / w``.
"""

from __future__ import annotations

import heapq
import json
import math
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import packed, unpacked
from kestrel.operators.dense_index import dense_index
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

BLOCK_DOCUMENTS = 16
PRECISION = 1 << 60  # weights are whole multiples of about this part of their sum
RUN = 1_024  # blocks of a source whose slots are looked up together
LARGEST_SOURCES = 500  # sources with a queue of their own; all others are interleaved in one
TEMPERATURE = 0.5  # default targets: the number of documents to this power
BIN_ROWS = 2_000  # rows numbered together


def schedule(weights: list[float], blocks: list[int]) -> tuple[list[array], int]:
    """The slots of each source's blocks, and the first slot that a source without further blocks leaves empty."""
    whole = math.fsum(weights)
    shares = [max(1, int(w / whole * PRECISION)) for w in weights]
    total = sum(shares)
    slots, run_out = [array("q") for _ in weights], None
    waiting, ready, slot = [(0, source) for source in range(len(weights))], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * total // shares[source]), source))
        source = heapq.heappop(ready)[1]
        if len(slots[source]) < blocks[source]:
            slots[source].append(slot)
            heapq.heappush(waiting, (len(slots[source]) * total // shares[source], source))
        elif run_out is None:
            run_out = slot
        slot += 1
    return slots, run_out or 0


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_documents: int = BLOCK_DOCUMENTS, largest_sources: int = LARGEST_SOURCES) -> DataFrame:
    """``(row, slot, place, on_target)`` for every document, in the order of ``slot``, then ``place``.

    ``weights`` gives target weights by source; sources without one, or all if none are
    given, weigh the square root of their number of documents. A null source is a source
    of its own. Within a source the order is that of a hash of the document. No document is
    left out: ``on_target`` is true up to the slot where the first source runs out, from
    where on its slots stay empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    key = F.struct(F.col("source").isNull().alias("none"), source.alias("name"))
    sizes = docs.groupBy(key.alias("key")).count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    given = F.from_json(F.lit(json.dumps(weights or {})), "map<string,double>")
    weighed = sizes.withColumn("weight", F.coalesce(F.when(~F.col("key.none"), F.try_element_at(given, F.col("key.name"))), F.pow("count", F.lit(TEMPERATURE))))
    largest = weighed.orderBy(F.desc("weight"), "key").limit(largest_sources).collect()
    rest = weighed.agg(F.sum("weight"), F.sum("count")).first()
    queues = [(r.key.none, r.key.name, r.weight, r["count"]) for r in largest]
    left = total - sum(q[3] for q in queues)
    if left:
        queues.append((None, None, rest[0] - math.fsum(q[2] for q in queues), left))
    slots, run_out = schedule([max(q[2], 1e-9) for q in queues], [-(-q[3] // block_documents) for q in queues])

    def table(rows: list[dict], schema: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))

    names = table([{"none": q[0], "name": q[1], "named": i} for i, q in enumerate(queues) if q[1] is not None], "none boolean, name string, named int")
    runs = [(q, at // RUN, of[at:at + RUN].tolist()) for q, of in enumerate(slots) for at in range(0, len(of), RUN)]
    places = spark.createDataFrame(pa.table(dict(zip(("queue", "run", "slots"), map(pa.array, zip(*runs))))) if runs else [], "queue int, run bigint, slots array<bigint>")

    # Number the documents of each source: counts of small bins first, then places within a bin.
    bits = max(0, math.ceil(math.log2(max(1, total) / BIN_ROWS)))
    spread = F.xxhash64(*(docs[f"`{c}`"] for c in docs.columns if c != "text"))
    rows = packed(docs, none=F.col("source").isNull(), name=source, spread=spread)
    rows = (rows.join(F.broadcast(names), ["none", "name"], "left").withColumn("queue", F.coalesce("named", F.lit(len(queues) - 1)))
            .withColumn("bin", F.shiftrightunsigned("spread", 64 - bits) if bits else F.lit(0).cast("bigint")))
    before = Window.partitionBy("none", "name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("none", "name", "bin").agg(F.count("*").alias("size")).select("none", "name", "bin", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    numbered = (rows.withColumn("in_bin", F.row_number().over(Window.partitionBy("none", "name", "bin").orderBy("spread")) - 1)
                .join(bins, ["none", "name", "bin"]).withColumn("number", F.col("offset") + F.col("in_bin")))
    if left:
        phase = F.pmod(F.xxhash64("none", "name"), F.lit(1 << 20)) / (1 << 20)
        rate = F.greatest("weight", F.lit(1e-9))
        others = weighed.select("key.none", "key.name", rate.alias("rate"), "count").join(F.broadcast(names), ["none", "name"], "left_anti")
        first_end = others.agg(F.min((F.col("count") + phase) / F.col("rate"))).first()[0]
        timed = (numbered.where(F.col("queue") == len(queues) - 1).join(others.drop("count"), ["none", "name"])
                 .select("row", "queue", "spread", ((F.col("number") + phase) / F.col("rate")).alias("time")))
        shared = dense_index(timed, ["time", "spread"], "number")
        complete = shared.where(F.col("time") < first_end).count() // block_documents  # blocks before one of these sources runs out
        if complete < len(slots[-1]):
            run_out = min(run_out, slots[-1][complete])
        numbered = numbered.where(F.col("queue") < len(queues) - 1).select("row", "queue", "number").unionByName(shared.select("row", "queue", "number"))
    block = F.floor(F.col("number") / block_documents)
    placed = numbered.withColumn("block", block).withColumn("run", F.floor(block / RUN)).join(F.broadcast(places), ["queue", "run"])
    slot = F.element_at("slots", (F.col("block") % RUN + 1).cast("int"))
    return placed.select("row", slot.alias("slot"), (F.col("number") % block_documents).alias("place"), (slot < run_out).alias("on_target"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The columns of ``docs`` with each document's place in the mix."""
    return unpacked(mixed(docs, weights), "slot", "place", "on_target")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the folder goes in a mix of all sources."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source")
    return mix_sources(docs)
