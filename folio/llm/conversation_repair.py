"""Repair conversations whose turns are missing, repeated, cut off or in the wrong role.

A conversation is right when it has no turns, or an optional system turn and then user and assistant turns in pairs.
Turns can be kept (K), given to the other speaker (R), deleted (D) or inserted without text (I), each at a price. The
cheapest way is found backwards, from the last turn to the first: for each kind of last speaker, what the rest will cost.
These costs are stored only at every so many turns, about the square root of their number. The walk forward, which picks
the edits, computes the costs between two stored places again.

Texts stay where they are. What decides about a turn is one character, and only these characters of a conversation are
brought together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources import storage

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4096  # turns that are put into one row on their way to the search

NOBODY, SYSTEM, USER, ASSISTANT = range(4)  # who had the last turn so far
FOLLOWS = (USER, USER, ASSISTANT, USER)  # who may have the next one; the system only if nobody had one
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: One character for each kind of turn: the speaker (the last is any other), and whether it is whole, cut off or must go.
KINDS = "suax" "SUAX" "1234"
SPEAKER = (SYSTEM, USER, ASSISTANT, NOBODY)
INITIALS = "suax"
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[float, float, float, float]


def _keeps(last: int, kind: int) -> bool:
    speaker = SPEAKER[kind % 4]
    return speaker != NOBODY and (speaker == FOLLOWS[last] or (speaker == SYSTEM and last == NOBODY))


def costs_before(kind: int, after: Costs) -> Costs:
    """The least cost from a turn on, for each last speaker before it, from the costs after it."""
    cost = [DELETE + c for c in after]
    if kind < 8:
        extra = CUT_OFF if kind >= 4 else 0
        for last in range(4):
            cost[last] = min(cost[last], extra + REROLE + after[FOLLOWS[last]])
            if _keeps(last, kind):
                cost[last] = min(cost[last], extra + after[SPEAKER[kind % 4]])
    user, assistant = min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER])
    return min(cost[NOBODY], INSERT + user), min(cost[SYSTEM], INSERT + user), user, assistant


def plan_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and the first of the cheapest repairs in the order D, I, K, R.

    `turns` has a character of KINDS for each turn. The plan has D and K for turns that go and stay, U and A for those
    given to the user or the assistant, and u and a for inserted ones.
    """
    kinds = [KINDS.index(c) for c in turns]
    width = math.isqrt(len(kinds)) + 1
    stored, costs = {}, END
    for i in range(len(kinds) - 1, -1, -1):
        costs = costs_before(kinds[i], costs)
        if i % width == 0:
            stored[i] = costs
    plan, last = [], NOBODY
    for start in range(0, len(kinds), width):
        block = kinds[start : start + width]
        after = [stored.get(start + width, END)]
        for kind in reversed(block):
            after.append(costs_before(kind, after[-1]))
        for kind in block:
            here = after.pop()
            while True:
                follower = FOLLOWS[last]
                extra = CUT_OFF if 4 <= kind < 8 else 0
                if DELETE + after[-1][last] == here[last]:
                    plan.append("D")
                    break
                if INSERT + here[follower] == here[last]:
                    plan.append("u" if follower == USER else "a")
                    last = follower
                    continue
                if _keeps(last, kind) and extra + after[-1][SPEAKER[kind % 4]] == here[last]:
                    plan.append("K")
                    last = SPEAKER[kind % 4]
                else:
                    plan.append("U" if follower == USER else "A")
                    last = follower
                break
    while last in (SYSTEM, USER):
        last = FOLLOWS[last]
        plan.append("u" if last == USER else "a")
    return int(costs[NOBODY]), "".join(plan)


def _plan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The plan of every conversation, divided as its turns were."""
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(batch["conv_id"], batch["blocks"], strict=True):
            turns = "".join(b["turns"] for b in blocks)
            cost, plan = plan_edits(turns)
            who = turns.translate(str.maketrans(KINDS, INITIALS * 3))
            illegal = len(who) - 1 - sum(who.count(pair) for pair in ("su", "ua", "au"))
            parts, at = [], 0
            for k, b in enumerate(blocks):
                end, left = at, len(b["turns"])
                while left:
                    left -= plan[end] in "DKUA"
                    end += 1
                end = len(plan) if k == len(blocks) - 1 else end
                parts.append({"first": b["first"], "plan": plan[at:end]})
                at = end
            rows.append((conv_id, illegal, cost, parts))
        yield pd.DataFrame(rows, columns=["conv_id", "illegal", "cost", "parts"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on each conversation, for `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns are taken by number, missing numbers first; those with equal numbers by role and text. A turn without words is
    `blank`, one with role and text of an earlier turn a `duplicate`, and one whose last character is none of .!? is
    `truncated`; only the first of these counts. Blank turns and duplicates must go. A missing role or text is empty.
    Rows without a conversation's id are left out, and so are other columns.

    The first table has `conv_id`, `place` and `step` (turns in order), `edit` (K, R or I), `role` and `text`. The second
    has `conv_id`, `gaps` (numbers missing between the first and the last), `blank`, `duplicate`, `truncated`, `illegal`
    (neighbours in an order that is never right), `cost` and `audit` (all edits in order).
    """
    spark = turns.sparkSession
    path = storage.scratch_path(spark, "conversations")
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    # Sorted over all tasks, so that a long conversation is spread over several; the new ids rise in this order.
    order = ["conv_id", "turn", "role", "text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("*", F.monotonically_increasing_id().alias("place")).write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered")

    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.when(F.col("role").rlike("^[sua]"), F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))).otherwise(4)
    judged = ordered.select("conv_id", "turn", "place", end.alias("end"), initial.alias("initial")).join(firsts, "place", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    judged = judged.withColumn("fault", F.coalesce(fault, empty))
    offset = F.when(F.col("fault") == "", 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    kind = F.substring(F.lit(KINDS), F.col("initial") + offset, F.lit(1))

    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    listed = F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"))))
    blocks = judged.groupBy("conv_id", F.floor(F.col("place") / BLOCK)).agg(*counts, F.min("place").alias("first"), F.array_join(F.transform(listed, lambda t: t["kind"]), "").alias("turns"))
    whole = blocks.groupBy("conv_id").agg(*[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")], F.array_sort(F.collect_list(F.struct("first", "turns"))).alias("blocks"))
    whole.write.parquet(f"{path}/kinds")
    whole = spark.read.parquet(f"{path}/kinds")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    plans = whole.select("conv_id", "blocks").mapInPandas(
        _plan_batches, f"conv_id {id_type}, illegal long, cost long, parts array<struct<first: long, plan: string>>")
    plans.write.parquet(f"{path}/plans")
    plans = spark.read.parquet(f"{path}/plans")

    numbers = ordered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    audit = F.translate(F.array_join(F.transform("parts", lambda p: p["plan"]), ""), "uaUA", "IIRR")
    report = plans.join(whole, "conv_id").join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))

    # Each turn has the edits up to its own; those behind the last turn of all follow it.
    edits = plans.select("conv_id", F.inline("parts")).select(
        "conv_id", "first", F.posexplode(F.regexp_extract_all("plan", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))))
    edits = edits.select("conv_id", (F.col("first") + F.col("pos")).alias("place"), F.posexplode(F.split("col", "")).alias("step", "edit"))
    own = ordered.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    speaker = F.when(F.col("edit") == "K", F.col("old_role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    repaired = edits.where("edit <> 'D'").join(own, ["conv_id", "place"], "left").select(
        "conv_id", "place", "step", F.translate("edit", "uaUA", "IIRR").alias("edit"), speaker.alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return repaired, report


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each conversation's lines, from rows that come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch["conv_id"], batch["line"], strict=True):
            if conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def hash_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the lines `role:text` of each conversation in a table of repaired turns.

    A hash has to take its text in order, so one task reads a conversation; it holds one batch of rows at a time.
    """
    line = F.concat_ws(":", "role", "text").alias("line")
    lines = turns.select("conv_id", "place", "step", line).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return lines.select("conv_id", "line").mapInPandas(_hash_lines, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
