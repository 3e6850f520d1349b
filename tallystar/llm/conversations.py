"""Repair of conversations: cheapest edits after which user and assistant take turns.

A sound conversation may open with one system turn, then holds pairs of a user
and an assistant turn, or it is empty. Edits are written as letters: K keeps a
turn, D deletes it, R gives it to the user or the assistant, and I inserts an
empty turn. The letters of a conversation, in order, are its audit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.llm.scratch import keep
from tallystar.llm.shared import for_texts

WHITE_SPACE = " \t\n\v\f\r"
REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
# Roles that may follow one another, by their first letters.
FOLLOWING = ("su", "ua", "au")
# First and last role of a sound conversation; nothing at all is sound too.
SOUND = ("", "ua", "sa")
ROLES = {"u": "user", "a": "assistant"}
# Turns whose letters are joined at a time.
BLOCK = 10_000
# Conversations whose repair one Python worker remembers, and the longest of them.
REMEMBERED, SHORT = 100_000, 50

# What a span of turns can become, by its first and last role ("" for nothing),
# with the cost and the audit of the cheapest way there.
Span = dict[str, tuple[int, str]]


def joined(left: Span, right: Span) -> Span:
    """What two neighbouring spans can become together.

    Of equally cheap ways the one with the least audit stays. Neither audit can
    begin with the other one, as each turn has one letter and an insertion costs
    something, so the least audit of a whole is made of the least of its parts."""
    best: Span = {}
    for a, (cost, audit) in left.items():
        for b, (more, rest) in right.items():
            if a and b and a[1] + b[0] not in FOLLOWING:
                continue
            ends = a[0] + b[1] if a and b else a or b
            cell = (cost + more, audit + rest)
            if ends not in best or cell < best[ends]:
                best[ends] = cell
    return best


def insertions() -> Span:
    """What insertions alone can put between two turns."""
    one = {"": (0, ""), "uu": (INSERT_COST, "I"), "aa": (INSERT_COST, "I")}
    found: Span = {}
    wider = one
    while wider != found:
        found, wider = wider, joined(wider, one)
    return found


def turn_span(letter: str, between: Span) -> Span:
    """What one turn can become, insertions around it included. ``letter`` is
    the first letter of its role (o for other roles), a capital if its text is
    cut off, or x if it has to go."""
    ways: Span = {"": (DELETE_COST, "D")}
    if letter != "x":
        ending = TRUNCATED_COST if letter.isupper() else 0
        ways |= {role * 2: (REROLE_COST + ending, "R") for role in ROLES}
        if letter.lower() != "o":
            ways[letter.lower() * 2] = (ending, "K")
    return joined(joined(between, ways), between)


def repairs() -> Callable[[list[str]], list[dict]]:
    """A function that finds cost and audit of the cheapest repair of each
    conversation in a list, given as the letters of its turns."""
    between = insertions()
    turns = {letter: turn_span(letter, between) for letter in "suaoSUAOx"}
    known: dict[str, dict] = {}

    def repair(letters: str) -> dict:
        if letters in known:
            return known[letters]
        # Spans of one turn join to spans of two, four and so on. All ways to
        # split a span lead to the same cells, so one split is enough.
        spans = [turns[letter] for letter in letters] or [between]
        while len(spans) > 1:
            rest = spans[len(spans) // 2 * 2 :]
            spans = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])] + rest
        cost, audit = min(spans[0][ends] for ends in SOUND if ends in spans[0])
        found = {"cost": cost, "audit": audit}
        if len(letters) <= SHORT and len(known) < REMEMBERED:
            known[letters] = found
        return found

    return lambda conversations: [repair(letters) for letters in conversations]


def _turns(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return turns.select("conv_id", "turn", text("role"), text("text")).withColumn("said", F.xxhash64("role", "text"))


def _order() -> list:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("said")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id,
    turn, role, text).

    A turn is blank without any character but white space, a duplicate if an
    earlier one has its role and text, and truncated if it doesn't end in a full
    stop, exclamation or question mark; the first of these counts. Blank turns
    and duplicates have to be deleted; a truncated turn that stays costs extra.

    Returns conv_id, gaps (numbers missing between the least and the greatest
    turn), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow one another), cost and audit. Turns without a number come first, and
    equal numbers go by role, then by a hash of the text; a null role or text is
    empty. An empty table gives no rows.

    Texts stay where they are read. A conversation's letters, one for each turn,
    meet in one task, as its audit does."""
    spoken = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    rows = _turns(turns).select(
        "conv_id",
        "turn",
        "role",
        "said",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (spoken == "").alias("blank"),
        (~F.right(spoken, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(*_order())
    copies = Window.partitionBy("conv_id", "role", "said").orderBy(F.asc_nulls_first("turn"))
    before = F.lag("initial").over(in_order)
    placed = (
        rows.repartition("conv_id")
        .withColumn("copy", F.row_number().over(copies))
        .select(
            "*",
            F.row_number().over(in_order).alias("place"),
            F.coalesce(~F.concat(before, "initial").isin(*FOLLOWING), F.lit(False)).alias("illegal"),
            (~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
        )
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("cut_off"), "truncated")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    number = lambda condition: F.count(F.when(condition, 1))
    in_place = lambda part: F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda x: x["letters"]), "")
    faults = ["blank", "duplicate", "truncated"]
    blocks = (
        placed.withColumn("fault", fault)
        .groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            number(F.col("new_turn") & F.col("turn").isNotNull()).alias("turns"),
            *[number(F.col("fault") == name).alias(name) for name in faults],
            number(F.col("illegal")).alias("illegal"),
            in_place(F.struct("place", letter.alias("letters"))).alias("letters"),
        )
    )
    whole = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in [*faults, "illegal"]],
        in_place(F.struct("block", "letters")).alias("letters"),
    )
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string())])
    repaired = whole.withColumn("repair", for_texts(F.col("letters"), repairs, "cost long, audit string", kind))
    return repaired.select("conv_id", "gaps", *faults, "illegal", "repair.cost", "repair.audit")


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its audit.

    ``plans`` (conv_id, audit) comes from ``plan_repairs`` for the same turns.
    Returns conv_id, place (from 1), role and text. The turns of a conversation
    follow one another in one partition, in order; a task holds one batch of
    them at a time. A conversation of which nothing stays has no rows."""
    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("role", "string").add("text", "string")
    audits = plans.select("conv_id", "audit")
    # A conversation's audit is sorted before its turns, which then take their edits from it.
    feed = _turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(audits, allowMissingColumns=True)
    sorted_feed = feed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits: Iterator[re.Match] = iter(())
        place, last = 0, ""
        for batch in batches:
            made: list[tuple] = []
            for conv_id, role, text, audit in zip(*[batch[name].to_pylist() for name in ("conv_id", "role", "text", "audit")]):
                if audit is not None:
                    edits, place, last = re.finditer(r"I*[DKR](?:I+$)?", audit), 0, ""
                    continue
                for edit in next(edits)[0]:
                    if edit == "D":
                        continue
                    place += 1
                    if edit == "K":
                        last = role[0]
                        made.append((conv_id, place, role, text))
                    else:
                        last = "a" if last == "u" else "u"
                        made.append((conv_id, place, ROLES[last], text if edit == "R" else ""))
            columns = list(zip(*made)) or [[]] * 4
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return sorted_feed.mapInArrow(edited, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation that ``repair_conversations``
    returned: of its turns, written ``role:text`` and joined by line breaks."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield _digest_batch(done, kind)
        if digest:
            yield _digest_batch([(current, digest.hexdigest())], kind)

    return repaired.mapInArrow(digests, StructType([repaired.schema["conv_id"]]).add("sha256", "string"))


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """The result of ``plan_repairs`` with repaired_sha256, a digest of each
    repaired conversation."""
    turns = turns.select("conv_id", "turn", "role", "text")
    plans = keep(plan_repairs(turns), "repair-plans")
    digests = conversation_digests(repair_conversations(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
