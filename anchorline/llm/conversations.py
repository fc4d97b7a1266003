"""Repairing conversations so that user and assistant take turns.

A repair keeps, deletes or re-roles each turn and may insert empty ones.  Which
repair is cheapest depends only on a conversation's signature: one letter per
turn for its role and fault.  Conversations are sorted by their signatures read
from the end, so that those with a common ending stand next to each other.  An
automaton over the endings then holds every shared ending once: its node knows,
for each state of the turn order, the cost of the cheapest repair of everything
that follows and the first edit of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3


@dataclass(frozen=True)
class Place:
    """A state of the turn order: the role to put here, where that leads, and which role initials may stand here."""

    role: str
    then: int
    allowed: dict[str, int]
    may_end: bool


# An optional system turn, then pairs of user and assistant; or nothing at all.
ORDER = (
    Place("user", 2, {"s": 1, "u": 2}, True),
    Place("user", 2, {"u": 2}, False),
    Place("assistant", 3, {"a": 3}, False),
    Place("user", 2, {"u": 2}, True),
)
UNREACHED = 1 << 60
# Of a node, for each place: cost of the rest, next edit, place after it.
Node = list[tuple[int, str, int]]


def _with_inserts(options: list[dict[str, tuple[int, int]]]) -> Node:
    """The cheapest edit at each place; equal costs go to the letter that sorts first."""
    cost = [min((c for c, _ in o.values()), default=UNREACHED) for o in options]
    # Two inserted turns lead through the whole order.
    for _ in range(2):
        cost = [min(c, cost[p.then] + COSTS[INSERT]) for c, p in zip(cost, ORDER, strict=True)]
    node = []
    for o, c, p in zip(options, cost, ORDER, strict=True):
        o[INSERT] = (cost[p.then] + COSTS[INSERT], p.then)
        edit = min(e for e, (total, _) in o.items() if total == c)
        node.append((c, edit, o[edit][1]))
    return node


def ending() -> Node:
    """The node behind the last turn."""
    return _with_inserts([{"": (0, i)} if p.may_end else {} for i, p in enumerate(ORDER)])


def before(letter: str, rest: Node) -> Node:
    """The node of an ending that starts with ``letter`` and goes on as ``rest``.

    Letters are the initials s, u and a, o for any other role, upper case
    where the text is truncated, and x for a turn that must go.
    """
    options = []
    for i, place in enumerate(ORDER):
        choice = {DELETE: (rest[i][0] + COSTS[DELETE], i)}
        if letter != "x":
            extra = TRUNCATED_COST if letter.isupper() else 0
            choice[REROLE] = (rest[place.then][0] + COSTS[REROLE] + extra, place.then)
            then = place.allowed.get(letter.lower())
            if then is not None:
                choice[KEEP] = (rest[then][0] + COSTS[KEEP] + extra, then)
        options.append(choice)
    return _with_inserts(options)


class Endings:
    """Path through the automaton for the latest signature; a common ending keeps its nodes."""

    def __init__(self) -> None:
        self.letters: list[str] = []
        self.nodes = [ending()]

    def repair(self, signature: str) -> tuple[int, list[tuple[str, str]]]:
        """Cost and edits of the cheapest repair, each edit with the role that the order asks for there."""
        letters = list(reversed(signature))
        if letters != self.letters:
            shared = 0
            for a, b in zip(letters, self.letters, strict=False):
                if a != b:
                    break
                shared += 1
            del self.nodes[shared + 1 :]
            for letter in letters[shared:]:
                self.nodes.append(before(letter, self.nodes[-1]))
            self.letters = letters
        edits, left, place = [], len(letters), 0
        while True:
            _, edit, then = self.nodes[left][place]
            if not edit:
                return self.nodes[-1][0][0], edits
            edits.append((edit, ORDER[place].role))
            left -= edit != INSERT
            place = then


def _apply(edits: list[tuple[str, str]], turns: list[dict]) -> list[dict]:
    rows, source = [], iter(turns)
    for edit, role in edits:
        turn = {"text": ""} if edit == INSERT else next(source)
        if edit != DELETE:
            rows.append({"role": turn["role"] if edit == KEEP else role, "text": turn["text"]})
    return rows


TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    for batch in batches:
        costs, audits, repaired = [], [], []
        for signature, turns in zip(batch.column("signature").to_pylist(), batch.column("turns"), strict=True):
            cost, edits = endings.repair(signature)
            costs.append(cost)
            audits.append("".join(edit for edit, _ in edits))
            repaired.append(_apply(edits, turns.as_py()))
        kept = [n for n in batch.schema.names if n not in ("signature", "turns")]
        columns = [pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(repaired, pa.list_(TURN))]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are read by number, NULLs first, then by role and text; NULL roles
    and texts count as blank.  A turn's first fault counts: blank, duplicate
    (role and text stood earlier), truncated (no full stop, exclamation or
    question mark at the end).  Blank and duplicate turns must go.

    Returns ``conv_id, gaps`` (numbers missing between first and last turn),
    ``blank, duplicate, truncated, illegal`` (neighbours whose roles may not
    follow each other), ``cost, audit`` (the edits as letters: D, I, K, R) and
    ``repaired``, the turns afterwards.  Roles are told by their first letter.
    A conversation must fit into one row, as its repaired form does.
    """
    number = F.col("turn").cast("bigint").alias("turn")
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", number, *texts).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    solid = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(solid == "", "blank")
        .when(earlier, "duplicate")
        .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    gathered = (
        rows.withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.sort_array(F.collect_list(F.struct("turn", "role", "text", letter.alias("letter")))).alias("turns"),
        )
    )
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    neighbours = F.zip_with(initials, F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    signed = gathered.select(
        *[c for c in gathered.columns if c != "turns"],
        F.size(F.filter(neighbours, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        F.array_join(F.transform("turns", lambda t: t["letter"]), "").alias("signature"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
    )
    # Conversations of one signature may be many; their ids spread them over partitions.
    from_end = F.reverse("signature")
    ordered = signed.repartitionByRange(from_end, F.col("conv_id")).sortWithinPartitions(from_end)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in signed.schema if f.name not in ("signature", "turns"))
    return ordered.mapInArrow(_repair, f"{kept}, cost bigint, audit string, repaired array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of its repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = repair_conversations(turns)
    digest = F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    return repaired.select(*[c for c in repaired.columns if c != "repaired"], digest)
