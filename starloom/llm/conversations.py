"""Find structural faults in conversations and repair them with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, ending with the assistant. What a turn does to the state of that pattern is a small
min-plus matrix: the cheapest edits, and their audit, between any two states. Matrices of
neighbouring turns multiply, so the turns of all conversations of a task are first compressed
by Re-Pair: the most frequent pair of neighbouring symbols becomes a rule, again and again. Each
rule's matrix is computed once, from the bottom up, and serves every conversation that the rule
occurs in. Audits are ropes, whose letters are only spelled out to break a tie or at the end.

Turns are sorted over the whole cluster and cut into pieces of bounded size, so a conversation
with a large share of all turns is worked on by many tasks. Only the matrices of its pieces, a few
bytes for each turn, come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import new_folder, text_key

RENAME, DELETE, INSERT, LEAVE_CUT = 1, 2, 5, 5
"""What it costs to change a role, delete a turn, insert an empty one, and keep a turn that breaks off."""

BLANKS = " \t\n\r\v\f"
SENTENCE_ENDS = tuple(".!?")
LEGAL = {"su", "ua", "au"}

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
"""The state after a turn of each role, by its initial."""
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
"""The role that an inserted or renamed turn gets in each state."""
ROLES = {"u": "user", "a": "assistant"}

# The edits of one turn or more: for two states, their least cost and the rope of their letters.
Matrix = list[list[tuple[int, object] | None]]


def spelled(rope: object) -> str:
    """The letters of a rope: a string, or a pair of ropes."""
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += (part[1], part[0])
    return "".join(out)


def better(a: tuple[int, object], b: tuple[int, object] | None) -> bool:
    """Whether edits cost less, or as much with an audit that sorts first."""
    return b is None or a[0] < b[0] or (a[0] == b[0] and spelled(a[1]) < spelled(b[1]))


def times(a: Matrix, b: Matrix) -> Matrix:
    """The edits of one stretch of turns followed by those of another.

    No audit of equal cost is the beginning of another one, so the best parts make the best whole.
    """
    out: Matrix = [[None] * 4 for _ in STATES]
    for i in STATES:
        for k in STATES:
            if a[i][k] is None:
                continue
            for j in STATES:
                if b[k][j] is not None:
                    found = a[i][k][0] + b[k][j][0], (a[i][k][1], b[k][j][1])
                    if better(found, out[i][j]):
                        out[i][j] = found
    return out


def inserted() -> Matrix:
    """Inserting no turn, or as many as it takes to reach another state."""
    out: Matrix = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for i in STATES:
        state, cost, letters = i, 0, ""
        for _ in range(2):
            state, cost, letters = AFTER[EXPECTED[state]], cost + INSERT, letters + "I"
            if out[i][state] is None:
                out[i][state] = cost, letters
    return out


INSERTED = inserted()
GONE = "-"
"""The symbol of a turn that must be deleted. Others are the role's initial, in upper case if the text breaks off."""


def turn_matrix(symbol: str) -> Matrix:
    """Inserting turns or none, then keeping, renaming or deleting one turn."""
    edit: Matrix = [[None] * 4 for _ in STATES]
    for i in STATES:
        options = [(i, (DELETE, "D"))]
        if symbol != GONE:
            extra = LEAVE_CUT if symbol.isupper() else 0
            role = symbol.lower()
            if role == EXPECTED[i] or (role == "s" and i == START):
                options.append((AFTER[role], (extra, "K")))
            options.append((AFTER[EXPECTED[i]], (extra + RENAME, "R")))
        for j, found in options:
            if better(found, edit[i][j]):
                edit[i][j] = found
    return times(INSERTED, edit)


def compress(sequences: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair over several strings: the rules, and each string in symbols.

    A symbol below 256 is a character, and 256 + k stands for the two symbols of rule k.
    """
    data = np.concatenate([np.append(np.frombuffer(s.encode("latin-1"), np.uint8).astype(np.int64), -1) for s in sequences] or [np.zeros(0, np.int64)])
    rules: list[tuple[int, int]] = []
    while len(data) > 1:
        inner = (data[:-1] >= 0) & (data[1:] >= 0)
        pairs = np.where(inner, data[:-1] << 32 | np.maximum(data[1:], 0), -1)
        kinds, counts = np.unique(pairs[inner], return_counts=True)
        if not len(kinds) or counts.max() < 2:
            break
        pair = kinds[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run of equal symbols only every second pair can be replaced.
        fresh = np.diff(at, prepend=-2) > 1
        run = np.maximum.accumulate(np.where(fresh, at, 0))
        at = at[(at - run) % 2 == 0]
        data[at] = 256 + len(rules)
        data = np.delete(data, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    ends = np.flatnonzero(data < 0)
    return rules, [part[part >= 0].tolist() for part in np.split(data, ends)[: len(ends)]]


def transfer(sequences: list[str]) -> dict[str, Matrix]:
    """The matrix of every distinct string of turn symbols, by one grammar for all of them."""
    distinct = sorted(set(sequences))
    rules, compressed = compress(distinct)
    known: dict[int, Matrix] = {ord(c): turn_matrix(c) for c in set("".join(distinct))}
    for k, (left, right) in enumerate(rules):
        known[256 + k] = times(known[left], known[right])
    out = {}
    for sequence, symbols in zip(distinct, compressed):
        matrix = known[symbols[0]]
        for symbol in symbols[1:]:
            matrix = times(matrix, known[symbol])
        out[sequence] = matrix
    return out


def pieces(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, roles, texts, _piece, _conv): each conversation in order, as one piece or several in rising order.

    A piece is cut where a conversation or a batch of rows ends, so it never holds more rows than a batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            ends = pa.array(np.append(first, batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first)), *[pa.ListArray.from_arrays(ends, batch.column(i)) for i in (1, 2, 3)]],
                ["conv_id", "turns", "roles", "texts"],
            )

    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    order = ["conv_id", "turn", "role", "text"]
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turns array<long>, roles array<string>, texts array<string>"
    )
    return found.select("*", F.monotonically_increasing_id().alias("_piece"), F.xxhash64("conv_id").alias("_conv"))


def seen_in_earlier_pieces(cut: DataFrame) -> DataFrame:
    """(_piece, seen): the positions of turns whose role and text an earlier piece of the conversation has."""
    several = cut.groupBy("_conv").agg(F.count("*").alias("n")).where("n > 1").select("_conv")
    turns = cut.join(several, "_conv").select("_conv", "conv_id", "_piece", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn"))
    turns = turns.select("_conv", "_piece", "at", F.col("turn.roles").alias("role"), *text_key(F.col("turn.texts")))
    same = ["_conv", "role", "key_a", "key_b"]
    first = turns.groupBy(*same).agg(F.min("_piece").alias("first"))
    return turns.join(first, same).where("_piece > first").groupBy("_piece").agg(F.collect_list("at").alias("seen"))


PIECE = "piece long, low long, high long, different long, blank long, duplicate long, truncated long, illegal long, ends string, costs array<int>, audits array<string>"


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The faults and the transfer matrix of each piece."""
    for batch in batches:
        rows, sequences = batch.to_pylist(), []
        for row in rows:
            count, symbols, seen, before = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set(), set(row["seen"] or ())
            for at, turn in enumerate(zip(row["roles"], row["texts"])):
                role, text = turn[0][:1], turn[1].rstrip(BLANKS)
                fault = "blank" if not text else "duplicate" if turn in seen or at in before else None if text.endswith(SENTENCE_ENDS) else "truncated"
                seen.add(turn)
                if fault:
                    count[fault] += 1
                role = role if role in AFTER else "x"
                symbols.append(GONE if fault in ("blank", "duplicate") else role.upper() if fault else role)
            initials, known = [r[:1] for r in row["roles"]], [t for t in row["turns"] if t is not None]
            row |= count | {
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "ends": (initials[0] or "x") + (initials[-1] or "x"),
                "low": min(known, default=None), "high": max(known, default=None), "different": len(set(known)),
            }
            sequences.append("".join(symbols))
        matrices = transfer(sequences)
        spelled_out = {s: [found and (found[0], spelled(found[1])) for line in m for found in line] for s, m in matrices.items()}
        names = ["_conv", "conv_id", "piece", "low", "high", "different", "blank", "duplicate", "truncated", "illegal", "ends"]
        columns = [pa.array([row["_piece" if n == "piece" else n] for row in rows], batch.schema.field("conv_id").type if n == "conv_id" else pa.string() if n == "ends" else pa.int64()) for n in names]
        for at, kind in enumerate((pa.int32(), pa.string())):
            columns.append(pa.array([[found and found[at] for found in spelled_out[s]] for s in sequences], pa.list_(kind)))
        yield pa.RecordBatch.from_arrays(columns, [*names, "costs", "audits"])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each conversation together and choose the cheapest edits."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            parts = sorted(row["parts"], key=lambda p: p["piece"])
            # For each state: the cost so far, the audit as a rope, and the pieces with the state each begins in.
            best = {START: (0, "", None)}
            for part in parts:
                after: dict[int, tuple] = {}
                for i, (cost, audit, path) in best.items():
                    for j in STATES:
                        more, letters = part["costs"][4 * i + j], part["audits"][4 * i + j]
                        if more is not None and better((cost + more, (audit, letters)), after.get(j)):
                            after[j] = cost + more, (audit, letters), (path, (part["piece"], i, letters))
                best = after
            final = None
            for i, (cost, audit, path) in best.items():
                end = INSERTED[i][START if i == START else ASSISTANT]
                if better((cost + end[0], (audit, end[1])), final):
                    final = cost + end[0], (audit, end[1]), path, end[1]
            cost, audit, path, last = final
            steps = []
            while path:
                path, (piece, state, letters) = path
                steps.append({"_piece": piece, "state": state, "edits": letters + last})
                last = ""
            known = [p for p in parts if p["low"] is not None]
            different = sum(p["different"] for p in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
            totals = {n: sum(p[n] for p in parts) for n in ("blank", "duplicate", "truncated", "illegal")}
            totals["illegal"] += sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(parts, parts[1:]))
            out.append({"conv_id": row["conv_id"], "gaps": known[-1]["high"] - known[0]["low"] + 1 - different if known else 0, **totals, "cost": cost, "audit": spelled(audit), "steps": steps})
        step = pa.struct([("_piece", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
        whole = [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conv_id", batch.schema.field("conv_id").type), *whole, ("audit", pa.string()), ("steps", pa.list_(step))]))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply its edits to each piece."""
    for batch in batches:
        roles, texts = [], []
        for row in batch.select(["roles", "texts", "state", "edits"]).to_pylist():
            state, turns = row["state"], zip(row["roles"], row["texts"])
            roles.append([])
            texts.append([])
            for letter in row["edits"]:
                role, text = ("", "") if letter == "I" else next(turns)
                if letter != "D":
                    role = role if letter == "K" else ROLES[EXPECTED[state]]
                    state = AFTER[role[0]]
                    roles[-1].append(role)
                    texts[-1].append(text)
        kept = [batch.column(batch.schema.get_field_index(n)) for n in ("conv_id", "_conv", "_piece")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(roles, pa.list_(pa.string())), pa.array(texts, pa.list_(pa.string()))], ["conv_id", "_conv", "_piece", "roles", "texts"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and edits of each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are taken in the order of
    turn (nulls first), role and text. Null roles and texts count as empty, and rows without a conv_id are one
    conversation. The first result has one row for each conversation: gaps in its turn numbers; blank,
    duplicate and truncated turns, each counted under its first fault; illegal neighbours; and the cost and the
    audit of the cheapest edits, one letter each for Keep, Rerole, Delete and Insert. The second result has the
    repaired turns in pieces: conv_id, roles and texts, for ``digests`` or to be exploded. An empty
    table gives two empty results.
    """
    spark, folder = turns.sparkSession, new_folder(turns.sparkSession, "conversations")
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    pieces(turns).write.parquet(f"{folder}/pieces")
    cut = spark.read.parquet(f"{folder}/pieces")
    judged = cut.join(seen_in_earlier_pieces(cut), "_piece", "left").select("_conv", "conv_id", "_piece", "turns", "roles", "texts", "seen").mapInArrow(judge, f"_conv long, {conv}, {PIECE}")
    parts = judged.groupBy("conv_id").agg(F.collect_list(F.struct(*[c for c in judged.columns if c not in ("_conv", "conv_id")])).alias("parts"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    parts.mapInArrow(joined, f"{conv}, {counts}, audit string, steps array<struct<_piece:long,state:int,edits:string>>").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    steps = found.select(F.inline("steps"))
    repaired = cut.join(steps, "_piece").mapInArrow(edited, f"{conv}, _conv long, _piece long, roles array<string>, texts array<string>")
    return found.drop("steps"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation, written as lines of ``role:text``.

    A digest needs all turns in order, so one task reads a whole conversation, piece by piece.
    """
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, lines = None, None, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != now:
                    if digest is not None:
                        out.append((now, digest.hexdigest()))
                    now, digest, lines = row["conv_id"], hashlib.sha256(), 0
                for turn in zip(row["roles"], row["texts"]):
                    digest.update(("\n" * (lines > 0) + ":".join(turn)).encode())
                    lines += 1
            yield written(out, batch.schema.field("conv_id").type)
        if digest is not None:
            yield written([(now, digest.hexdigest())], batch.schema.field("conv_id").type)

    def written(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])

    order = ["_conv", "conv_id", "_piece"]
    return repaired.repartition("_conv").sortWithinPartitions(*order).mapInArrow(run, f"conv_id {conv}, repaired_sha256 string")
