"""Repair the turn order of conversations with the fewest edits: a Viterbi search in chunks.

The roles of a sound conversation are an optional system turn and then pairs of user and
assistant.  The cheapest edits are found from the end backwards, as the cost of the rest
from each of four states.  A long conversation is cut into chunks that are searched at the
same time, each from a guess of the costs behind it.  A chunk runs again while the costs
found behind it differ from its guess by more than a constant; a constant changes no
decision.  The edits are then traced forwards, and chunks whose entry state was guessed
wrongly are traced again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import SPACE, saved, text_of
from quayside.operators.common import join_keys
from quayside.session import ship_package

#: Turns of one chunk.
CHUNK = 4096
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
NEVER = 1 << 40

# States: nothing yet, after system, after user, after assistant.
INITIALS = "sua"
#: The state after a turn of each role (system, user, assistant, any other); -1: not allowed.
NEXT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
#: The state after an inserted turn, or one with a new role: whichever of user and assistant is due.
DUE = np.array([2, 2, 3, 2])
#: What the end costs: turns are inserted until an assistant had the last word.
END = np.array([0, 2 * INSERT, INSERT, 0])
SOUND, CUT, VOID = range(3)


def kept_cost() -> np.ndarray:
    """The cost of keeping a turn, by fault and role, in each state."""
    cost = np.where(NEXT.T >= 0, 0, NEVER)[None] + np.array([0, TRUNCATED, NEVER])[:, None, None]
    return np.minimum(cost, NEVER)


KEEP = kept_cost()
RENAME = np.array([REROLE, REROLE + TRUNCATED, NEVER])


def batches_of_turns(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each place, the chunks that have a turn there."""
    order = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    for place, n in enumerate(longer):
        yield order[:n], place


def backward(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The costs of the rest before and after every turn, and those before each chunk.

    ``codes`` are the turns of all chunks, one chunk after the other; ``ends`` what stands
    behind each chunk costs from each state.
    """
    before, after = np.zeros((len(codes), 4), dtype=np.int64), np.zeros((len(codes), 4), dtype=np.int64)
    costs, last = ends.astype(np.int64).copy(), np.cumsum(lengths) - 1
    for chunk, place in batches_of_turns(lengths):
        turn = last[chunk] - place
        rest, fault, role = costs[chunk], codes[turn] // 4, codes[turn] % 4
        after[turn] = rest
        keep = KEEP[fault, role] + np.take_along_axis(rest, np.maximum(NEXT[:, role].T, 0), axis=1)
        best = np.minimum(np.minimum(rest + DELETE, keep), RENAME[fault][:, None] + rest[:, DUE])
        for _ in range(2):
            best = np.minimum(best, INSERT + best[:, DUE])
        before[turn] = costs[chunk] = best
    return before, after, costs


def forward(
    codes: np.ndarray, lengths: np.ndarray, before: np.ndarray, after: np.ndarray, entry: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """What each turn comes to, as a place in ``EDITS`` and ``TURNS``, and the state after each chunk.

    Of equally cheap edits, the one whose initial comes first is taken: delete, insert,
    keep, rerole.
    """
    done, state, first = np.zeros(len(codes), dtype=np.int64), entry.astype(np.int64).copy(), np.cumsum(lengths) - lengths
    for chunk, place in batches_of_turns(lengths):
        turn, s = first[chunk] + place, state[chunk]
        cost = lambda table, at: np.take_along_axis(table[turn], at[:, None], axis=1)[:, 0]
        for n in range(2):
            more = (cost(before, s) != DELETE + cost(after, s)) & (cost(before, s) == INSERT + cost(before, DUE[s]))
            s = np.where(more, DUE[s], s)
            done[turn] = 4 * done[turn] + np.where(more, s, 0)
        fault, role = codes[turn] // 4, codes[turn] % 4
        kept = np.maximum(NEXT[s, role], 0)
        delete = cost(before, s) == DELETE + cost(after, s)
        keep = ~delete & (cost(before, s) == KEEP[fault, role, s] + cost(after, kept))
        done[turn] = 4 * done[turn] + np.where(delete, 0, np.where(keep, 1, DUE[s]))
        state[chunk] = np.where(delete, s, np.where(keep, kept, DUE[s]))
    return 4 * done, state


def outcomes() -> tuple[np.ndarray, np.ndarray]:
    """Edits and turns for two insertions, a turn's own edit and the state at the end of a conversation.

    Of the turns, ``K`` is the one given, ``U`` and ``A`` are the same as user and assistant,
    ``u`` and ``a`` are empty ones.
    """
    insertion, own, tail = ["", "", "u", "a"], ["", "K", "U", "A"], ["", "ua", "a", ""]
    edits, turns = [], []
    for one, two, mine, last in product(range(4), repeat=4):
        turns.append(insertion[one] + insertion[two] + own[mine] + tail[last])
        edits.append("I" * len(insertion[one] + insertion[two]) + "DKRR"[mine] + "I" * len(tail[last]))
    return np.array(edits, dtype=object), np.array(turns, dtype=object)


EDITS, TURNS = outcomes()


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), pa.compute.list_value_length(column).to_numpy().astype(np.int64)


def costs_before(chunks: DataFrame) -> DataFrame:
    """``start`` of each chunk and the costs before it, less the smallest of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, _, costs = backward(*lists(batch["codes"]), lists(batch["ends"])[0].reshape(-1, 4))
                costs -= costs.min(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([batch["start"], pa.array(list(costs))], names=["start", "costs"])

    return chunks.select("start", "codes", "ends").mapInArrow(run, "start long, costs array<long>")


def traced(chunks: DataFrame) -> DataFrame:
    """``start`` of each chunk, the ``edits`` and ``turns`` of its turns and the state after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, lengths = lists(batch["codes"])
                before, after, _ = backward(codes, lengths, lists(batch["ends"])[0].reshape(-1, 4))
                done, state = forward(codes, lengths, before, after, batch["entry"].to_numpy())
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                final = batch["later"].is_null().to_numpy(zero_copy_only=False)
                done[ends[1:][final] - 1] += state[final]
                texts = [pa.ListArray.from_arrays(ends, pa.array(table[done], pa.string())) for table in (EDITS, TURNS)]
                yield pa.RecordBatch.from_arrays([batch["start"], *texts, pa.array(state.astype(np.int32))], names=["start", "edits", "turns", "exit"])

    return chunks.select("start", "later", "codes", "ends", "entry").mapInArrow(
        run, "start long, edits array<string>, turns array<string>, exit int")


def searched(chunks: DataFrame) -> DataFrame:
    """``start``, ``edits`` and ``exit`` of all chunks, which are linked by ``earlier`` and ``later``."""
    literal = lambda values: F.array(*[F.lit(int(v)).cast("long") for v in values])
    whole = chunks.where("earlier is null and later is null").withColumn("ends", literal(END)).withColumn("entry", F.lit(0))
    parts = saved(chunks.where("earlier is not null or later is not null"))
    out = traced(whole)
    if parts.isEmpty():
        return out
    guess = saved(parts.select("start", F.when(F.col("later").isNull(), literal(END)).otherwise(literal([0] * 4)).alias("ends")))
    running, found = guess, None
    while True:
        new = costs_before(parts.join(running, "start"))
        found = saved(new if found is None else found.join(new, "start", "left_anti").unionByName(new))
        behind = parts.join(found.select(F.col("start").alias("later"), F.col("costs").alias("ends")), "later").select("start", "ends")
        running = saved(behind.join(guess.withColumnRenamed("ends", "old"), "start").where("ends != old").select("start", "ends"))
        if running.isEmpty():
            break
        guess = saved(guess.join(running, "start", "left_anti").unionByName(running))

    parts = saved(parts.join(guess, "start"))
    entry = saved(parts.select("start", F.when(F.col("earlier").isNull(), 0).otherwise(3).alias("entry")))
    running, found = entry, None
    while True:
        new = traced(parts.join(running, "start"))
        found = saved(new if found is None else found.join(new, "start", "left_anti").unionByName(new))
        ahead = parts.join(found.select(F.col("start").alias("earlier"), F.col("exit").alias("entry")), "earlier").select("start", "entry")
        running = saved(ahead.join(entry.withColumnRenamed("entry", "old"), "start").where("entry != old").select("start", "entry"))
        if running.isEmpty():
            return out.unionByName(found)
        entry = saved(entry.join(running, "start", "left_anti").unionByName(running))


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn in order of ``id``, ``at``: its ``fault``, the cheapest ``edits`` and what comes ``out``.

    A turn without text is blank, one whose role and text came earlier is a duplicate, one
    that does not end in ``.``, ``!`` or ``?`` is truncated.  Keeping a turn is free, a new
    role costs 1, deleting 2, inserting an empty turn 5, and a truncated turn that stays 5.
    Blank turns and duplicates must go.  ``edits`` has the initials of the edits up to and
    with this turn (and after it for the last one), ``out`` the turns that they give, each
    with ``role`` and ``text``.  ``adjoining`` has the initials of the role before and this one.

    Turns go by number, null first, then by role and text.  Null roles and texts count as
    one space.  Turns without an id form one conversation.
    """
    ship_package(turns.sparkSession)
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    # range partitioning samples its borders: the places must come from one pass
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))

    same = ["id", "role", "size", "digest"]
    short = rows.select(
        "id", "at", "role", F.octet_length("text").alias("size"), F.xxhash64("text").alias("digest"), F.left("role", F.lit(1)).alias("initial"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"), (~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")).alias("open"),
    )
    marked = join_keys(short, short.groupBy(*same).agg(F.min("at").alias("first")), same)
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
    role = F.coalesce(*[F.when(F.col("initial") == r, i) for i, r in enumerate(INITIALS)], F.lit(len(INITIALS)))
    kind = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT).otherwise(VOID)
    marked = saved(marked.withColumn("fault", fault).select("id", "at", "fault", (4 * kind + role).alias("code")))

    # one row per chunk and conversation: thousands of times fewer than turns
    of = Window.partitionBy("id").orderBy("start")
    chunks = (
        marked.groupBy("id", F.expr(f"at div {CHUNK}").alias("chunk"))
        .agg(F.min("at").alias("start"), F.sort_array(F.collect_list(F.struct("at", "code"))).alias("turns"))
        .select("id", "start", F.col("turns.code").alias("codes"))
        .withColumn("earlier", F.lag("start").over(of)).withColumn("later", F.lead("start").over(of))
        .withColumn("before", F.lag(F.element_at("codes", -1)).over(of))
    )
    chunks = saved(chunks)
    found = searched(chunks).join(chunks.select("start", "before", "codes"), "start")
    found = found.select("start", "before", "codes", F.posexplode(F.arrays_zip("edits", "turns")).alias("i", "done")).select(
        (F.col("start") + F.col("i")).alias("at"), "done.*",
        F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("codes", F.col("i") - 1)).alias("previous"),
    )

    def turn(x: Column) -> Column:
        role = F.when(F.lower(x) == "u", "user").when(F.lower(x) == "a", "assistant").otherwise(F.col("role"))
        return F.struct(role.alias("role"), F.when(x.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    initial = lambda code: F.substr(F.lit(INITIALS + " "), F.col(code) % 4 + 1, F.lit(1))
    return rows.join(found, "at").join(marked.select("at", "fault", "code"), "at").select(
        "id", "at", "turn", "fault", F.concat(initial("previous"), initial("code")).alias("adjoining"), "edits",
        F.transform(F.filter(F.split("turns", ""), lambda x: x != ""), turn).alias("out"),
    )


def conversation_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each of ``ids`` (``conv_id``): its faults and the repair of its ``turns``, as digests.

    A conversation without turns has zeros and an empty repair.
    """
    rows = repaired_turns(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One pass over the turns in order: of a long conversation only the running hash is held."""
        now, audit, sha, cost, empty, out = None, [], hashlib.sha256(), 0, True, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is not None and row["id"] != now[0]:
                    out.append((*now, "".join(audit), sha.hexdigest(), cost))
                    audit, sha, cost, empty = [], hashlib.sha256(), 0, True
                now = (row["id"],)
                audit.append(row["edits"])
                cost += sum({"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}[x] for x in row["edits"])
                cost += TRUNCATED if row["fault"] == "truncated" and "D" not in row["edits"] else 0
                for x in row["out"]:
                    sha.update(f"{'' if empty else chr(10)}{x['role']}:{x['text']}".encode())
                    empty = False
            if len(out) > 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema=schema)
                out = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in [*out, (*now, "".join(audit), sha.hexdigest(), cost)]], schema=schema)

    names = ["id", "audit", "repaired_sha256", "cost"]
    schema = pa.schema([("id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()), ("cost", pa.int64())])
    rows = saved(rows.withColumn("id", F.col("id").cast("long")))
    repairs = rows.select("id", "at", "fault", "edits", "out").repartition("id").sortWithinPartitions("id", "at").mapInArrow(
        digest, "id long, audit string, repaired_sha256 string, cost long")
    number = lambda which: F.count_if(which).cast("long")
    numbered = rows.groupBy("id", "turn").agg(
        *[number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        number(~F.col("adjoining").isin("su", "ua", "au")).alias("illegal"))
    faults = numbered.groupBy("id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("long").alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "illegal")])
    both = join_keys(faults, repairs, ["id"])
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    ids = ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    return join_keys(ids, both, ["id"], "left").select(
        F.col("id").alias("conv_id"), *[zero(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
