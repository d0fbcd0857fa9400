"""Repairing the roles of conversations at least cost, and rendering them.

A legal conversation is an optional system turn, then user and assistant in
turn, ending with the assistant.  A dynamic program over these states finds the
cheapest way to make every conversation legal: keep a turn, merge it with the
one before, give it another role, or put an empty turn in front of it.

Turns are range-partitioned by conversation and turn, so a very long
conversation is spread over many tasks.  For the conversations that a partition
boundary cuts, each task first finds the costs from every state to every state
of its part; a few numbers for each boundary then settle the states there.
The rendered parts are joined again, so that partitions leave no trace in the
result: a conversation is one row unless it is longer than PIECE characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import settled, table

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Other names of the roles.
NAMES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER, "assistant": ASSISTANT, "bot": ASSISTANT, "gpt": ASSISTANT, "model": ASSISTANT}
#: Which turns may follow each state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 1 << 40
#: A conversation of more characters is given in pieces of about this many, MARKS counted for each turn.
PIECE, MARKS = 1 << 24, 32


def inserted(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that lead from a state to a turn of a role, if any do."""
    if role in LEGAL[state]:
        return ()
    return next(((n,) for n in LEGAL[state] if n != SYSTEM and role in LEGAL[n]), None)


def steps_of() -> dict[int, dict[int, list[tuple[int, int, bool, tuple[int, ...]]]]]:
    """By a turn's role (0: unknown) and the state before it: (cost, state after,
    merged, inserted turns), the cheapest first."""
    out = {}
    for role in range(4):
        for state in range(4):
            found = []
            for new in (SYSTEM, USER, ASSISTANT):
                label = 0 if new == role else RELABEL
                if new == state:
                    found.append((label + MERGE, new, True, ()))
                if (extra := inserted(state, new)) is not None:
                    found.append((label + INSERT * len(extra), new, False, extra))
            out.setdefault(role, {})[state] = sorted(found)
    return out


STEPS = steps_of()
#: Empty turns that end a conversation, by its last state.
ENDS = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def role_of(name: str | None) -> int:
    return NAMES.get((name or "").strip().lower(), 0)


def onward(costs: list[int], role: int) -> tuple[list[int], list[tuple | None]]:
    """The least cost of each state after one more turn, and the step that led there."""
    out, how = [NEVER] * 4, [None] * 4
    for state, before in enumerate(costs):
        if before < NEVER:
            for cost, new, merged, extra in STEPS[role][state]:
                if before + cost < out[new]:
                    out[new], how[new] = before + cost, (state, merged, extra)
    return out, how


def entering(state: int) -> list[int]:
    return [0 if s == state else NEVER for s in range(4)]


def crossing(roles: list[int]) -> tuple[list[int], list[int]]:
    """The least costs from each state to each state over some turns, and how the
    ways into one state rank: as repaired() would choose if they cost the same."""
    costs, ranks = [entering(s) for s in range(4)], [[s] * 4 for s in range(4)]
    for role in roles:
        steps = [onward(own, role) for own in costs]
        costs, before = [c for c, _ in steps], ranks
        ranks = [[0] * 4 for _ in range(4)]
        for state in range(4):
            ways = [(how[state][0], before[s][how[state][0]], s) for s, (_, how) in enumerate(steps) if how[state]]
            for rank, (*_, s) in enumerate(sorted(ways)):
                ranks[s][state] = rank
    return sum(costs, []), sum(ranks, [])


def cheapest_end(costs: list[int]) -> int:
    return min(range(4), key=lambda s: costs[s] + INSERT * len(ENDS[s]))


def repaired(roles: list[int], first: int = START, last: int | None = None) -> list[tuple[int, bool, tuple[int, ...]]]:
    """For every turn its role, whether it joins the turn before, and the empty
    turns in front of it, from the state first to the state last (or the best end)."""
    costs, trail = entering(first), []
    for role in roles:
        costs, how = onward(costs, role)
        trail.append(how)
    state, out = cheapest_end(costs) if last is None else last, []
    for how in reversed(trail):
        before, merged, extra = how[state]
        out.append((state, merged, extra))
        state = before
    return out[::-1]


def rendered(turns: list[tuple[str | None, str | None]], first: int = START, last: int | None = None) -> list[tuple[int, int, int, str]]:
    """For each of the turns (role, text), repaired: whether it was merged and
    relabelled, how many empty turns were inserted, and its text with marks.
    With last given, more turns follow elsewhere: the final turn stays open."""
    out, is_open = [], first != START
    for (name, text), (new, joins, extra) in zip(turns, repaired([role_of(r) for r, _ in turns], first, last), strict=True):
        text, marks = (text or "").replace("<|", "< |"), "\n\n" if joins else ""
        for turn in () if joins else (*extra, new):
            marks += f"{'<|end|>\n' * is_open}<|{ROLES[turn - 1]}|>\n"
            is_open = True
        out.append((int(joins), int(role_of(name) != new), len(extra), marks + text))
    if last is None:
        merged, relabelled, empty, text = out[-1]
        missing = ENDS[new]
        ends = "".join(f"<|end|>\n<|{ROLES[turn - 1]}|>\n" for turn in missing)
        out[-1] = merged, relabelled, empty + len(missing), f"{text}{ends}<|end|>\n"
    return out


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, int, int, int]:
    """A whole conversation as one string, and how many turns were merged, relabelled and inserted."""
    *repairs, texts = zip(*rendered(turns), strict=True)
    return "".join(texts), *map(sum, repairs)


def size_of(turn: tuple[str | None, str | None]) -> int:
    return len(turn[1] or "") + MARKS


def conversations_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[tuple]]]:
    """Partition number, conversation and its turns, from rows in order; exact repeats are left out."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("place", "conv_id", "turn", "role", "text")), strict=True))
    for (place, conv_id), own in groupby(rows, key=lambda r: r[:2]):
        yield place, conv_id, [r[3:] for r, _ in groupby(own)]


def boundary_states(parts: list[tuple[int, int | None, int, list[int], list[int]]]) -> dict[tuple[int, int | None], tuple[int, int | None, int]]:
    """For each part (partition, conversation, size, costs and ranks from state to
    state) of a cut conversation: first state, last state (none at its end), size before it."""
    out = {}
    for conv_id, own in groupby(sorted(parts, key=lambda p: (p[1] is not None, p[1] or 0, p[0])), key=lambda p: p[1]):
        own = list(own)
        if len(own) == 1:
            continue
        reached, before = [entering(START)], list(accumulate((p[2] for p in own), initial=0))
        for *_, costs, _ in own:
            reached.append([min(reached[-1][s] + costs[4 * s + t] for s in range(4)) for t in range(4)])
        state = cheapest_end(reached[-1])
        for n in reversed(range(len(own))):
            place, _, _, costs, ranks = own[n]
            start = min(range(4), key=lambda s: (reached[n][s] + costs[4 * s + state], ranks[4 * s + state]))
            # The last part ends where it is cheapest, which is this state.
            out[place, conv_id] = start, None if n == len(own) - 1 else state, before[n]
            state = start
    return out


def formatted(conversations: DataFrame, piece_size: int = PIECE) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training text: conv_id,
    piece, n_turns, merged, relabelled, inserted and text.

    A conversation is one row, or several if it has more than piece_size
    characters; its pieces, in order, give the whole text.  A turn is never cut,
    and after one longer than piece_size, numbers of pieces are left out.  Turns
    of equal number are ordered by a hash, exact repeats of a turn count once,
    turns without a number come first, and those without a conversation are one
    conversation.  Null texts are empty; unknown roles take the cheapest one.
    '<|' in a text is written '< |'.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("tie"))
    keys = ["conv_id", "turn", "tie"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "role", "text")
    ordered = settled(ordered.select(F.spark_partition_id().alias("place"), F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = latest = None
        for place, conv_id, turns in conversations_in(batches):
            latest = place, conv_id, sum(map(size_of, turns)), [role_of(r) for r, _ in turns]
            first = first or latest
        for place, conv_id, size, roles in [first] * (first is not None) + [latest] * (latest is not first):
            costs, ranks = crossing(roles)
            yield pa.RecordBatch.from_pylist([{"place": place, "conv_id": conv_id, "size": size, "costs": costs, "ranks": ranks}], pa.schema([("place", pa.int32()), ("conv_id", pa.int64()), ("size", pa.int64()), ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64()))]))

    # Two rows for each partition at most.
    found = ordered.mapInArrow(edges, "place int, conv_id long, size long, costs array<long>, ranks array<long>").collect()
    cut = boundary_states([tuple(r) for r in found])
    states = conversations.sparkSession.sparkContext.broadcast(cut)

    def pieces_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for place, conv_id, turns in conversations_in(batches):
            first, last, before = states.value.get((place, conv_id), (START, None, 0))
            starts = accumulate(map(size_of, turns), initial=before)
            for piece, own in groupby(zip(starts, rendered(turns, first, last)), key=lambda t: t[0] // piece_size):
                *repairs, texts = zip(*(t for _, t in own), strict=True)
                yield place, conv_id, piece, len(texts), *map(sum, repairs), "".join(texts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(pieces_in(batches), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    counts = ["n_turns", "merged", "relabelled", "inserted"]
    schema = pa.schema([("place", pa.int32()), ("conv_id", pa.int64()), ("piece", pa.int32()), *[(c, pa.int64()) for c in counts], ("text", pa.string())])
    ddl = f"place int, conv_id long, piece int, {', '.join(f'{c} long' for c in counts)}, text string"
    ids = {conv_id for _, conv_id in cut}
    is_cut = F.when(F.col("conv_id").isNull(), F.lit(None in ids)).otherwise(F.col("conv_id").isin(list(ids - {None})))
    whole = ordered.where(~is_cut).mapInArrow(write, ddl).drop("place")
    if not ids:
        return whole
    texts = F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda part: part.text)
    parts = ordered.where(is_cut).mapInArrow(write, ddl).groupBy("conv_id", "piece")
    return whole.union(parts.agg(*[F.sum(c).alias(c) for c in counts], F.array_join(texts, "").alias("text")))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as repaired training text."""
    return formatted(table(spark, data_dir, "conversations"))
