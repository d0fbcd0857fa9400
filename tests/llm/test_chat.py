"""Role repair against trying every way, on made-up conversations."""

import itertools
import random
import re

from batchferry.llm import chat


def legal(roles):
    rest = roles[roles[:1] == ["system"] :]
    return len(rest) % 2 == 0 and all(r == ("user", "assistant")[i % 2] for i, r in enumerate(rest)) and bool(roles)


def cheapest(roles):
    """The least cost by trying all roles and merges, with empty turns where the order needs them."""
    best = 10**9
    for new in itertools.product((1, 2, 3), repeat=len(roles)):
        for merges in itertools.product((False, True), repeat=len(roles)):
            cost, state = sum(2 for a, b in zip(roles, new, strict=True) if a != b), 0
            for role, merge in zip(new, merges, strict=True):
                if merge:
                    cost += 1 if role == state else 10**9
                else:
                    extra = chat.inserted(state, role)
                    cost += 10**9 if extra is None else 3 * len(extra)
                state = role
            best = min(best, cost + 3 * len(chat.ENDS[state]))
    return best


def test_repairs_cost_the_least():
    rng = random.Random(1)
    for _ in range(60):
        roles = [rng.randrange(4) for _ in range(rng.randint(1, 5))]
        text, merged, relabelled, inserted = chat.render([((None, *chat.ROLES)[r], "t") for r in roles])
        assert merged + 2 * relabelled + 3 * inserted == cheapest(roles)
        assert legal(re.findall(r"<\|(system|user|assistant)\|>", text))


def test_cut_conversations_are_one_text(spark):
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", "assistant", "USER ", "system", None, "tool"]), f"c{c}t{t}<|end|>") for c in range(20) for t in range(rng.randint(1, 9))]
    rows += [(99, t, rng.choice(["user", "assistant", "assistant"]), f"c99t{t}.") for t in range(2000)]
    rows += [(None, None, None, None), (None, 1, "user", "x"), (99, 5, "user", "again"), rows[0], rows[1]]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", chat.F.lit(0))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found, short = chat.formatted(df).collect(), chat.formatted(df, 5000).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len({r.conv_id for r in found}) == 22
    assert len([r for r in short if r.conv_id == 99]) > 1
    for got in found, short:
        got = sorted(got, key=lambda r: (r.conv_id is None, r.conv_id, r.piece))
        for conv_id, own in itertools.groupby(got, key=lambda r: r.conv_id):
            own = list(own)
            assert [r.piece for r in own] == list(range(len(own)))
            text = "".join(r.text for r in own)
            assert legal(re.findall(r"<\|(system|user|assistant)\|>\n", text))
            assert text.count("<|end|>") == len(re.findall(r"<\|(?:system|user|assistant)\|>\n", text))
            turns = sorted({r for r in rows if r[0] == conv_id}, key=lambda r: (r[1] is not None, r[1]))
            assert sum(r.n_turns for r in own) == len(turns)
            if conv_id == 99:
                assert [int(t) for t in re.findall(r"c99t(\d+)\.", text)] == list(range(2000))
                whole, *repairs = chat.render([(r[2], r[3]) for r in turns])
                costs = lambda m, l, i: m + 2 * l + 3 * i
                assert costs(*repairs) == costs(*(sum(r[k] for r in own) for k in ("merged", "relabelled", "inserted")))


def test_partitions_leave_no_trace(spark):
    rng = random.Random(11)
    # Made-up turns.
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool"]), f"c{c}t{t}") for c in range(3) for t in range(400)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = []
    for n in (1, 8, 40):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append([sorted(chat.formatted(df, *size).collect()) for size in ((), (3000,))])
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[0] == found[1] == found[2]
    assert [(r.conv_id, r.text, r.merged, r.relabelled, r.inserted) for r in found[0][0]] == [(c, *chat.render([r[2:] for r in rows if r[0] == c])) for c in range(3)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted(df).count() == 0
