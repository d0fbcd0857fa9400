"""URL verdicts: parts and rules against plain string code, the models on held-out URLs."""

import math
import random
from collections import Counter

import pytest

from batchferry.llm import urls

ADDRESSES = ["http://Example.ORG/es/5?x#y", "https://a.example.org/en/12", "http://org/", "http://org", "http://xorg/a", "ftp://b.com/fr/", "http://b.com/de/a?b", "http://b.com/DE/a", "no scheme", "", None, "http://", "x://a.com?/fr/", "http://q.net/é/#", "http://a.org/x://y.com/de/", "http://example.org/en/1", "\x03http://a.com/de/\x02\n"]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [r for _, r in urls.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(ADDRESSES + ADDRESSES[:3])], "page_id long, url string, rule int")
    got = sorted(urls.judged_urls(pages).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule) for r in got] == [plain(u) for u in ADDRESSES + ADDRESSES[:3]]
    verdicts = {rule: verdict for verdict, rule in urls.RULES}
    assert all(r.verdict in ("allow", "block") and verdicts.get(r.rule, r.verdict) == r.verdict for r in got)
    assert urls.judged_urls(pages.limit(0)).count() == 0
    assert [r.verdict for r in urls.judged_urls(pages.where("url is null or url = 'no scheme'")).collect()] == ["allow"] * 2


def test_models_tell_unseen_urls_apart(spark):
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    made = [(f"http://{word('abcde')}.net/{word('abcde')}", True) for _ in range(300)] + [(f"http://{word('defgh')}.net/{word('defgh')}", False) for _ in range(300)]
    test = [(f"http://{word('abcde')}.net/", True) for _ in range(100)] + [(f"http://{word('defgh')}.net/", False) for _ in range(100)]
    judged = urls.scored(spark.createDataFrame(made + [(u, None) for u, _ in test], "url string, accepted boolean")).cache()
    threshold = urls.best_threshold(judged)
    found = {r.url: r.score >= threshold for r in judged.where("accepted is null").collect()}
    assert sum(found[u] == a for u, a in test) / len(test) > 0.95


def test_a_likelihood_is_below_one():
    low, high, row = urls.strings(["http://a.b/", None, ""])
    starts = urls.np.append(True, row[1:] != row[:-1])
    assert (urls.likelihoods(urls.np.zeros(low.shape), starts) < 0).all() and len(row) == 14
    assert urls.scores(["abc", None], *urls.np.zeros((4, 0), int)) == pytest.approx([0, 0])


def exact_score(url, models):
    """Accepted less rejected log likelihood per character, counted string by string."""
    chars, gain = ["^"] * 5 + [*url, "$"], 0
    for end in range(6, len(chars) + 1):
        for sign, (strings, contexts) in zip((1, -1), models, strict=True):
            chance = (strings[chars[end - 1],] + 0.5) / (contexts[()] + 128)
            for k in range(1, 6):
                chance = (strings[tuple(chars[end - k - 1 : end])] + 4 * chance) / (contexts[tuple(chars[end - k - 1 : end - 1])] + 4)
            gain += sign * math.log(chance)
    return gain / (len(url) + 1)


def test_scores_stay_exact_with_many_strings(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60))
    made = [f"http://{word()}.{end}" for _ in range(3000) for end in ("org/", "com/de/")] + [f"http://{word()}.net/" for _ in range(50)]
    df = spark.createDataFrame([(u,) for u in made], "url string")
    trained = {r.url for r in df.where(urls.F.pmod(urls.F.xxhash64("url"), urls.F.lit(4)) > 0).collect()}
    models = [(Counter(), Counter()) for _ in range(2)]
    for url in trained:
        if not url.endswith(".net/"):
            strings, contexts = models[url.endswith("/de/")]
            chars = ["^"] * 5 + [*url, "$"]
            for end in range(6, len(chars) + 1):
                strings.update(tuple(chars[end - k : end]) for k in range(1, 7))
                contexts.update(tuple(chars[end - k - 1 : end - 1]) for k in range(6))
    found = {r.url: r.score for r in urls.judged_urls(df).collect()}
    assert len(found) == len(made)
    for url in made[:50] + made[-50:]:
        assert found[url] == pytest.approx(exact_score(url, models), abs=1e-4)
