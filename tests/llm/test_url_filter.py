import math
import re
from collections import Counter

from tallyhouse.llm import url_filter as uf

RULES = (("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/fr/"))


def test_names_are_split_into_words():
    costs = {"free": 3.0, "casino": 5.0, "freec": 9.0, "news": 4.0, "a": 2.0}
    assert uf.split_name("freecasinonews", costs, 10) == ["free", "casino", "news"]
    assert uf.split_name("zzqfree", costs, 10)[-1] == "free"
    assert uf.split_name("", costs, 10) == [] and uf.split_name("x", {}, 1) == ["x"]


def test_rules_then_model(spark):
    html = "<p>cheap casino daily garden</p> " * 5
    rows = [(i, f"http://cheapcasino{i % 3}.net/fr/{i}", html) for i in range(30)]
    rows += [(i, f"http://dailygarden.com/x/{i}?q", html) for i in range(30, 60)]
    odd = {100: ("https://WWW.Shop.com/en/a?b", "www.shop.com", "/en/a", "www.shop.com/en/", "allow"),
           101: ("x://m.shop.com/en/", "m.shop.com", "/en/", "shop.com/en/", "block"),
           102: ("http://shop.com#/en/", "shop.com", "", None, None),
           103: ("http://ashop.com/en/://b", "ashop.com", "/en/://b", "com/", "allow"),
           104: (None, "", "", None, None), 105: ("no host", "", "", None, None), 106: ("", "", "", None, None),
           107: ("http://cheapcasino.org/fr/1", "cheapcasino.org", "/fr/1", None, "block"),
           108: ("http://dailygarden.org/x/1", "dailygarden.org", "/x/1", None, "allow"),
           109: ("http://" + "ab" * 5000 + ".com/", "ab" * 5000 + ".com", "/", "com/", "allow")}
    rows += [(i, v[0], None) for i, v in odd.items()] + [(100, odd[100][0], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = uf.judge_urls(pages, RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.page_id in odd:
            _, host, path, rule, verdict = odd[r.page_id]
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert uf.judge_urls(pages.limit(0), RULES).count() == 0


def test_a_word_used_once_decides(spark, monkeypatch):
    """The rarest words count, however many others there are."""
    monkeypatch.setattr(uf, "PIECES_AT_ONCE", 10)
    html = " ".join(f"{a}{b}q" for a in "abcdefghij" for b in "klmnopqrst") * 3
    rows = [(i, f"http://{'xyzzy' if i == 1 else 'plugh' if i == 2 else f'site{i}'}.{'net/fr' if i % 2 else 'com'}/{i}", html) for i in range(40)]
    rows += [(100, "http://xyzzyplover.org/", "xyzzy plover plugh"), (101, "http://plughplover.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in uf.judge_urls(pages, [("block", "net/fr/"), ("allow", "com/")]).collect()}
    assert (got[100].verdict, got[101].verdict) == ("block", "allow")


def test_verdicts_match_plain_model(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    judged = uf.judge_urls(pages, RULES).collect()
    words, learned = Counter(), Counter()
    for html in (r.html for r in pages.select("html").collect()):
        plain = re.sub("<[^>]*>", " ", "".join(c.lower() if c.isascii() else c for c in html or ""))
        words.update(w for w in re.split("[^a-z]+", plain) if 0 < len(w) <= uf.LONGEST_WORD)
    total, rarest = sum(words.values()), min(words.values())
    costs = {w: math.log(total / n) for w, n in words.items()}

    def tokens(r):
        return [(part, w) for part, text in (("host", r.host), ("path", r.path.lower())) for name in re.findall(r"[0-9]+|[^\W\d_]+", text)
                for w in (["0"] if name.isdigit() else uf.split_name(name, costs, math.log(total / rarest) + 2))]

    rules = {r.page_id: dict(map(reversed, RULES)).get(r.rule) for r in judged}
    for r in judged:
        if rules[r.page_id]:
            learned.update((rules[r.page_id], t) for t in tokens(r))
    known = {t for _, t in learned}
    share = lambda kind, t: math.log((learned[kind, t] + 1) / (sum(n for (k, _), n in learned.items() if k == kind) + len(known) + 1))
    prior = math.log(sum(v == "block" for v in rules.values()) + 1) - math.log(sum(v == "allow" for v in rules.values()) + 1)
    for r in judged:
        assert abs(r.block_score - prior - sum(share("block", t) - share("allow", t) for t in tokens(r) if t in known)) < 1e-6
