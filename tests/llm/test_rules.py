"""URL rules and text measurements against plain versions that look at one row at a time."""

from __future__ import annotations

import random
import re
from collections import Counter

from adreg.llm import quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _judge(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in rules:
        site, slash, start = rule.site.partition("/")
        fits = (host == site or host.endswith("." + site)) and path.startswith(slash + start)
        if fits and (best is None or len(rule.site) > len(best.site)):
            best = rule
    return host, path, best and best.site, best.verdict if best else "allow"


def test_url_rules_equal_a_look_at_every_rule(spark):
    # Made-up URLs, among them some without a host, with a second "://" and with characters that globs use.
    hosts = ["example.net", "EXAMPLE.net", "a.example.net", "badexample.net", "net", "xnet", "example.com", "fr.org", "org", "É.org", "*.net",
             "example.net:80", ".net", "net.", ""]
    paths = ["", "/", "/en/", "/en", "/en/x/y", "/EN/", "/de/?q=/fr/", "/fr/#a", "?/en/", "#/", "/x/en/", "/fr//", "/a://b.net/en/", "/**"]
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "://", "") for h in hosts for p in paths]
    urls += [None, "", "http:/example.net/", "http://example.net/en/" + "a" * 5000, "http://example.net/en/", "http://a\nb.net/x"]
    # Enough rules for several words of state, and two equally long ones that fit the same URLs.
    many = [url_filter.UrlRule(f"site{i}.example.org/{'p' * (i % 7)}", "block") for i in range(20)]
    rules = [*url_filter.SITE_RULES, url_filter.UrlRule("net/", "allow"), *many]
    urls += [f"https://www.site{i}.example.org/{'p' * k}" for i in range(20) for k in (0, 3, 9)]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {i: _judge(u, rules) for i, u in enumerate(urls)}
    assert len({f[2] for f in found.values()}) > 20
    assert url_filter.filter_urls(pages.limit(0), rules).isEmpty()


def _measure(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_and_ablations_equal_plain_counts(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "é", "😀", "#", "a|b", " ", "  ", "\n", "\n", "\t", "\r\n", "\u00a0", "\x1c", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([1, 5, 40, 300]))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c a b c", "x y z\nx y z\n x y z", "wörter " * 20_000, "a b c a b c"]
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    ledger = quality_rules.rule_ledger(documents)
    rows = ledger.collect()
    measured = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert measured == {i: _measure(t) for i, t in enumerate(texts)}

    policy = quality_rules.PROSE_POLICY
    bits = {rule.name: 1 << i for i, rule in enumerate(quality_rules.RULES)}
    mask = sum(bits[name] for name in policy.rules)
    expected = {name: (sum(bool(r.failures & bits[name]) for r in rows), sum(r.failures & mask == bits[name] for r in rows))
                for name in policy.rules}
    assert {r.rule: (r.failed, r.failed_only_this) for r in quality_rules.ablations(ledger, policy).collect()} == expected
    assert quality_rules.rule_ledger(documents.limit(0)).isEmpty()
