"""Column expressions against plain-Python restatements of their rules, on
generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.functions.text import characters, line_text, tokens
from emberline.functions.timeparse import parse_date, parse_datetime

# Alphabet of the generated lines: separators, a tab, a carriage return, plain
# and accented letters, a combining accent, and an emoji outside the BMP.
ALPHABET = [" ", " ", " ", "\t", "\r", "a", "b", "Z", "é", "é", "😀", "!"]


def split_like_java(line: str) -> list[str]:
    """String.split(" "): empty tokens kept except trailing ones."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


lines_strategy = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join),
                          min_size=1, max_size=150)


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: (r.line, r.t, r.c) for r in df.select(
        "i", line_text("v").alias("line"), tokens(line_text("v")).alias("t"),
        characters("v").alias("c")).collect()}
    for i, v in enumerate(lines):
        line = v[:-1] if v.endswith("\r") else v
        assert got[i] == (line, split_like_java(line), list(v)), repr(v)


DATE_RE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
DATETIME_RE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)")


def date_rule(s: str):
    if not DATE_RE.fullmatch(s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        return dt.datetime(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def datetime_rule(s: str):
    match = DATETIME_RE.fullmatch(s)
    if not match:
        return None
    m, d, y, h, mi, se = (int(x) for x in match.groups()[:6])
    if not 1 <= h <= 12:
        return None
    h24 = h % 12 + (12 if match.group(7) == "PM" else 0)
    try:
        return dt.datetime(y, m, d, h24, mi, se) if y >= 1 else None
    except ValueError:
        return None


def field(width_values):
    return st.sampled_from(width_values)


numbers = ["0", "1", "3", "9", "01", "09", "10", "12", "13", "29", "30", "31", "32", "59", "60", "003", "-1"]
years = ["2016", "2015", "2000", "1900", "0999", "16", "12016", "-2016"]
markers = ["AM", "PM", "am", "Pm", "", "A.M."]


@st.composite
def date_strings(draw):
    m, d, y = draw(field(numbers)), draw(field(numbers)), draw(field(years))
    sep = draw(st.sampled_from(["/", "/", "/", "-"]))
    text = f"{m}{sep}{d}{sep}{y}"
    return draw(st.sampled_from([text, text, text, " " + text, text + " "]))


@st.composite
def datetime_strings(draw):
    date = draw(date_strings())
    h, mi, se = draw(field(numbers)), draw(field(numbers)), draw(field(numbers))
    marker = draw(field(markers))
    return f"{date} {h}:{mi}:{se} {marker}".rstrip() if marker else f"{date} {h}:{mi}:{se}"


@settings(max_examples=5, deadline=None)
@given(st.lists(date_strings(), min_size=50, max_size=200),
       st.lists(datetime_strings(), min_size=50, max_size=200))
def test_strict_dates_match_the_rule(spark, dates, datetimes):
    values = dates + datetimes
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    parsed = df.select("i", parse_date("v").alias("d"), parse_datetime("v").alias("t"))
    got = {r.i: (r.d, r.t) for r in parsed.collect()}
    for i, v in enumerate(values):
        assert got[i] == (date_rule(v), datetime_rule(v)), repr(v)


corpus_strategy = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.lists(st.sampled_from(ALPHABET), max_size=10).map("".join)),
    min_size=1, max_size=120)


@settings(max_examples=5, deadline=None)
@given(corpus_strategy)
def test_positions_and_profiles_match_brute_force(spark, rows):
    from emberline.plans import words
    table = spark.createDataFrame([(p, i + 1, v) for i, (p, v) in enumerate(rows)],
                                  "path string, line_no bigint, value string")
    lines = words.corpus_lines(table)
    got_words = sorted(tuple(r) for r in words.split_words(lines).collect())
    want_words, profile = [], {}
    for i, (path, value) in enumerate(rows):
        line = value[:-1] if value.endswith("\r") else value
        toks = split_like_java(line)
        want_words += [(path, i + 1, pos + 1, w) for pos, w in enumerate(toks)]
        n, empty, spaces, tok, chars = profile.get(path, (0, 0, 0, 0, 0))
        profile[path] = (n + 1, empty + (line == ""), spaces + (line != "" and line.strip(" ") == ""),
                         tok + len(toks), chars + len(line))
    assert got_words == sorted(want_words)
    got_profile = {r.path: (r.lines, r.empty_lines, r.space_lines, r.tokens, r.chars)
                   for r in words.line_profile(lines).collect()}
    assert got_profile == profile


@settings(max_examples=5, deadline=None)
@given(lines_strategy)
def test_counts_match_brute_force(spark, values):
    from collections import Counter

    from emberline.plans import words
    table = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                  "path string, line_no bigint, value string")
    lines = words.corpus_lines(table)
    stripped = [v[:-1] if v.endswith("\r") else v for v in values]
    word_counts = Counter(w for line in stripped for w in split_like_java(line))
    kept = [w for w, c in word_counts.items() if c >= 2]
    char_counts = Counter(ch for w in kept for ch in w)
    letters = Counter(ch for line in stripped for ch in line if ch != " ")
    assert dict((r.word, r["count"]) for r in words.word_count(lines).collect()) == dict(word_counts)
    assert dict((r.ch, r["count"]) for r in words.char_count(lines).collect()) == dict(char_counts)
    for method in ("words", "chars"):
        got = dict((r.ch, r["count"]) for r in words.letter_frequency(lines, method).collect())
        assert got == dict(letters), method


# made-up sales records: random key order, spacing, missing keys, nulls,
# integer or decimal amounts, escaped names, and damaged lines
record_strategy = st.fixed_dictionaries(
    {"transactionId": st.integers(1, 10**12)},
    optional={"customerId": st.one_of(st.none(), st.integers(1, 10**7)),
              "itemName": st.one_of(st.none(), st.sampled_from(["lamp", "Lamp ", "café", "café", "ü"])),
              "amountPaid": st.one_of(st.none(), st.integers(-500, 5000),
                                      st.decimals("-500", "5000", places=2).map(float)),
              "coupon": st.just("X1")})


@st.composite
def sales_line(draw):
    import json
    rec = draw(record_strategy)
    keys = draw(st.permutations(list(rec)))
    text = json.dumps({k: rec[k] for k in keys}, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "trailing", "array"]))
    if damage == "truncate":
        text = text[: max(1, len(text) // 2)]
    elif damage == "trailing":
        text = text + " x"
    elif damage == "array":
        text = "[" + text + "]"
    return text


def parse_rule(line: str):
    import json
    fields = ("transactionId", "customerId", "itemId", "itemName", "amountPaid")
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * 5)
    out = []
    for f in fields:
        v = obj.get(f)
        if f == "amountPaid" and v is not None:
            v = float(v)
        out.append(v)
    return tuple(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(sales_line(), min_size=1, max_size=80))
def test_sales_lines_match_the_json_rule(spark, lines):
    from emberline.sources.json import parse_purchase_lines
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted((tuple(r) for r in parse_purchase_lines(df).collect()), key=repr)
    assert got == sorted((parse_rule(v) for v in lines), key=repr)


# Microseconds after a window start: on, just before and just after the
# 10-second boundaries, and a day later.
OFFSETS = [0, 9_999_999, 10_000_000, 10_000_001, 19_999_999, 25_000_000, 86_400_000_000]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(OFFSETS), st.lists(st.sampled_from(ALPHABET), max_size=8).map("".join)),
                min_size=1, max_size=60))
def test_window_counts_match_brute_force(spark, events):
    from collections import Counter

    from emberline.streaming import feed
    t0 = dt.datetime(2017, 1, 10, 9, 0, 0)
    rows = [(i, t0 + dt.timedelta(microseconds=us), v) for i, (us, v) in enumerate(events)]
    got = {(r.batch_start, r.word): r["count"]
           for r in feed.window_word_counts(spark.createDataFrame(rows, feed.FEED_SCHEMA)).collect()}
    want = Counter()
    for _, at, value in rows:
        start = t0 + dt.timedelta(seconds=(at - t0).total_seconds() // 10 * 10)
        for w in split_like_java(value):
            want[(start, w)] += 1
    assert got == dict(want)


bid_rows = st.lists(st.tuples(
    st.sampled_from([None, 1, 2, 3]),                      # auctionid
    st.sampled_from([None, 10.0, 20.0, 20.0]),             # bid
    st.sampled_from([0.5, 1.0, 1.0]),                      # bidtime
    st.sampled_from([None, "Amy", "bob", "Bob", "é"]),     # bidder
    st.sampled_from([None, 100.0, 101.0])),                # price
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(bid_rows)
def test_auction_rules_match_brute_force(spark, rows):
    from emberline.plans import auctions
    data = [(a, b, t, who, 1, 1.0, p, "lamp") for a, b, t, who, p in rows]
    bids = spark.createDataFrame(data, "auctionid bigint, bid double, bidtime double, bidder string, "
                                       "bidderrate int, openbid double, price double, item string")
    best = {}
    for a, b, t, who, _ in rows:
        if a is None or b is None:
            continue
        key = (-b, t, who is None, (who or "").encode())
        if a not in best or key < best[a][0]:
            best[a] = (key, (a, who, b, t))
    got = sorted(tuple(r) for r in auctions.winning_bids(bids).collect())
    assert got == sorted(v for _, v in best.values())
    pairs = {}
    for a, b, _, _, p in rows:
        n, nb, mp = pairs.get(a, (0, 0, None))
        pairs[a] = (n + 1, nb + (b is not None), p if mp is None else (mp if p is None else max(mp, p)))
    counts = {r.auctionid: r["count"] for r in auctions.bids_per_item(bids).collect()}
    bid_counts = {r.auctionid: r.BidCount for r in auctions.auction_bid_counts(bids).collect()}
    max_price = {r.auctionid: r.MaxPrice for r in auctions.auction_max_price(bids).collect()}
    assert {a: (counts[a], bid_counts[a], max_price[a]) for a in counts} == pairs
