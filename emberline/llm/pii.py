"""Personal data in texts: strict forms, and further identifiers that stand in the
same contexts.

E-mail and IP addresses, card numbers and phone numbers are found by their form.
The words before them become patterns. A pattern that nearly always announces one
kind also tells the kind of what else it announces, such as a mistyped card number
or a phone number without a country code. These finds in turn support further
patterns, for a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.storage import saved
from emberline.sources import load_table

KINDS = ("email", "ip", "card", "phone")

# What each search looks for. Possessive quantifiers and the looks behind keep the
# time linear in the text: a run of characters is tried from its first one only.
SEARCHES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Forms that only a context makes an address.
    "written email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]++)*+",
    "long ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}+(?![0-9A-Fa-f:])",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# A text without this has no match.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]",
          "written email": r"@|[(\[]at[)\]]", "long ip": r":[0-9A-Fa-f]{0,4}:"}

# Characters before a match in which its context is sought.
CONTEXT = 48
# A pattern counts from so many different known identifiers on, and if they are at
# least this share of all identifiers and numbers that it announces.
LEAST_KNOWN = 3
LEAST_SHARE = 0.8
ROUNDS = 3


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _matches(text: Column, search: str) -> Column:
    """Each match with its number, the length of the text since the match before,
    and the end of that text."""
    pattern = SEARCHES[search]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    found = F.transform(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda p, i: F.struct(
        F.lit(search).alias("search"), i.alias("number"), p["value"].alias("value"),
        F.char_length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(CONTEXT)).alias("left")))
    return F.when(text.rlike(NEEDED[search]), found).otherwise(F.array().cast(
        "array<struct<search:string,number:int,value:string,gap:int,left:string>>"))


def _describe_matches(found: DataFrame) -> DataFrame:
    """One row per match with its place; ``kind`` if its form is strict, and
    ``maybe``, the kinds that a context could make it."""
    rows = found.select("row", F.inline("matches"))
    size = F.char_length("value")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "search").orderBy("number"))
    digits = F.regexp_replace("value", "[^0-9]", "")
    n, search = F.length("digits"), F.col("search")
    words = F.regexp_extract_all(F.lower("left"), F.lit(r"[^\s]+"), F.lit(0))
    card = F.when(F.col("digits").isNull() | ~n.between(13, 19), False).otherwise(_passes_luhn(F.col("digits")))
    kind = (F.when(search == "email", "email")
            .when((search == "ip") & F.col("value").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), "ip")
            .when((search == "card") & card, "card")
            .when((search == "phone") & n.between(9, 15), "phone"))
    maybe = (F.when(search == "written email", F.array(F.lit("email"))).when(search == "long ip", F.array(F.lit("ip")))
             .when((search == "card") & ~card & n.between(7, 19), F.concat(
                 F.when(n >= 12, F.array(F.lit("card"))).otherwise(F.array().cast("array<string>")),
                 F.when(n <= 15, F.array(F.lit("phone"))).otherwise(F.array().cast("array<string>")))))
    last = F.element_at("words", -1)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - size).withColumn("digits", digits)
            .withColumn("words", words).withColumn("kind", kind).withColumn("maybe", maybe)
            .withColumn("item", F.when(search.isin("card", "phone"), F.col("digits")).otherwise(F.lower("value")))
            .withColumn("patterns", F.when(F.size("words") > 1, F.array(last, F.concat_ws(" ", F.element_at("words", -2), last)))
                        .when(F.size("words") == 1, F.array(last)).otherwise(F.array().cast("array<string>")))
            .select("row", "start", "end", "kind", "maybe", "item", "patterns"))


def _apart_from_known(matches: DataFrame) -> DataFrame:
    """Matches of a strict form, and those others that overlap none of them."""
    known, row = F.col("kind").isNotNull(), Window.partitionBy("row")
    # Two running values; one over the rest of a window would be quadratic.
    upwards, downwards = row.orderBy("start", "end"), row.orderBy(F.desc("start"), F.desc("end"))
    earlier = F.max(F.when(known, F.col("end"))).over(upwards)
    later = F.min(F.when(known, F.col("start"))).over(downwards)
    return matches.withColumn("earlier", earlier).withColumn("later", later).where(
        known | ((F.coalesce("earlier", F.lit(-1)) <= F.col("start")) & (F.coalesce("later", F.col("end")) >= F.col("end")))).drop("earlier", "later")


def learned_identifiers(matches: DataFrame, least_known: int = LEAST_KNOWN, least_share: float = LEAST_SHARE,
                        rounds: int = ROUNDS) -> DataFrame:
    """``item, kind, score`` of identifiers that their contexts give away.

    Patterns and items form a graph. In each round a pattern's score for a kind is
    the share of that kind among its items, counting finds by their score and one
    more item as a doubt; an item's score is that of its best pattern.
    """
    items = matches.groupBy("item").agg(F.max("kind").alias("kind"), F.max("maybe").alias("maybe"))
    links = saved(matches.select("item", F.explode("patterns").alias("pattern")).distinct().join(items, "item"))
    seeds = links.where("kind IS NOT NULL").select("item", "pattern", "kind", F.lit(1.0).alias("score"))
    # Only a pattern of known identifiers can announce new ones.
    sizes = saved(links.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.count("kind").alias("known")).where(
        F.col("known") >= least_known).drop("known"))
    open_links = saved(links.where("kind IS NULL AND maybe IS NOT NULL").join(sizes.select("pattern"), "pattern").select(
        "item", "pattern", F.explode("maybe").alias("kind")))
    found = open_links.select("item", "kind", F.lit(0.0).alias("score")).where("false")
    for _ in range(rounds):
        counted = seeds.unionByName(open_links.join(found, ["item", "kind"]))
        strong = counted.groupBy("pattern", "kind").agg(F.sum("score").alias("sum")).where(F.col("sum") >= least_known).join(
            sizes, "pattern").withColumn("score", F.col("sum") / (F.col("n") + 1)).where(F.col("score") >= least_share)
        found = saved(open_links.join(strong.select("pattern", "kind", "score"), ["pattern", "kind"]).groupBy("item", "kind").agg(
            F.max("score").alias("score")))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the matches of a strict
    form; ``base``, these as ``kind:start:end`` joined by commas; and ``spans``, the
    same with those that only their context gives away. Places are in code points,
    ends exclusive; spans are in order of kind (as in the names above) and start.

    Each kind is sought on its own, from left to right without overlaps. An IP
    address has four numbers up to 255, a card number 13 to 19 digits with a right
    check digit, a phone number a plus sign and 9 to 15 digits. A context never adds
    a span that overlaps one of them.

    A NULL or empty text has none. Repeated rows give equal rows; ``doc_id`` may be
    NULL or repeat. Everything runs in built-in functions.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(
        *(_matches(text, s) for s in SEARCHES)).alias("matches")).withColumn("row", F.monotonically_increasing_id()))
    matches = saved(_apart_from_known(_describe_matches(found)))
    learned = learned_identifiers(matches)
    best = learned.groupBy("item").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
    added = matches.where("kind IS NULL AND maybe IS NOT NULL").drop("kind").join(best, "item")
    spans = matches.where("kind IS NOT NULL").select("row", "kind", "start", "end", F.lit(True).alias("strict")).unionByName(
        added.select("row", "kind", "start", "end", F.lit(False).alias("strict")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
        order.alias("order"), "start", "end", "kind", "strict"))).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = F.coalesce("spans", F.array().cast("array<struct<order:long,start:long,end:long,kind:string,strict:boolean>>"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("row", "doc_id").join(per_row, "row", "left").withColumn("spans", spans).select(
        "doc_id", *map(count, KINDS), written(F.filter("spans", lambda s: s["strict"])).alias("base"), written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents; the strict finds as a SHA-256 hash."""
    found = find_personal_data(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
