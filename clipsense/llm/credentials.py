"""Secrets in documents: known formats, and weak candidates confirmed by their complementary parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved

#: Kinds in the order that breaks ties between spans with one start. The first three are reported
#: wherever they occur. Each has a pattern and a stricter one that tells whether a text has any.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""),
    "access": (r"AKIA[A-Z0-9]{12,}", r"AKIA[A-Z0-9]{12}"),
    "hex": (r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
}
#: Parts that prove nothing alone: an account name, a random-looking string with digits, an address of a service.
WEAK = {
    "login": r"""(?i)\b(?:user(?:name)?|login|account|client_id|access_key(?:_id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])(?=[0-9+/=_-]*+[A-Za-z])[A-Za-z0-9+/=_-]{20,}",
    "endpoint": r"""(?i)\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""",
}
#: What each kind contributes to a credential.
ROLE = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "login": "identifier",
        "endpoint": "endpoint"}
KINDS = [*STRONG, *WEAK]
SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"
MATCHES = "array<struct<gap:int,size:int,value:int>>"
KEY = ["digest", "length"]
#: Characters of a text that are masked together.
STRETCH = 4096


def matches(text: Column, kind: str) -> Column:
    """A kind's leftmost, non-overlapping matches: characters before each since the last one, and its sizes."""
    pattern, test = STRONG.get(kind) or (WEAK[kind], WEAK[kind])
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else whole
    found = F.zip_with(F.arrays_zip(whole.alias("whole"), value.alias("value")), F.split(text, pattern, -1),
                       lambda m, before: F.struct(F.length(before).alias("gap"), F.length(m["whole"]).alias("size"),
                                                  F.length(m["value"]).alias("value")))
    # The text after the last match has no match beside it.
    found = F.filter(found, lambda m: m["size"].isNotNull())
    return F.when(text.rlike(test), found).otherwise(F.array().cast(MATCHES))


def located(rows: DataFrame) -> DataFrame:
    """A row for each match with its place in the text. Running sums find the places, so many matches cost no more each."""
    of_kind = Window.partitionBy(*KEY, "place").orderBy("nth")
    parts = (rows.where("exists(found, f -> size(f) > 0)").dropDuplicates(KEY).select(*KEY, F.posexplode("found").alias("place", "of_kind"))
             .select(*KEY, "place", F.posexplode("of_kind").alias("nth", "match"))
             .withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(of_kind).cast("int"))
             .where((F.col("place") != KINDS.index("assign")) | (F.col("match.value") >= 8)))
    kinds = F.array(*map(F.lit, KINDS))
    return parts.select(*KEY, F.struct((F.col("end") - F.col("match.size")).alias("start"), "place", kinds[F.col("place")].alias("kind"),
                                       "end").alias("span"))


def reported(parts: DataFrame, scope: int) -> DataFrame:
    """Secrets by format, and weak candidates that have their complementary parts within ``scope`` characters.

    An interval join within each document: every part meets the nearest part of
    each role before and after it, which running values over the parts in text
    order, forwards and backwards, give without forming pairs. An identifier needs a secret, a
    secret needs an identifier, and an endpoint needs both. Weak parts that
    overlap a secret by format are left out first.
    """
    forwards = Window.partitionBy(*KEY).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy(*KEY).orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)

    def nearest(of_role: Column) -> tuple[Column, Column]:
        """Where parts of a role end before a part, and start after it."""
        return (F.max(F.when(of_role, F.col("span.end"))).over(forwards), F.min(F.when(of_role, F.col("span.start"))).over(backwards))

    def near(role: str) -> Column:
        last_end, next_start = nearest(F.col("role") == role)
        return F.coalesce(F.col("span.start") - last_end <= scope, F.lit(False)) | F.coalesce(
            next_start - F.col("span.end") <= scope, F.lit(False))

    strong = F.col("span.place") < len(STRONG)
    last_end, next_start = nearest(strong)
    free = F.coalesce(last_end <= F.col("span.start"), F.lit(True)) & F.coalesce(next_start >= F.col("span.end"), F.lit(True))
    roles = F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])
    judged = (parts.withColumn("free", free).where(strong | F.col("free")).withColumn("role", roles[F.col("span.kind")])
              .select(*KEY, "span", "role", near("secret").alias("secret"), near("identifier").alias("identifier")))
    confirmed = F.when(F.col("role") == "secret", F.col("identifier")).when(
        F.col("role") == "identifier", F.col("secret")).otherwise(F.col("secret") & F.col("identifier"))
    return judged.where(strong | confirmed).select(*KEY, "span")


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Find secrets in whole texts.

    Reads ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``,
    ``digest`` and ``length`` (which identify the row's id and text), and
    ``spans``, an array of (start, place, kind, end) in code points, end
    exclusive, sorted by start and kind. Kinds ``assign``, ``access`` and ``hex``
    are secrets by their format. Kinds ``login``, ``key`` and ``endpoint`` are
    reported only when complementary parts lie within ``scope`` characters, and
    never where they overlap a secret that is reported anyway. Null and empty
    texts have no spans; repeated rows are kept. Time grows with the length of a
    text, however many secrets it holds.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), F.length(text).alias("length"),
                             F.array(*[matches(text, kind) for kind in KINDS]).alias("found")))
    spans = reported(located(rows), scope).groupBy(*KEY).agg(F.array_sort(F.collect_list("span")).alias("spans"))
    return rows.join(spans, KEY, "left").select("doc_id", *KEY, F.coalesce("spans", F.array().cast(SPAN)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def cuts(found: DataFrame) -> DataFrame:
    """What to take out of each stretch of ``STRETCH`` characters of a text, by the stretch's number.

    Overlapping spans are one cut. ``first`` tells where a cut begins, as it may
    go on in later stretches.
    """
    so_far = Window.partitionBy(*KEY).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (found.select(*KEY, F.explode("spans").alias("span")).distinct()
             .withColumn("done", F.coalesce(F.max("span.end").over(so_far), F.lit(0)))
             .select(*KEY, F.greatest("span.start", "done").alias("start"), "span.end", (F.col("span.start") >= F.col("done")).alias("opens"))
             .where("start < end"))
    base = F.col("stretch") * STRETCH
    return (spans.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))))
            .select(*KEY, F.col("stretch").cast("int").alias("stretch"), F.struct(
                F.greatest(F.col("start") - base, F.lit(0)).cast("int").alias("start"),
                F.least(F.col("end") - base, F.lit(STRETCH)).cast("int").alias("end"),
                (F.col("opens") & (F.col("start") >= base)).alias("first")).alias("cut"))
            .groupBy(*KEY, "stretch").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
            .groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("stretch", "cuts"))).alias("cuts")))


def mask_secrets(docs: DataFrame, scope: int = 300, mask: str = "[secret]") -> DataFrame:
    """Documents with each secret replaced by ``mask``; texts without secrets stay as they are.

    All rows and columns are kept. ``n_chars``, where present, follows the new text.
    Texts are masked in stretches, so a text with very many secrets isn't copied
    for each of them.
    """
    found = cuts(find_secrets(docs, scope).where("size(spans) > 0"))
    found = found.select(F.col("digest").alias("found_digest"), F.col("length").alias("found_length"),
                         F.struct("cuts").alias("found_secrets"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def masked(stretch: Column, nth: Column) -> Column:
        def step(so_far: Column, cut: Column) -> Column:
            gap = stretch.substr(so_far["at"] + 1, cut["start"] - so_far["at"])
            return F.struct(cut["end"].alias("at"), F.concat(so_far["text"], gap, F.when(cut["first"], mask).otherwise("")).alias("text"))

        here = F.try_element_at(F.col("found_secrets.cuts"), nth)
        return F.coalesce(F.aggregate(here, start, step, lambda x: F.concat(x["text"], stretch.substr(x["at"] + 1, F.lit(STRETCH)))), stretch)

    stretches = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))
    match = (F.xxhash64("doc_id", "text") == F.col("found_digest")) & (F.length("text") == F.col("found_length"))
    joined = docs.join(found, match, "left").withColumn("found_secrets", F.when(
        F.col("found_secrets").isNotNull(), F.array_join(F.transform(stretches, masked), "")))
    columns = {"text": F.coalesce("found_secrets", "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length("found_secrets").cast("long"), "n_chars")
    return joined.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])
