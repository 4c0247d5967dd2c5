"""Find credentials in texts, linking parts that only mean something together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.store import stored
from leadlens.llm.text import bind

#: Credentials that are reported wherever they stand, in report order.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"

#: Parts that are reported only near a complementary part.
LOGIN = r"""(?i:client_?id|user_?name|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}"""
PLAIN_KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])"
# A scheme is tried from the start of a run of letters only, so that long runs take time in step with their length.
ENDPOINT = r"""(?:https?|jdbc:[a-z]+|(?<![a-z])[a-z]+sql|postgres|mongodb(?:\+srv)?|rediss?|amqps?|s3)://[^\x00-\x20"'<>]+"""

RUN = 256
KINDS = ["assign", "access", "hex", "login", "key", "endpoint"]
#: The part each kind plays in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "login": "identifier", "key": "secret", "endpoint": "endpoint"}


def match_spans(text: Column, pattern: str, kind: str, group: int = 0, min_group: int = 0) -> Column:
    """Code-point spans of the leftmost non-overlapping matches of ``pattern``.

    The texts between the matches and the matches themselves alternate, so
    their lengths add up to the positions.  Matches whose ``group`` is shorter
    than ``min_group`` are left out after matching.  Matches are added up in
    runs of ``RUN``: appending copies an array, which a text with very many of
    them could not afford for each one.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = (F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
              if group else sizes)
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        found = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"),
                         (start + match["size"]).alias("end"))
        return F.struct((start + match["size"]).alias("at"),
                        F.when(match["value"] >= min_group, F.array_append(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    matches = F.zip_with(F.arrays_zip(sizes.alias("size"), values.alias("value")), gaps,
                         lambda m, gap: F.struct(gap.alias("gap"), m["size"].alias("size"), m["value"].alias("value")))
    matches = F.filter(matches, lambda m: m["size"].isNotNull())
    runs = bind(matches, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")),
                                                  lambda k: F.slice(all_, k * RUN + 1, F.lit(RUN))))

    def add_run(state: Column, run: Column) -> Column:
        done = F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return bind(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(state["runs"], d["spans"]).alias("runs")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<kind:int,start:int,end:int>>>").alias("runs"))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(runs, start, add_run)["runs"])).otherwise(none)


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a complementary part within ``scope`` characters.

    An identifier or endpoint complements a secret, and a secret complements
    both.  A secret inside an endpoint, such as the password of a connection
    string, has no distance from it; other parts that overlap are one text
    read in two ways and don't complement each other.  Every part is placed in all stretches of ``scope``
    characters that it touches, and a weak part is looked up in these and one on
    either side.  Parts of a kind do not overlap, so a stretch holds a bounded
    number of them.
    """
    roles = F.element_at(F.array(*(F.lit(ROLES[k]) for k in KINDS)), F.col("kind") + 1)
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    placed = parts.withColumn("role", roles)
    weak = placed.where(F.col("kind") >= KINDS.index("login")).withColumn("stretch", F.explode(F.sequence(first - 1, last + 1)))
    other = (placed.select("text_key", "role", "start", "end", F.explode(F.sequence(first, last)).alias("stretch"))
             .withColumnsRenamed({"role": "other_role", "start": "other_start", "end": "other_end"}))
    near = (F.col("start") - F.col("other_end") <= scope) & (F.col("other_start") - F.col("end") <= scope)
    apart = (F.col("start") >= F.col("other_end")) | (F.col("other_start") >= F.col("end"))
    apart |= (F.col("role") == "endpoint") | (F.col("other_role") == "endpoint")
    fits = (F.col("role") == "secret") != (F.col("other_role") == "secret")
    same = (weak["text_key"] == other["text_key"]) & (weak["stretch"] == other["stretch"])
    return (weak.join(other, same & near & apart & fits, "left_semi")
            .select("text_key", "kind", "start", "end").distinct())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: ``id``, ``base`` and ``spans``, arrays of (kind, start, end).

    ``base`` has assignments of six or more characters, access keys and long
    hexadecimal keys.  ``spans`` adds logins, plain keys and endpoints that
    have a complementary part within ``scope`` characters; alone, these are
    too common to report.  ``kind`` indexes :data:`KINDS`; positions count code
    points and the end is exclusive.  Both arrays are ordered by start, then
    kind.

    A null or empty text has no spans.  Equal texts get equal spans, so
    repeated rows and null identifiers need no special care.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(match_spans(text, ASSIGNMENT, "assign", group=2, min_group=6),
                    match_spans(text, ACCESS_KEY, "access"), match_spans(text, HEX_KEY, "hex"))
    weak = F.concat(match_spans(text, LOGIN, "login"), match_spans(text, PLAIN_KEY, "key"),
                    match_spans(text, ENDPOINT, "endpoint"))
    found = stored(docs.select(F.col(id_col).alias("id"), F.md5(text).alias("text_key"),
                               base.alias("base"), weak.alias("weak")), "secret-parts")
    parts = (found.where(F.size("weak") > 0).dropDuplicates(["text_key"])
             .select("text_key", F.inline(F.concat("base", "weak"))))
    linked = (linked_parts(parts, scope).groupBy("text_key")
              .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked")))
    in_order = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                           s["end"].alias("end")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    # Texts without weak parts need no partner, so a text repeated in a third of
    # the rows does not gather in one task of the join.
    alone = found.where(F.size("weak") == 0).select("id", "base", F.col("base").alias("spans"))
    joined = (found.where(F.size("weak") > 0).join(linked, "text_key", "left")
              .select("id", "base", F.when(F.col("linked").isNull(), F.col("base"))
                      .otherwise(F.concat("base", "linked")).alias("spans")))
    return alone.unionByName(joined).select("id", in_order(F.col("base")).alias("base"),
                                            in_order(F.col("spans")).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
