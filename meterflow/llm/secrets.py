"""Secret scan with linking of credentials that come in several parts.

Some patterns are telling by themselves: assignments to names like ``password``,
access key ids, and long hexadecimal strings. Others are weak: a user name, a
short password, an address of a server. A weak candidate is reported only where
its complement stands in the same scope, the text between two blank lines: an
identifier beside a secret, a secret beside an identifier, an endpoint beside
both. Their distance within the scope does not matter.

Weak names may be parts of longer ones, as in ``DB_USER``, ``dbUser`` or
``secret_access_key``. A weak secret whose value a telling span covers to its
end is left out.

This is an interval join: parts meet where they lie in the same interval between
breaks. Which roles an interval holds decides it, so no pairs are made. Only the
spans of parts are shuffled, never texts. The work grows in proportion to a
text's length and matches.

All of it is column expressions. Positions count code points, ends exclusive. A
null text is an empty one. Rows equal in both id and text get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import written

KINDS = {  # pattern, and the least length of which group
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
PART = r"(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"  # where a word begins inside a name
REST = r"(?:(?:[_-]|(?-i:(?<=[a-z0-9])(?=[A-Z]))|(?=[0-9]))[\w-]*+)?+"  # further words of the name
GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
WEAK = {
    "identifier": (rf"""(?i){PART}(?:user(?:_?name)?|login|account|client_?id){REST}{GIVEN}[\w.@-]{{3,}}""", 0, 1),
    "secret": (rf"""(?i)(?:{PART}(?:pass|pwd|pin|key|credentials?)|password|passwd|secret|token){REST}{GIVEN}[^\s"']{{4,}}""", 0, 1),
    "endpoint": (rf"""(?i){PART}(?:[a-z]{{2,10}}://[^\s"'<>]{{4,}}|(?:host(?:_?name)?|server|endpoint){REST}{GIVEN}[\w.:/-]{{4,}})""", 0, 1),
}
ORDER = [*KINDS, *WEAK]
ROLE = {"access": "identifier", "assign": "secret", "hex": "secret"} | {k: k for k in WEAK}
BLANK_LINE = r"\n[ \t\r]*\n"
BLOCK = 256  # matches whose places are summed up together


def matches(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """(gap, size, good) of each match from left to right: characters before it, its own, and if its group is long enough."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("found"),
                         values.alias("value"))
    measured = F.transform(parts, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("size"), (F.length(x["value"]) >= least).alias("good")))
    return F.when(F.regexp_like(text, F.lit(pattern)), measured).otherwise(
        F.array().cast("array<struct<gap:int,size:int,good:boolean>>"))


def with_spans(df: DataFrame, kinds: list[str]) -> DataFrame:
    """Turns the columns ``kinds`` from matches into (start, end) spans, without those that are too short.

    Places are running sums of lengths. Summing them match by match would copy the list each time, so they are summed
    within blocks, which start where the blocks before them end.
    """
    length = lambda found: F.aggregate(found, F.lit(0), lambda acc, x: acc + x["gap"] + x["size"])
    block = lambda kind, i: F.slice(kind, i * BLOCK + 1, F.lit(BLOCK))
    sums = lambda kind: F.transform(F.sequence(F.lit(0), F.ceil(F.size(kind) / BLOCK).cast("int")),
                                    lambda i: length(block(kind, i))).alias(f"{kind}_sums")
    others = [c for c in df.columns if c not in kinds]
    summed = df.select(*df.columns, *map(sums, kinds))

    def placed(kind: str) -> Column:
        def one(i: Column) -> Column:
            before = F.aggregate(F.slice(f"{kind}_sums", F.lit(1), i), F.lit(0), lambda acc, n: acc + n)
            first = F.struct(before.alias("at"), F.array().cast("array<struct<start:int,end:int,good:boolean>>").alias("spans"))
            step = lambda acc, x: F.struct((acc["at"] + x["gap"] + x["size"]).alias("at"), F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("end"), x["good"].alias("good"))))
                .alias("spans"))
            return F.aggregate(block(kind, i), first, step)["spans"]
        every = F.flatten(F.transform(F.sequence(F.lit(0), F.size(f"{kind}_sums") - 1), one))
        good = F.transform(F.filter(every, lambda x: x["good"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
        return F.when(F.size(kind) > 0, good).otherwise(F.array().cast("array<struct<start:int,end:int>>")).alias(kind)

    return summed.select(*others, *[placed(k) for k in kinds])


def linked(parts: DataFrame) -> DataFrame:
    """Of ``parts`` (id, version, kind, start, end), the weak ones with their complement in the same scope."""
    # A weak secret comes at its end, before any span that starts there: a telling span behind that end covers it.
    weak_secret, place = F.col("kind") == "secret", Window.partitionBy("id", "version").orderBy(
        F.when(F.col("kind") == "secret", F.col("end")).otherwise(F.col("start")), F.col("kind") != "secret")
    reach = F.max(F.when(F.col("kind").isin(*KINDS), F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    covered = parts.select("*", F.coalesce(weak_secret & (reach >= F.col("end")), F.lit(False)).alias("covered"))
    document = Window.partitionBy("id", "version").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    scoped = covered.filter("not covered").drop("covered").select("*", F.count(F.when(F.col("kind") == "break", 1)).over(document).alias("scope"))
    role = F.coalesce(*[F.when(F.col("kind") == k, F.lit(r)) for k, r in ROLE.items()])
    holds = lambda r: F.coalesce(F.max(role == r).over(Window.partitionBy("id", "version", "scope")), F.lit(False))
    marked = scoped.select("*", holds("identifier").alias("by_id"), holds("secret").alias("by_secret"))
    complete = (((F.col("kind") == "identifier") & F.col("by_secret")) | ((F.col("kind") == "secret") & F.col("by_id"))
                | ((F.col("kind") == "endpoint") & F.col("by_id") & F.col("by_secret")))
    return marked.filter(complete).select("id", "version", "kind", "start", "end")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its telling spans (``base``) and those with linked weak ones (``spans``), in order.

    Spans are (start, rank, end, kind), where rank is the place of the kind in ``ORDER``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    each = {kind: matches(F.col("text"), *KINDS.get(kind, WEAK.get(kind))) for kind in ORDER}
    each["breaks"] = matches(F.col("text"), BLANK_LINE)
    ranked = lambda kind: F.transform(kind, lambda x: F.struct(
        x["start"].alias("start"), F.lit(ORDER.index(kind)).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))
    found = with_spans(given.select("id", "version", *[v.alias(k) for k, v in each.items()]), list(each))
    weak = F.concat(*[ranked(k) for k in WEAK])
    rows = written(found.select("id", "version", F.array_sort(F.concat(*[ranked(k) for k in KINDS])).alias("base"),
                                weak.alias("weak"), "breaks"), "secret_parts")
    split = F.transform("breaks", lambda x: F.struct(
        x["start"].alias("start"), F.lit(-1).alias("rank"), x["end"].alias("end"), F.lit("break").alias("kind")))
    parts = rows.filter(F.size("weak") > 0).select("id", "version", F.inline(F.concat("base", "weak", split))).distinct()
    more = linked(parts).groupBy("id", "version").agg(F.collect_list(F.struct(
        "start", F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind")).cast("int").alias("rank"), "end",
        "kind")).alias("more"))
    more = more.select("id", "version", F.transform("more", lambda x: x.withField("rank", x["rank"] - 1)).alias("more"))
    joined = rows.alias("r").join(more.alias("m"), F.col("r.id").eqNullSafe(F.col("m.id"))
                                  & (F.col("r.version") == F.col("m.version")), "left")
    return joined.select(F.col("r.id").alias(id_col), "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "more"))).alias("spans"))
