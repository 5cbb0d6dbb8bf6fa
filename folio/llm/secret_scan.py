"""Find credentials in texts: by three patterns, and by how random a string looks.

Patterns know keys by what stands around or in front of them. Other keys are told from words by tests. A string of 20 or
more letters, digits and signs is first read in the smallest encoding that has all of its characters. Then two questions
are asked:

- Can it be random? Its symbols must be about equally frequent (chi-squared test), must not keep to one half of the
  alphabet for too long or too short (runs test), and must not follow each other in order (serial correlation).
- Can it be text? How evenly letters occur in the words of all documents, how many of them are hexadecimal digits, and
  how often case or kind of character changes inside a word give the chance that text looks like this string.

Long strings give small chances and short ones do not. In each class of length, a string counts as a secret as long as at
most a given share of those accepted is expected to be text (Benjamini and Hochberg's rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources import storage

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of span, in the order in which those with the same start are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "[A-Za-z0-9+/_-]{20,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the smallest alphabet to the largest, with the strings that are read in them.
ENCODINGS = [
    (DIGITS + "abcdef", "^([0-9a-f]+|[0-9A-F]+)$"),
    (LOWER.upper() + "234567", "^[A-Z2-7]+$"),
    (DIGITS + LOWER, "^([0-9a-z]+|[0-9A-Z]+)$"),
    (LOWER.upper() + LOWER + DIGITS + "+/", "."),
]
WORD_SYMBOLS = DIGITS + LOWER + "+/"
WORD_END = "[A-Za-z0-9+/_-](?![A-Za-z0-9+/_-])"
KIND_CHANGE = "[a-z](?=[A-Z0-9+/_-])|[A-Z](?=[a-z0-9+/_-])|[0-9](?=[A-Za-z+/_-])|[+/_-](?=[A-Za-z0-9])"

DEVIATIONS = 4.0  # how far from its mean a test of randomness may be, in standard deviations
BLOCK = 4096  # symbols that are turned into an array at a time


def _count(text: Column, pattern: str) -> Column:
    """How often a pattern for one character matches."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _running_sum(x: Column) -> Column:
    """The sum up to every element of a non-empty array of longs.

    Growing an array copies it, so this is done in parts of about the square root of its size.
    """
    def grow(part: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("all"))
        add = lambda a, v: F.struct((a["sum"] + v).alias("sum"), F.concat(a["all"], F.array(a["sum"] + v)).alias("all"))
        return F.aggregate(part, start, add, lambda a: a["all"])

    width = F.ceil(F.sqrt(F.size(x))).cast("int")
    parts = F.transform(F.sequence(F.lit(1), F.size(x), width), lambda i: grow(F.slice(x, i, width)))
    before = F.concat(F.array(F.lit(0).cast("long")), grow(F.transform(parts, lambda p: F.element_at(p, -1))))
    moved = F.zip_with(parts, before, lambda p, n: F.transform(p, lambda v: v + n))
    return F.flatten(F.filter(moved, lambda p: p.isNotNull()))


def _found(text: Column, kind: str) -> Column:
    """All matches of a pattern as (start, kind, end, value), in code points; `kind` is a place in KINDS."""
    pattern = PATTERNS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).cast("long"))
    spans = F.zip_with(hits, _running_sum(steps), lambda hit, end: F.struct(
        (end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), hit.alias("value")))
    none = F.array().cast("array<struct<start: long, kind: int, end: long, value: string>>")
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["value"].isNotNull())).otherwise(none)


def _pairs(text: Column, symbols: str) -> Column:
    """The number of pairs of equal symbols in a string."""
    def add(total: Column, symbol: Column) -> Column:
        n = (F.length(text) - F.length(F.replace(text, symbol, F.lit("")))).cast("double")
        return total + n * (n - 1) / 2

    return F.aggregate(F.array(*map(F.lit, symbols)), F.lit(0.0), add)


def _may_be_random(text: Column, symbols: str) -> Column:
    """Whether a string passes all tests of randomness in an alphabet."""
    k, n = len(symbols), F.length(text).cast("double")
    chi_squared = (2 * _pairs(text, symbols) + n) * k / n - n
    even = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    high = (n - F.length(F.translate(text, symbols[k // 2 :], ""))).cast("double")
    halves = F.translate(text, symbols, "0" * (k // 2) + "1" * (k - k // 2))
    changes = _count(halves, "0(?=1)|1(?=0)")
    mixed = 2 * high * (n - high) / n
    runs = F.try_divide(changes - mixed, F.sqrt(F.greatest(mixed * (mixed - 1) / (n - 1), F.lit(0.0))))

    # Lag-one products of the symbols' places, centred on the middle of the alphabet.
    place = lambda c: F.instr(F.lit(symbols), c) - (k + 1) / 2
    values = lambda part: F.transform(F.split(part, ""), place)
    follow = lambda part: F.aggregate(values(part), F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("last")),
                                      lambda a, v: F.struct((a["sum"] + a["last"] * v).alias("sum"), v.alias("last")), lambda a: a["sum"])
    products = F.aggregate(F.regexp_extract_all(text, F.lit(f".{{1,{BLOCK}}}"), F.lit(0)), F.lit(0.0), lambda s, part: s + follow(part))
    serial = products / ((k * k - 1) / 12 * F.sqrt(n - 1))
    return (F.abs(even) < DEVIATIONS) & (F.coalesce(F.abs(runs), F.lit(99.0)) < DEVIATIONS) & (F.abs(serial) < DEVIATIONS)


def word_statistics(docs: DataFrame) -> dict[str, float]:
    """What the words of all texts are like: `equal` is the chance that two of their symbols are the same whatever the
    case, `equal3` that three are, `hex` the share of hexadecimal digits, and `change` how often the kind of character
    changes from one to the next."""
    text = F.col("text")
    parts = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))).alias("part"))
    symbols = parts.select(F.explode(F.split("part", "")).alias("symbol")).where(F.col("symbol").isin(*WORD_SYMBOLS))
    counts = {r["symbol"]: r["count"] for r in symbols.groupBy("symbol").count().collect()}
    row = docs.agg(F.sum(_count(text, WORD_END)).alias("words"), F.sum(_count(text, KIND_CHANGE)).alias("changes")).first()
    n = [counts.get(c, 0) + 1 for c in WORD_SYMBOLS]
    total = sum(n)
    return {
        "equal": sum((x / total) ** 2 for x in n),
        "equal3": sum((x / total) ** 3 for x in n),
        "hex": sum(n[: len(ENCODINGS[0][0])]) / total,
        "change": ((row["changes"] or 0) + 1) / (total - min(row["words"] or 0, total // 2) + 2),
    }


def _unlike_text(value: Column, words: dict[str, float]) -> Column:
    """Minus the logarithm of the chance that text is as even, as hexadecimal and as changeful as a string."""
    low, n = F.lower(value), F.length(value).cast("double")
    pairs = n * (n - 1) / 2
    spread = pairs * words["equal"] * (1 - words["equal"]) + pairs * (n - 2) * 2 * (words["equal3"] - words["equal"] ** 2)
    evenness = F.greatest(F.lit(0.0), pairs * words["equal"] - _pairs(low, WORD_SYMBOLS)) ** 2 / (2 * spread)
    alphabet = F.when(value.rlike(ENCODINGS[0][1]), n * -F.log(F.lit(words["hex"]))).otherwise(0.0)
    share, usual = _count(value, KIND_CHANGE) / (n - 1), min(words["change"], 0.99)
    gain = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    changes = F.when(share > usual, (n - 1) * (gain(share, usual) + gain(1 - share, 1 - usual))).otherwise(0.0)
    # Fisher's sum of three tests, turned back into one chance.
    s = evenness + alphabet + changes
    return s - F.log(1 + s + s * s / 2)


def _score(value: Column, words: dict[str, float]) -> Column:
    """How surely a string is no text; 0 if it is not random in its encoding."""
    plain = F.translate(value, "-_", "+/")
    random = F.lit(False)
    for symbols, pattern in reversed(ENCODINGS):
        own = F.upper(plain) if symbols[0] == "A" and LOWER not in symbols else F.lower(plain) if LOWER.upper() not in symbols else plain
        random = F.when(plain.rlike(pattern), _may_be_random(own, symbols)).otherwise(random)
    return F.when(value.rlike("[A-Za-z]") & random, F.greatest(F.lit(0.0), _unlike_text(value, words))).otherwise(0.0)


def _length_class(span: Column) -> Column:
    return F.floor(2 * F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def least_scores(spans: DataFrame, false_share: float) -> dict[int, float]:
    """For each class of length, the score from which on strings (`class`, `score`) count as secrets.

    Scores are counted in steps of a quarter up to 1000, so few rows come back however many strings there are.
    """
    step = F.least(F.floor(F.col("score") * 4), F.lit(4000)).alias("step")
    counts = spans.groupBy("class", step).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("step")))
    total = F.sum("n").over(Window.partitionBy("class"))
    few_false = F.exp(-F.col("step") / 4) * total <= false_share * above
    rows = counts.withColumn("good", few_false).where("good and step > 0").groupBy("class").agg(F.min("step").alias("step")).collect()
    return {r["class"]: r["step"] / 4 for r in rows}


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """(doc_id, spans) of each row of `docs` (`doc_id`, `text`); other columns are ignored.

    `spans` lists (start, end, kind, value) by start, in code points, the end exclusive. Kinds are `assign` (a value of
    six or more characters given to a name such as password), `access` (access key ids), `hex` (24 or more hexadecimal
    digits) and `random`. Of the last, at most about `false_share` are words. Spans of different kinds may overlap.
    Numbers without letters are never `random`. Null and empty texts have no spans; rows that repeat are each answered.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = word_statistics(docs)
    text = F.col("text")
    assigned = F.filter(_found(text, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= MIN_ASSIGNED)
    known = F.concat(assigned, _found(text, "access"), _found(text, "hex"))
    scored = F.transform(_found(text, "random"), lambda s: F.struct(s.alias("span"), _length_class(s).alias("class"), _score(s["value"], words).alias("score")))
    path = storage.scratch_path(spark, "secrets")
    docs.select("doc_id", known.alias("known"), scored.alias("scored")).write.parquet(path)
    found = spark.read.parquet(path)
    least = least_scores(found.select(F.inline("scored")), false_share)

    def accepted(s: Column) -> Column:
        at_least = F.lit(False)
        for c, score in least.items():
            at_least = at_least | ((s["class"] == c) & (s["score"] >= score))
        return at_least

    random = F.transform(F.filter("scored", accepted), lambda s: s["span"])
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"), s["value"].alias("value")))
    return found.select("doc_id", named.alias("spans"))
