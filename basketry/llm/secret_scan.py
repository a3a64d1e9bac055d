"""Finding credentials in text, with a random forest against false alarms.

Long values that mix characters as keys do are candidates, and values of any
length that are assigned to a credential's name.  Most are harmless:
addresses, file names, codes.  A random forest tells them apart by their
length, how often they change between letters, digits and signs, how much of
them dictionary words cover, the path they were found under and the words
around them.  It learns from labelled findings; where nobody has reviewed any
yet, ``label_by_format`` starts with those whose format leaves no doubt.

All of it runs as DataFrame operations, the forest's own included.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length from which a value needs no name to be a candidate.
MIN_LENGTH = 16
#: Words that name a credential.
NAMES = "(?i)pass(word|wd|phrase)?|secret|token|api_?-?key|access_?-?key|private_?-?key|auth|credential|bearer"
#: A credential's name and the sign that assigns the next value to it.
ASSIGNED = f"({NAMES})\\w*\\W*[=:]\\s*$"
#: Formats that leave no doubt: cloud and code-host keys; then addresses of mail and the web.
SECRET_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{20,})$"
HARMLESS_FORMAT = r"^([\w.+-]+@[\w-]+(\.[\w-]+)+|https?://\S+|www\.\S+)$"
#: Hashes (MD5, SHA-1, SHA-256) and UUIDs: harmless, unless a credential's name stands before them.
DIGEST_FORMAT = r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: The values within a word, each with its name if it has one: name=value, "name":"value", quoted strings, and what signs separate.
NAME = r"""(?:["'`]?[\w.-]+["'`]?[=:](?!//))?"""
PIECE = rf"""({NAME}(?:"[^"]+"?|'[^']+'?|`[^`]+`?|[^"'`,;&?(){{}}\[\]<>|]+))"""
FEATURES = ["length", "changes", "distinct", "digits", "signs", "dictionary", "path_test", "named", "assigned", "quoted"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Long values with a digit or inner capital and all that follow a credential's name, each with its word number, path and neighbours."""
    words = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.split(text_col, r"\s+").alias("words"))
    word = lambda i: F.get("words", i)
    assigns = lambda w: F.coalesce(w.contains("=") | w.contains(":"), F.lit(False))
    worth = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.length(word(i)) >= MIN_LENGTH) | assigns(word(i)) | assigns(word(i - 1)),
    )
    found = words.filter(F.size("words") > 0).select(
        "id", "path", F.explode(F.transform(worth, lambda i: F.struct(
            i.alias("word_no"), word(i).alias("word"), F.concat_ws(" ", word(i - 2), word(i - 1)).alias("before")
        ))).alias("found")
    ).select("id", "path", "found.*")
    pieces = found.select("id", "path", "word_no", "before", F.posexplode(F.regexp_extract_all("word", F.lit(PIECE), 1)).alias("at", "piece"))
    # The name belongs to the neighbours; the words before are those of the first piece only.
    parts = rf"""^({NAME})(["'`]*)(.*?)["'`.:!]*$"""
    part = lambda i: F.regexp_extract("piece", parts, i)
    before = F.concat_ws(" ", F.when(F.col("at") == 0, F.col("before")), part(1))
    found = pieces.select("id", "path", "word_no", before.alias("before"), part(2).alias("quote"), part(3).alias("value"))
    long = (F.length("value") >= MIN_LENGTH) & F.col("value").rlike("[0-9]|[a-z][A-Z]")
    return found.filter(long | ((F.col("value") != "") & F.col("value").rlike(r"\w") & F.col("before").rlike(ASSIGNED)))


def with_features(found: DataFrame, docs: DataFrame, min_count: int = 20, text_col: str = "text") -> DataFrame:
    """``found`` plus the forest's inputs.

    The dictionary is the corpus's own: words of three or more letters that
    occur ``min_count`` times.  Only those that candidates contain are counted.
    """
    runs = F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit(r"(\p{L}{3,})"), 1))
    inner = found.select("value", F.explode(runs).alias("word")).distinct()
    wanted = inner.select("word").distinct()
    corpus = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).filter(F.length("word") >= 3)
    counts = corpus.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    known = inner.join(wanted.join(counts, "word").select("word"), "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    value, length = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{Ll}", "a"), r"\p{Lu}", "b"), "[0-9]", "c"), "[^abc]", "d")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / length
    columns = {
        "length": length.cast("double"),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digits": share("[^0-9]"),
        "signs": share("[A-Za-z0-9]"),
        "dictionary": F.coalesce("covered", F.lit(0)) / length,
        "path_test": F.coalesce(F.col("path").rlike("(?i)test|example|sample|mock|doc/"), F.lit(False)).cast("double"),
        "named": F.col("before").rlike(NAMES).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*$").cast("double"),
        "quoted": (F.col("quote") != "").cast("double"),
    }
    return found.join(known, "value", "left").withColumns(columns).drop("covered")


def label_by_format(found: DataFrame) -> DataFrame:
    """The findings whose format and name decide.

    ``label`` is 1 for keys and for values assigned to a credential's name, 0
    for addresses and for hashes and UUIDs that no such name announces.
    """
    named = F.col("before").rlike(f"({NAMES})\\W*[=:]\\s*$") & F.col("value").rlike(f"^[0-9a-fA-F]{{{MIN_LENGTH},}}$")
    label = F.when(F.col("value").rlike(SECRET_FORMAT) | named, 1.0).when(F.col("value").rlike(HARMLESS_FORMAT), 0.0)
    label = label.when(F.col("value").rlike(DIGEST_FORMAT) & (F.col("named") == 0), 0.0)
    return found.withColumn("label", label).filter("label is not null")


def learn(labelled: DataFrame, per_label: int = 20_000, trees: int = 30, seed: int = 1):
    """A forest from at most ``per_label`` labelled findings of each kind; null if one kind is missing."""
    order = F.xxhash64(F.lit(seed), "id", "word_no", "value")
    parts = [labelled.filter(F.col("label") == y).orderBy(order, "id", "word_no", "value").limit(per_label) for y in (0.0, 1.0)]
    sample = parts[0].union(parts[1]).select("label", *FEATURES).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return RandomForestClassifier(numTrees=trees, maxDepth=6, featureSubsetStrategy="sqrt", seed=seed).fit(ready)


def scan(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Credentials in ``docs``: ``id_col``, ``word_no``, ``value`` and ``score``, one row for each place.

    ``labelled`` are findings with features and ``label`` (1 for a real
    credential); without it, those found here that their format decides.  If
    these lack one of the two kinds, every candidate is reported with a null
    score.  Null and empty texts have no findings; repeated rows report theirs
    each time; other columns are not read.
    """
    # Saved, as the features read the candidates three times.
    found = candidates(docs, id_col, text_col, path_col).checkpoint()
    found = with_features(found, docs, text_col=text_col).checkpoint()
    model = learn(label_by_format(found) if labelled is None else labelled)
    if model is None:
        scored = found.withColumn("score", F.lit(None).cast("double"))
    else:
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
        scored = model.transform(ready).withColumn("score", vector_to_array("probability")[1]).filter(F.col("score") >= min_score)
    return scored.select(F.col("id").alias(id_col), "word_no", "value", "score")
