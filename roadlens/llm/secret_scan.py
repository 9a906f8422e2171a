"""Scan texts for secrets: keys, tokens and passwords.

Candidates are long runs of letters and digits with at least one digit, every match of a
known key format, every value that is assigned to or follows a word such as "password",
and passwords in URLs. Candidates of different kinds may overlap. Most are
harmless (numbers, identifiers), so a random forest removes false positives. It looks at
a candidate's length, character transitions and dictionary words, at the words around it
and at the path its text came from. The forest learns from labelled findings.

Everything runs as built-in Spark functions. A null text has no candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.expressions import text_or_empty
from roadlens.llm.sampling import hashed_sample

_CHARS = r"A-Za-z0-9_+/\-"
#: A whole run of at least 16 characters that holds a digit.
LONG_RUN = rf"((?<![{_CHARS}])(?=[A-Za-z_+/\-]*+[0-9])[{_CHARS}]{{16,}}+={{0,2}})"

#: Formats that identify a secret by themselves: access key ids, repository and chat tokens.
KEY_FORMATS = (
    r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}+|"
    r"glpat-[A-Za-z0-9_\-]{20,}+|xox[abprs]-[A-Za-z0-9\-]{10,}+"
)
KNOWN_KEY = f"((?<![A-Za-z0-9])(?:{KEY_FORMATS}))"
KNOWN_SECRET = f"^(?:{KEY_FORMATS})$"

#: Words that name a password when they stand before it.
PASSWORD_WORDS = "passw|pwd|passphrase|mnemonic|(?<![a-z])pass(?![a-z])"
#: Words that name a secret when they stand before it.
SECRET_WORDS = f"token|secret|{PASSWORD_WORDS}|api.?key|access.?key|private.?key|credential|auth|bearer"

#: From a secret word to its value: the rest of the name (at most 200 characters), "for" whom, a sign or space, an opening quote.
_TO_VALUE = (
    r"[\w\-]{0,200}+[\\\"'`\])]{0,4}+"
    r"(?:[ \t]++(?:for|of|to|on)(?:[ \t]++[^\s:=]++){1,3}?(?=[ \t]*+[:=]|[ \t]++(?:is|was)[ \t]))?+"
    r"(?:[ \t]*+(?:[:=]{1,3}+>?|[>(,])\s*+|[ \t]++(?:(?:is|was)[ \t:]++)?+)"
    r"(?:[\[({]\s*+(?=[\"'`]))?+\\?[\"'`]?"
)
#: A value in quotes, or up to white space, a closing tag or the next ``;name=`` or ``&name=``.
#: Punctuation that closes an unquoted value is not part of it. Such a value also ends where the
#: next secret is named, so that values hardly overlap and grow with the text only.
_NEXT_NAME = rf"(?:{SECRET_WORDS})[\w\-]{{0,200}}+[\\\"'`\])]{{0,4}}+[:=>(,]"
_VALUE = (
    r"(?<=\\\")[^\"\\\r\n]++(?=\\\")|(?<=\")(?:[^\"\\\r\n]|\\.)++(?=\")|"
    r"(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)|"
    r"(?:(?![;&][\w .\-]{1,40}=|</|[.,;)\"'`]{1,3}+(?:\s|\z)|" + _NEXT_NAME + r")\S)++"
)
#: These patterns match what leads to a value and only look ahead at the value itself, so
#: that a name inside one value (``Authorization: Bearer ...``) can have a value as well.
NAMED_VALUE = f"(?i)(?:{SECRET_WORDS}){_TO_VALUE}(?=({_VALUE}))"
#: A word that does not name a password; a phrase ends before one that does.
_WORD = rf"(?!\p{{L}}*?(?:{PASSWORD_WORDS}))\p{{L}}++"
PHRASE = rf"(?i)(?:{PASSWORD_WORDS}){_TO_VALUE}(?=({_WORD}(?:[ \t]++{_WORD})++))"
URL_PASSWORD = r"://[^\s/:@]*+:(?=([^\s/?#]+)@)"

#: Each kind's pattern, with the candidate as its group, and whether that lies ahead of the match.
KINDS = ((LONG_RUN, False), (KNOWN_KEY, False), (NAMED_VALUE, True), (PHRASE, True), (URL_PASSWORD, True))
#: Characters of context kept on each side of a candidate.
CONTEXT = 40

#: Words that are common in harmless identifiers, paths and placeholders.
PLAIN_WORDS = (
    "example|sample|test|dummy|placeholder|default|config|version|build|release|index|page|item|"
    "user|name|file|path|image|video|http|www|com|org|net|html|json|data|date|time|the|and|for|with"
)
#: Paths whose findings are usually made up.
MOCK_PATHS = "test|example|sample|fixture|mock|doc"

#: Values that stand for a secret that is kept elsewhere or not set.
PLACEHOLDER = r"(?i)^(?:null|none|nil|true|false|undefined|required|optional|string|str|[*.x]+|[$<%{].*|.*[(\[].*[)\]])$"

FEATURES = (
    "length",
    "digits",
    "upper",
    "lower",
    "transitions",
    "variety",
    "dictionary",
    "named",
    "password",
    "known",
    "placeholder",
    "assigned",
    "quoted",
    "mock_path",
)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: id, path, start, end (code points), candidate, before, after."""
    text = F.col("text")
    patterns = [F.lit(pattern) for pattern, _ in KINDS]
    found = (
        docs.select(
            F.col(id_col).alias("id"),
            text_or_empty(F.col(path_col)).alias("path"),
            F.monotonically_increasing_id().alias("row"),
            text_or_empty(F.col(text_col)).alias("text"),
        )
        .select(
            "id",
            "path",
            "row",
            "text",
            *[F.regexp_extract_all(text, pattern, F.lit(1)).alias(f"found_{n}") for n, pattern in enumerate(patterns)],
        )
        .where(F.greatest(*[F.size(f"found_{n}") for n in range(len(KINDS))]) > 0)
        .select(
            "id",
            "path",
            "row",
            *[f"found_{n}" for n in range(len(KINDS))],
            *[F.regexp_extract_all(text, pattern, F.lit(0)).alias(f"match_{n}") for n, pattern in enumerate(patterns)],
            *[F.split(text, pattern, -1).alias(f"gaps_{n}") for n, pattern in enumerate(patterns)],
        )
    )

    def contexts(n: int, ahead: bool) -> Column:
        def context(candidate: Column, i: Column) -> Column:
            gap, match, rest = F.get(f"gaps_{n}", i), F.get(f"match_{n}", i), F.get(f"gaps_{n}", i + 1)
            size = F.length(candidate)
            lead = F.concat(F.substring(gap, -CONTEXT, CONTEXT), match) if ahead else gap
            return F.struct(
                F.lit(n).alias("kind"),
                i.alias("place"),
                candidate.alias("candidate"),
                (F.length(gap) + F.length(match)).cast("long").alias("step"),
                (F.lit(0) if ahead else size).cast("long").alias("back"),
                F.substring(lead, -CONTEXT, CONTEXT).alias("before"),
                F.substring(rest, size + 1 if ahead else F.lit(1), F.lit(CONTEXT)).alias("after"),
            )

        return F.transform(f"found_{n}", context)

    so_far = Window.partitionBy("row", "kind").orderBy("place")
    every = F.concat(*[contexts(n, ahead) for n, (_, ahead) in enumerate(KINDS)])
    placed = (
        found.select("id", "path", "row", F.explode(every).alias("c"))
        .select("id", "path", "row", "c.*")
        .withColumn("start", F.sum("step").over(so_far) - F.col("back"))
        .withColumn("end", F.col("start") + F.length("candidate"))
    )
    # Several kinds can find the same place; the longest context says most about it.
    context = F.max(F.struct(F.length("before"), "before", "after")).alias("context")
    return (
        placed.groupBy("row", "id", "path", "start", "end", "candidate")
        .agg(context)
        .select("id", "path", "start", "end", "candidate", "context.before", "context.after")
    )


#: What may stand between a secret word and its value, and the start of a URL up to its password.
_NEAR = r"(?:[^\n]{0,24}|[^\n]{0,12}[:=]\s{0,4})$"
_IN_URL = r"://[^\s/:@]*:$"


def _share(of: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(of, f"[^{char_class}]", "")) / F.length(of)


def with_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` with a vector column ``features``."""
    c = F.col("candidate")
    runs = F.regexp_replace(c, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "-")
    values = {
        "length": F.length(c).cast("double"),
        "digits": _share(c, "0-9"),
        "upper": _share(c, "A-Z"),
        "lower": _share(c, "a-z"),
        "transitions": F.length(runs) / F.length(c),
        "variety": F.size(F.array_distinct(F.split(c, ""))) / F.length(c),
        "dictionary": 1 - F.length(F.regexp_replace(c, f"(?i){PLAIN_WORDS}", "")) / F.length(c),
        "named": F.col("before").rlike(f"(?i)({SECRET_WORDS}){_NEAR}|{_IN_URL}").cast("double"),
        "password": F.col("before").rlike(f"(?i)({PASSWORD_WORDS}){_NEAR}|{_IN_URL}").cast("double"),
        "known": c.rlike(KNOWN_SECRET).cast("double"),
        "placeholder": c.rlike(PLACEHOLDER).cast("double"),
        "assigned": F.col("before").rlike(r"[=:>(]\s*\\?[\"'`]?$").cast("double"),
        "quoted": F.col("before").rlike("[\"'`]$").cast("double"),
        "mock_path": F.col("path").rlike(f"(?i){MOCK_PATHS}").cast("double"),
    }
    assembler = VectorAssembler(inputCols=[f"feature_{name}" for name in FEATURES], outputCol="features")
    columns = {f"feature_{name}": values[name] for name in FEATURES}
    return assembler.transform(candidates.withColumns(columns)).drop(*columns)


def labelled_examples(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Made-up labelled findings: keys and passwords, and harmless look-alikes."""
    number = F.col("id")
    key = F.sha2(number.cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(key)), "=", "")

    def pick(values: str, salt: int = 0) -> Column:
        """One of the values, which ``|`` separates."""
        options = values.split("|")
        return F.element_at(F.array(*[F.lit(v) for v in options]), F.pmod(F.xxhash64(number, F.lit(salt)), F.lit(len(options))).cast("int") + 1)

    words = "dragon|winter|purple|monkey|candle|silver|rocket|garden|battery|staple|horse|correct|river|summer|tiger|coffee"
    prose = "reset|needed|expired|policy|was|must|must be changed|of the day|in the vault|and|holder|count|said|field|to open the door|manager"
    digits = F.conv(F.substring(key, 1, 13), 16, 10)
    named = pick('token = "|password=|api_key: |secret = "')
    password = pick('password=|pwd: |passphrase = "|db_password: |postgres://app:|Pwd=')
    punctuated = F.concat(F.substring(mixed, 1, 3), pick("!|#|.|$"), F.substring(mixed, 4, 2), pick("&|@|%|*", 1), F.substring(mixed, 6, 3))
    phrase = F.concat_ws(" ", *[pick(words, salt) for salt in range(4)])
    secrets = [
        (named, F.substring(key, 1, 40)),
        (named, F.substring(key, 1, 18)),
        (named, F.substring(mixed, 1, 32)),
        (F.lit("the "), F.concat(F.lit("AKIA"), F.substring(F.upper(F.translate(mixed, "+/", "XY")), 1, 16))),
        (F.lit("the "), F.concat(F.lit("AKIA"), F.substring(F.translate(F.upper(mixed), "0123456789+/", "QWERTYUIOPXY"), 1, 16))),
        (pick("password is |password=|pwd: |postgres://app:|secret = |token: "), punctuated),
        (pick("password is |password=|pwd: |postgres://app:"), F.concat(pick(words), F.substring(digits, 1, 3))),
        (password, F.when(number % 3 == 0, F.substring(digits, 1, 6)).when(number % 3 == 1, pick(words)).otherwise(phrase)),
    ]
    harmless = [
        (F.lit("see "), F.lpad(digits, 16, "4")),
        (F.lit("see "), F.concat(F.lit("user-name-page-"), number)),
        (F.lit("see "), F.concat_ws("-", F.lit("release-2024"), number, F.lit("build"))),
        (F.lit("see "), F.concat(F.lit("images/"), number, F.lit("/index-file-data"))),
        (pick("password |the secret |token |author |passphrase |password is ", 1), pick(prose)),
        (pick("the password |a token |authors |secretary ", 1), pick(prose)),
        (pick('password = |token: |secret="|pwd='), pick("null|None|true|${PASSWORD}|<password>|********|string|getpass()|os.environ['KEY']|required")),
        (pick("max_tokens = |tokens: |token count: "), F.substring(digits, 1, 4)),
    ]
    before, candidate = F.lit(None), F.lit(None)
    for kind, (lead, value) in enumerate(secrets + harmless):
        before = F.when(number % 16 == kind, lead).otherwise(before)
        candidate = F.when(number % 16 == kind, value).otherwise(candidate)
    return spark.range(n).select(
        F.lit("").alias("path"),
        candidate.alias("candidate"),
        before.alias("before"),
        F.lit(" ").alias("after"),
        (number % 16 < len(secrets)).cast("double").alias("label"),
    )


def label_by_format(candidates: DataFrame, sample: int = 20_000) -> DataFrame:
    """At most ``sample`` candidates whose format alone tells what they are, with their label.

    Known key formats are secrets; plain numbers are not. Others stay unlabelled.
    """
    label = F.when(F.col("candidate").rlike(KNOWN_SECRET), 1.0).when(F.col("candidate").rlike("^[0-9]+$"), 0.0)
    labelled = candidates.select("path", "candidate", "before", "after", label.alias("label"))
    return hashed_sample(labelled.where("label is not null"), sample)


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel:
    """Fit the forest on findings with a column ``label`` (1 secret, 0 harmless)."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=42, labelCol="label", featuresCol="features")
    # The copy leaves out the training summary, which holds the session and cannot be sent to tasks.
    return forest.fit(with_features(findings).select("features", "label")).copy({})


def scan(candidates: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """Every candidate with its ``score`` and whether it ``is_secret``."""
    scored = model.transform(with_features(candidates))
    return scored.select(
        "id", "path", "start", "end", "candidate", vector_to_array("probability")[1].alias("score")
    ).withColumn("is_secret", F.col("score") >= threshold)
