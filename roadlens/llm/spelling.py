"""Group the spelling variants of words by asymmetric chunks.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. Candidates come from a join of unlike sides. The longer word contributes disjoint
chunks, its two halves: one edit changes at most one of them. The other word contributes
its grams of the same sizes, at every place within a shift of one from where a chunk can
reappear. The half with the edit is cut into two chunks again, of which one edit also
leaves one as it is, so a candidate shares about three quarters of the word and common
beginnings and endings make no crowded groups. Every candidate is then verified.

A word's form is its most frequent near word, if that is much more frequent; its root is
where following the forms ends.

Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.expressions import lower_ascii
from roadlens.llm.storage import new_folder, stored

#: Letters of Western European words.
LETTERS = r"A-Za-z\x{C0}-\x{FF}"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 7) -> DataFrame:
    """One row (``id``, ``word``) per run of at least ``min_length`` letters; A-Z are lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    found = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))
    return found.select("id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n``, for words that are long and frequent enough."""
    return (
        words.where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _keys(cut: Column, shift: Column | int) -> Column:
    """Hashes of a half and a quarter of the word, for the four places that one edit can have.

    ``cut`` is the length of the chunked word. A part behind the edit lies ``shift`` code
    points from its place there.
    """
    word, half = F.col("word"), F.floor(cut / 2)
    first, second = F.floor(half / 2), F.floor((cut - half) / 2)

    def part(start: Column | int, size: Column, moved: bool) -> Column:
        at = F.lit(start) + (shift if moved else 0) + 1
        return F.substring(word, at.cast("int"), size.cast("int"))

    front, back = part(0, half, False), part(half, cut - half, True)
    pairs = [
        (back, part(first, half - first, True)),
        (back, part(0, first, False)),
        (front, part(half + second, cut - half - second, True)),
        (front, part(half, second, False)),
    ]
    return F.array(*[F.xxhash64(cut, F.lit(place), *parts) for place, parts in enumerate(pairs)])


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of near words of ``counts`` once: ``a``, ``n_a``, ``b``, ``n_b``.

    Words need at least four code points. Only verified pairs leave the join.
    """
    size = F.char_length("word")
    chunks = counts.select(F.explode(_keys(size, 0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    # The chunked word has the same length, or one code point more: then parts behind the edit move left.
    grams = counts.select(
        F.explode(F.concat(_keys(size, 0), _keys(size + 1, -1))).alias("key"),
        F.col("word").alias("b"),
        F.col("n").alias("n_b"),
    )
    longer = F.char_length("a") > F.char_length("b")
    near = (longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return chunks.join(grams, "key").where(near).select("a", "n_a", "b", "n_b").distinct()


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: the last word reached from each word of ``forms`` (``word``, ``form``).

    Each round doubles the steps taken. A form is several times as frequent as its word,
    so chains are short and have no circles.
    """
    steps, n = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/steps-0"), 0
    while True:
        n += 1
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        moved = stored(joined.select("word", F.coalesce("next", "root").alias("root"), "next"), f"{folder}/steps-{n}")
        if moved.where("next is not null").isEmpty():
            return steps
        steps = moved.drop("next")


def spelling_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, times_as_frequent: int = 10
) -> DataFrame:
    """Frequent words with their more usual spelling: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence, in the column ``word``; null words are left out.
    ``n`` and ``form_n`` are occurrences, ``n_near`` counts near words. ``form`` is the near word
    with the most occurrences (of equals the first in code-point order) if it has at least
    ``times_as_frequent`` (two or more) times those of the word, else null. ``root`` is the word
    itself if it has no form.
    """
    if times_as_frequent < 2 or min_length < 4:
        raise ValueError("times_as_frequent must be at least 2 and min_length at least 4")
    folder = new_folder(words.sparkSession, "spelling")
    counts = stored(count_words(words, min_length, min_count), f"{folder}/counts")
    pairs = stored(near_words(counts), f"{folder}/pairs")
    both = pairs.toDF("word", "n", "near", "near_n").union(pairs.select("b", "n_b", "a", "n_a"))
    usual = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("usual")
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), usual)
    has_form = -F.col("usual.order") >= times_as_frequent * F.col("n")
    linked = stored(
        best.select(
            "word",
            "n_near",
            F.when(has_form, F.col("usual.form")).alias("form"),
            F.when(has_form, -F.col("usual.order")).alias("form_n"),
        ),
        f"{folder}/linked",
    )
    roots = _follow(linked.where("form is not null"), folder)
    return (
        counts.join(linked, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )
