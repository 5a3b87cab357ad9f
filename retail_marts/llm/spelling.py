"""Groups spelling variants: rare words that are one letter away from a much more common one.

Words are compared in groups of bounded size. For every position and letter, a
bitset tells which words of the group have that letter there. All words are looked
up at once, letter by letter. One set holds the words without an error so far. Three
more hold those with one: a letter replaced, one too many (their letters are matched
one position later) or one too few (one position earlier).

Two words with one error agree before and after it. So all words that share
their length, or one letter less, start as one group for errors anywhere. A group
that is too large is split: one half looks for errors in the first half of the positions and
shares all letters after them, the other the reverse. This goes on until
every group is small, however many words share a beginning or an end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import written

LETTERS = "A-Za-zÀ-ÿ"
# Letters that a group may hold in all, unless errors are sought at one position only.
GROUP_LETTERS = 1 << 16
GROUP = ["longest", "low", "high"]
FOUND = "word string, n_near long, form string, form_n long"


def count_words(df: DataFrame, text: str, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): runs of letters of at least ``shortest`` letters that occur at least ``least`` times in all texts.

    Capital A to Z count as small letters. A null text has no words.
    """
    runs = df.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))).alias("run"))
    small = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    written_as = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return written_as.groupBy(small.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_sets(letters: np.ndarray, sizes: np.ndarray, rows: np.ndarray, low: int, high: int, longest: int) -> np.ndarray:
    """For each of ``rows``, which must be equally long, a bitset of the words one edit away.

    ``letters`` holds small numbers, one row for each word. The edit must lie
    after position ``low`` and not after ``high``, and the longer word must have ``longest`` letters.
    """
    count, size = len(letters), int(sizes[rows[0]])
    packed = lambda marks: np.packbits(np.pad(marks, ((0, 0), (0, -count % 64))), axis=1, bitorder="little").view("<u8")
    alphabet = np.arange(letters.max() + 1)[:, None]
    nothing = packed(np.zeros((len(alphabet), count), bool))
    at = lambda position: packed(letters[:, position] == alphabet) if 0 <= position < letters.shape[1] else nothing
    of_size = lambda wanted: packed((sizes == wanted)[None])
    right = np.repeat(packed(np.ones((1, count), bool)), len(rows), axis=0)
    replaced, longer, shorter = (np.zeros_like(right) for _ in range(3))
    before, here, after = nothing, at(0), at(1)
    for position in range(size):
        own = letters[rows, position]
        same = here[own]
        replaced &= same
        shorter &= before[own]
        if low <= position < high:
            wrong = right & ~same
            replaced |= wrong
            longer |= wrong
            shorter |= wrong
        longer &= after[own]
        right &= same
        before, here, after = here, after, at(position + 2)
    if size < longest:
        return (longer | right if high == longest else longer) & of_size(longest)
    return replaced & of_size(size) | shorter & of_size(size - 1)


def _near_words(group: pa.Table) -> pa.Table:
    """For each word with near words: how many, and the most frequent of them, the first in code-point order if several."""
    low, high, longest = (group.column(name)[0].as_py() for name in ("low", "high", "longest"))
    words, counts = np.array(group.column("word").to_pylist()), group.column("n").to_numpy()
    order = np.lexsort((words, -counts))
    words, counts = words[order], counts[order]
    codes = words.view(np.uint32).reshape(len(words), -1)
    letters = np.unique(codes, return_inverse=True)[1].reshape(codes.shape)
    sizes = np.char.str_len(words)
    out = []
    for size in (longest - 1, longest):
        rows = np.flatnonzero(sizes == size)
        if not len(rows):
            continue
        near = near_sets(letters, sizes, rows, low, high, longest)
        found = near.any(axis=1)
        rows, near = rows[found], near[found]
        place = (near != 0).argmax(axis=1)
        first = near[np.arange(len(near)), place]
        best = 64 * place + np.bitwise_count((first & -first) - np.uint64(1))
        columns = [words[rows], np.bitwise_count(near).sum(axis=1, dtype=np.int64), words[best], counts[best]]
        out.append(pa.table([pa.array(c.tolist(), t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2)], ["word", "n_near", "form", "form_n"]))
    return pa.concat_tables(out)


def _groups(words: DataFrame) -> DataFrame:
    """Every word in all groups where it may meet a near one; ``part`` puts small groups of a kind together."""
    size = F.length("word")
    opened = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"))
    opened = opened.select("*", F.lit(0).alias("low"), F.col("longest").alias("high"))
    small = (F.col("words") * F.col("longest") <= GROUP_LETTERS) | (F.col("high") - F.col("low") == 1)
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    settled = []
    while True:
        shared = F.xxhash64(F.expr("left(word, low)"), F.expr("right(word, longest - high)"))
        keyed = opened.withColumn("shared", shared)
        counts = keyed.groupBy(*GROUP, "shared").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
        sized = written(keyed.join(counts, [*GROUP, "shared"]), "spelling")
        settled.append(sized.where(small))
        large = sized.where(~small)
        if large.isEmpty():
            break
        opened = large.select("word", "n", "longest", F.explode(halves).alias("half")).select("word", "n", "longest", "half.*")
    groups = reduce(DataFrame.unionByName, settled)
    parts = groups.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) * F.first("longest") / GROUP_LETTERS).alias("parts"))
    # Written, so that the parts of a kind are dealt anew and don't stay where the join brought the whole kind.
    return written(groups.join(parts, GROUP).withColumn("part", F.pmod("shared", "parts")), "spelling")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word ends that follows forms to the last; every step doubles the distance."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = written(roots.join(further, "root", "left"), "spelling")
        if stepped.where("further is not null").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), whose words must be distinct.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them if it occurs at least ``times`` as often as the word, else null,
    and ``root`` what following forms leads to, the word itself if it has none.
    """
    words = written(words.select("word", "n").where("word is not null"), "spelling")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = _groups(words).groupBy(*GROUP, "part").applyInArrow(_near_words, FOUND)
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    follows = -F.col("best.less") >= times * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(follows, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    )
    joined = written(joined, "spelling")
    roots = _last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
