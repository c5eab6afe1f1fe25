"""Remove passages of lines that already occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import unused, without

#: Lines of a window.
WINDOW = 3


def _windows(lines: Column) -> Column:
    """For every three consecutive filled lines: two hashes and the first and last line number."""
    filled = F.filter(
        F.transform(lines, lambda line, i: F.struct(F.trim(F.regexp_replace(line, r"\s+", " ")).alias("line"), i.alias("at"))),
        lambda x: x["line"] != "",
    )

    def window(first: Column, i: Column, all_lines: Column) -> Column:
        second, third = F.get(all_lines, i + 1), F.get(all_lines, i + 2)
        return F.struct(
            F.xxhash64(first["line"], second["line"], third["line"]).alias("h1"),
            F.xxhash64(F.lit(1), third["line"], first["line"], second["line"]).alias("h2"),
            first["at"].alias("first"),
            third["at"].alias("last"),
        )

    # The filled lines are bound once through a one-element array.
    return F.flatten(
        F.transform(
            F.array(filled),
            lambda all_lines: F.filter(
                F.transform(all_lines, lambda x, i: window(x, i, all_lines)), lambda w: w["last"].isNotNull()
            ),
        )
    )


def remove_repeated_lines(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", result_col: str = "lines_removed"
) -> DataFrame:
    """`docs` with later occurrences of repeated three-line passages cut out of the text.

    Every three consecutive lines that are not blank form a window; lines compare with runs
    of white space as one space. The first occurrence of a repeated window, by key and then
    position, stays whole. All other lines covered by later occurrences go, and blank lines
    between them.
    `result_col` counts the lines removed.

    Texts of fewer than three filled lines never change; a null text stays null; a text of
    which nothing is left is empty. Rows equal in key and text count as one document. Rows of
    equal key and other text are told apart by their text. An empty table stays empty. A column
    named like `result_col` is replaced, all others stay.
    """
    docs = without(docs, result_col)
    cut = unused(docs, "cut")
    doc = F.struct(F.col(key_col).alias("key"), F.xxhash64(text_col).alias("text_hash"))
    # The key is made before the explode, so that no window carries its text along.
    windows = (
        docs.select(doc.alias("doc"), _windows(F.split(text_col, "\n", -1)).alias("windows"))
        .select("doc", F.explode("windows").alias("w"))
        .select("doc", "w.*")
    )
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("doc", F.col("first").alias("at"))).alias("kept"), F.max(F.struct("doc", F.col("first").alias("at"))).alias("other"))
        .where("kept != other")
        .drop("other")
    )
    is_first = F.struct("doc", F.col("first").alias("at")) == F.col("kept")
    lines_where = lambda condition: F.flatten(F.collect_set(F.when(condition, F.sequence("first", "last"))))
    covered = (
        windows.join(first, ["h1", "h2"])
        .groupBy("doc")
        .agg(F.array_except(lines_where(~is_first), lines_where(is_first)).alias("gone"))
        .where(F.size("gone") > 0)
        .select(F.struct("doc.*", "gone").alias(cut))
    )
    joined = docs.join(
        covered, F.col(key_col).eqNullSafe(F.col(f"{cut}.key")) & (F.xxhash64(text_col) == F.col(f"{cut}.text_hash")), "left"
    )
    gone = F.col(f"{cut}.gone")
    # The lines are bound once, and the places that stay are found by hashing, for texts of very many lines.
    kept = F.transform(
        F.array(F.split(text_col, "\n", -1)),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"
        ),
    )[0]
    columns = [
        F.when(gone.isNull(), F.col(text_col)).otherwise(kept).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns
    ]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias(result_col))
