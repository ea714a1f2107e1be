"""Writing systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def main_script(text: Column) -> Column:
    """The Unicode script most letters of ``text`` belong to, such as 'LATIN' or 'HAN'; 'NONE' without letters.

    Letters that several scripts share do not count.  Ties go to the first name in the alphabet.
    A null text has no letters.
    """
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]+|[\p{IsCommon}\p{IsInherited}]+", "")

    def most_frequent(names: Column) -> Column:
        counts = F.transform(F.array_distinct(names), lambda s: F.struct(
            (-F.size(F.filter(names, lambda n: n == s))).alias("n"), s.alias("script")))
        return F.array_min(counts)["script"]

    def named(found: Column) -> Column:
        script_of = lambda c: F.java_method(F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), F.ascii(c))
        names = F.transform(F.split(found, ""), script_of)
        others = F.length(F.regexp_replace(found, r"\p{IsLatin}+", ""))
        # Most comments are mainly Latin, which needs no look at single letters.
        return (F.when(found == "", "NONE").when(others * 2 < F.length(found), "LATIN")
                .otherwise(F.transform(F.array(names), most_frequent)[0]))

    return F.transform(F.array(letters), named)[0]
