"""Finding licence notices in texts by diagonal voting.

Every pair of consecutive words of a text is joined with the places where a
notice has the same pair.  Pairs that agree on where the notice would start
(text position minus notice position: a diagonal) vote for it.  Neighbouring
diagonals are merged, so a word added or left out does not split a notice.  Then
the place is verified: it counts if enough of the notice's pairs stand there in
the notice's order, each counted once, and none of the words is missing that
tell the notice from others.  Exact phrases need all their pairs on a single
diagonal.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased.  Null and empty texts have no words and no notices.  Each row
is looked at on its own, so repeated rows and null ids do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A wording; ``a|b`` stands for either word.

    Words in capitals tell it from other notices, so none of them may be
    missing, and words joined by ``+`` must follow each other.
    """

    label: str
    words: str
    exact: bool = False

    @property
    def slots(self) -> list[list[str]]:
        """The words that may stand at each place."""
        return [slot.lower().split("|") for slot in self.words.replace("+", " ").split()]

    @property
    def telling(self) -> list[bool]:
        return [slot.isupper() for slot in self.words.replace("+", " ").split()]

    @property
    def needed(self) -> list[list[int]]:
        """Groups of word pairs of which at least one must be found."""
        last = len(self.slots) - 2
        groups = [[at for at in (i - 1, i) if 0 <= at <= last] for i, tells in enumerate(self.telling) if tells]
        ends = [word.count("+") for word in self.words.split()]
        joined = [sum(ends[:i]) + i + k for i, n in enumerate(ends) for k in range(n)]
        return groups + [[at] for at in joined]

    def anchors(self, min_share: float) -> set[str]:
        """Words of which a text has at least one if it has ``min_share`` of the notice's pairs."""
        slots, telling = self.slots, self.telling
        order = sorted(range(len(slots)), key=lambda i: (not telling[i], -min(map(len, slots[i]))))
        found, touched = set(), set()
        for i in order:
            found.update(slots[i])
            touched.update({i - 1, i} & set(range(len(slots) - 1)))
            if len(touched) > (1 - min_share) * (len(slots) - 1) + 1e-9:
                break
        return found


#: Short phrases that must stand as they are.
PHRASES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
)

#: What short notices open with, and the names that follow.
OPENINGS = (
    "licensed|released|distributed|available|published|provided|covered|used under|by the",
    "under|to|by the terms|conditions of the",
)
NAMES = (
    ("apache-2.0", "APACHE LICENSE|LICENCE version|v 2+0"),
    ("apache-2.0", "APACHE LICENSE|LICENCE 2+0"),
    ("apache-2.0", "APACHE LICENSE|LICENCE+V2 0"),
    ("apache-2.0", "APACHE+2+0 license|licence"),
    ("mit", "MIT|EXPAT+LICENSE|LICENCE"),
    ("isc", "ISC+LICENSE|LICENCE"),
    ("bsd", "BSD+LICENSE|LICENCE"),
    ("bsd", "2|3|two|three|new|revised|modified|simplified clause BSD+LICENSE|LICENCE"),
    ("bsd", "new|revised|modified|simplified BSD+LICENSE|LICENCE"),
    ("bsd", "BSD+2|3|TWO|THREE+CLAUSE license|licence"),
    ("mpl-2.0", "MOZILLA PUBLIC license|licence version|v 2+0"),
    ("mpl-2.0", "MOZILLA PUBLIC license|licence 2+0"),
    ("epl-2.0", "ECLIPSE PUBLIC license|licence version|v 2+0"),
    ("epl-2.0", "ECLIPSE PUBLIC license|licence 2+0"),
)

#: The GNU licences: label, name, abbreviation and version.
GNU = (
    ("gpl-2.0", "GNU+GENERAL public license|licence", "GPL", "2"),
    ("gpl-3.0", "GNU+GENERAL public license|licence", "GPL", "3"),
    ("lgpl-2.1", "GNU+LESSER+GENERAL public license|licence", "LGPL", "2+1"),
    ("lgpl-3.0", "GNU+LESSER+GENERAL public license|licence", "LGPL", "3"),
    ("agpl-3.0", "GNU+AFFERO+GENERAL public license|licence", "AGPL", "3"),
)

#: The Creative Commons licences: label without version, abbreviation and name.
CREATIVE_COMMONS = (
    ("cc-by", "CC+BY", "ATTRIBUTION"),
    ("cc-by-sa", "CC+BY+SA", "ATTRIBUTION+SHAREALIKE"),
    ("cc-by-nc", "CC+BY+NC", "ATTRIBUTION+NONCOMMERCIAL"),
    ("cc-by-nd", "CC+BY+ND", "ATTRIBUTION+NODERIVATIVES|NODERIVS"),
    ("cc-by-nc-sa", "CC+BY+NC+SA", "ATTRIBUTION+NONCOMMERCIAL+SHAREALIKE"),
    ("cc-by-nc-nd", "CC+BY+NC+ND", "ATTRIBUTION+NONCOMMERCIAL+NODERIVATIVES|NODERIVS"),
)

#: Sentences out of licence texts and of the notices that files carry.
PARAGRAPHS = (
    ("apache-2.0", "licensed under the APACHE license version 2+0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the MOZILLA public license v 2+0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _notices() -> Iterator[Notice]:
    yield from PHRASES
    names = list(NAMES)
    for label, name, short, version in GNU:
        joined = f"V{version.replace('+', ' ')}"
        names += [(label, f"{name} VERSION|V+{version}"), (label, f"{name}+{joined}"), (label, f"{short} VERSION|V+{version}")]
        names += [(label, f"{short}+{joined}"), (label, f"{short}+{version}")]
        published = "as published by the free software foundation either VERSION+{} of the license or at your option any later version"
        yield Notice(label, f"under the terms of the {name} {published.format(version)}")
    for label, short, name in CREATIVE_COMMONS:
        yield Notice(f"{label}-4.0", f"licensed|released|distributed|available|published|provided under {short}+4 0")
        for version in ("4", "INTERNATIONAL+4"):
            yield Notice(f"{label}-4.0", f"under a|the CREATIVE commons {name}+{version} 0")
    for (label, name), opening in product(names, OPENINGS):
        yield Notice(label, f"{opening} {name}")
    for label, words in PARAGRAPHS:
        yield Notice(label, words)


NOTICES = tuple(_notices())


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _pair(first: Column | str, second: Column | str) -> Column:
    return F.xxhash64(first, second)


def notice_pairs(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """The notices' word pairs with their places; a small table that comes with the library."""
    rows = [
        (number, notice.label, notice.exact, len(slots) - 1, notice.needed, at, a, b)
        for number, notice in enumerate(notices)
        for slots in [notice.slots]
        for at in range(len(slots) - 1)
        for a, b in product(slots[at], slots[at + 1])
    ]
    table = docs.sparkSession.createDataFrame(
        rows,
        "notice int, label string, exact boolean, n_pairs int, needed array<array<int>>, at int, first string, second string",
    )
    return table.withColumn("pair", _pair("first", "second")).drop("first", "second")


def _in_order(matches: Column) -> Column:
    """The longest run of notice positions that rise with the text's, from structs of ``position`` and ``back`` (minus the notice's)."""

    def extend(runs: Column, match: Column) -> Column:
        # runs[k] is the run of k + 1 positions that ends first in the notice.
        at = -match["back"]
        shorter = F.size(F.filter(runs, lambda run: F.element_at(run, -1) < at))
        longer = F.concat(F.coalesce(F.get(runs, shorter - 1), F.array().cast("array<int>")), F.array(at))
        return F.concat(F.slice(runs, 1, shorter), F.array(longer), F.slice(runs, shorter + 2, F.size(runs) + 1))

    runs = F.aggregate(F.array_sort(matches), F.array().cast("array<array<int>>"), extend)
    return F.coalesce(F.get(runs, F.size(runs) - 1), F.array().cast("array<int>"))


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Sequence[Notice] = NOTICES,
    min_share: float = 0.8,
    slack: int = 2,
) -> DataFrame:
    """One row per document with the notices found in it.

    Returns the id, ``n_words`` and ``places``, an array of structs: ``label``,
    ``exact``, ``first_word`` (where the notice starts) and ``share``, the part
    of its word pairs found there in order.  A place needs ``min_share`` of
    them, on diagonals at most ``slack`` words apart; an exact phrase needs all.
    Where several wordings of one label overlap, the best counts.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")
    )
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("words") - 2), lambda i: _pair(F.get("words", i), F.get("words", i + 1))
    )
    anchors = sorted(set().union(*(n.anchors(1.0 if n.exact else min_share) for n in notices)))
    promising = (F.size("words") > 1) & F.arrays_overlap("words", F.array(*map(F.lit, anchors)))
    rolled = rows.select(
        "row",
        "id",
        F.size("words").alias("n_words"),
        F.posexplode_outer(F.when(promising, pairs)).alias("position", "pair"),
    )
    # The first pair stays even without a match, and with it the document.
    # The notices are a list in memory, so their pairs fit a broadcast.
    met = rolled.join(F.broadcast(notice_pairs(docs, notices)), "pair", "left").where(
        "notice is not null or coalesce(position, 0) = 0"
    )
    of_notice = "row", "id", "n_words", "notice", "label", "exact", "n_pairs", "needed"
    diagonals = (
        met.repartition("row")
        .groupBy(*of_notice, (F.col("position") - F.col("at")).alias("start"))
        .agg(F.collect_list("at").alias("found"))
    )
    by_start = Window.partitionBy("row", "notice").orderBy("start")
    apart = F.col("start") - F.lag("start").over(by_start) > F.when(F.col("exact"), 0).otherwise(slack)
    matches = F.transform("found", lambda at: F.struct((F.col("start") + at).alias("position"), (-at).alias("back")))
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("place", F.sum("apart").over(by_start))
        .groupBy(*of_notice, "place")
        .agg(
            F.flatten(F.collect_list(matches)).alias("matches"),
            F.max_by("start", F.struct(F.size("found"), -F.col("start"))).alias("first_word"),
        )
    )
    least = F.col("n_pairs") * F.when(F.col("exact"), 1.0).otherwise(min_share)
    different = F.size(F.array_distinct(F.transform("matches", lambda m: m["back"])))
    verified = merged.withColumn("found", F.when(different >= least, _in_order(F.col("matches")))).withColumn(
        "enough",
        F.coalesce(
            (F.size("found") >= least) & F.forall("needed", lambda some: F.arrays_overlap(some, F.col("found"))), F.lit(False)
        ),
    )
    by_label = Window.partitionBy("row", "enough", "label", "exact").orderBy("first_word", "notice")
    clear = F.col("exact") | (F.col("first_word") - F.lag("first_word").over(by_label) > F.lag("n_pairs").over(by_label))
    share = F.size("found") / F.col("n_pairs")
    start = F.greatest("first_word", F.lit(0)).cast("long")
    place = F.struct("label", "exact", start.alias("first_word"), share.alias("share"))
    best = (
        verified.withColumn("clear", F.coalesce(clear, F.lit(True)).cast("int"))
        .withColumn("spot", F.sum("clear").over(by_label))
        .groupBy("row", "id", "n_words", "enough", "label", "exact", "spot")
        .agg(F.max_by(F.when(F.col("enough"), place), F.struct(share, "n_pairs", -F.col("first_word"))).alias("place"))
    )
    return best.groupBy("row", "id", "n_words").agg(F.collect_list("place").alias("places")).select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "places"
    )
