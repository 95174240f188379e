"""License detection by ordered signature rules.

Licenses are known by sentences of their own texts, which stand in files that never name them, and by
names. Each phrasing says in which words a name is used and how much that proves. Together they give a
few hundred regular expressions over a text's words. A text is looked at only
if it has a string that some rule needs, and a rule is tried only if the text has its own. A detection
inside a longer one is dropped; of two for the same words, the rule that comes first wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bare `mit` is also a German word ("with"), so it counts only where a phrasing leads up to it. "See mit" is German too ("lake with").
AFTER_PHRASING = r"(?<! see )mit"
#: label, a string that every match holds (with the blanks around it, if these are in the string), names as regular expressions over single-spaced words
LICENSES = (
    ("apache-2.0", " apache ", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", " apache ", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", " apache ", r"apache(?: software)? license"),
    ("mit", " license", r"(?:mit(?: x11)?|x11) license[sd]?"),
    ("mit", " x11 ", r"mit x11"),
    ("mit", " mit ", AFTER_PHRASING),
    ("bsd-2-clause", " bsd ", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?"),
    ("bsd-3-clause", " bsd ", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?"),
    ("bsd", " bsd ", r"bsd(?: style)?(?: license)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: ?v| version)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: ?v| version)? ?3(?: 0)?"),
    ("gpl-2.0", " license ", r"(?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? version 2(?: 0)?"),
    ("gpl-3.0", " license ", r"(?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? version 3(?: 0)?"),
    ("lgpl", " license ", r"(?:gnu )?(?:lesser|library) general public license(?: version [23](?: [01])?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v| version)?(?: ?[23](?: [01])?)?"),
    ("agpl-3.0", " license ", r"(?:gnu )?affero general public license(?: version 3)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?v| version)?(?: ?3(?: 0)?)?"),
    ("mpl-2.0", " license ", r"mozilla public license(?: version)?(?: 2 0)?"),
    ("epl", " license ", r"eclipse public license(?: version)?(?: [12] 0)?"),
    ("cddl", " cddl ", r"cddl(?: 1 [01])?"),
    ("isc", " license ", r"isc license"),
    ("unlicense", " unlicense ", r"(?:the )?unlicense"),
    ("zlib", " license ", r"zlib(?: libpng)? license"),
    ("artistic", " license ", r"artistic license(?: [12] 0)?"),
    ("boost", " license ", r"boost software license(?: version)?(?: 1 0)?"),
    ("cc0", " cc0 ", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", " cc ", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", " cc ", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", " cc ", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", " cc ", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", " cc ", r"cc by sa(?: [1-4] [05])?"),
    ("creative-commons", " commons ", r"creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no ?deriv(?:ative)?s)?(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("public-domain", " domain ", r"public domain"),
    ("proprietary", " proprietary ", r"proprietary and confidential"),
)
#: The same for sentences that only a license's text or notice has; each proves it.
TEXTS = (
    ("mit", " sublicense ", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd-3-clause", " contributors ", r"neither the names? of (?:[^ ]+ ){1,12}contributors may be used to endorse or promote products derived from this software"),
    ("bsd", " redistributions ", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("isc", " distribute ", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", " license", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl", " redistribute ", r"free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", " redistribute ", r"free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl-3.0", " redistribute ", r"free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("boost", " license", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", " altered ", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", " unencumbered ", r"this is free and unencumbered software released into the public domain"),
)
#: how much a phrasing proves, and its words around a name
PHRASINGS = (
    (1.0, r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?{}"),
    (1.0, r"subject to (?:the )?(?:terms of )?(?:the )?{}"),
    (1.0, r"spdx license identifier {}"),
    (0.9, r"license(?:d)?(?: is)? (?:the |an? )?{}"),
    (0.9, r"governed by (?:the |an? )?{}"),
    (0.8, r"dedicated to (?:the )?{}"),
    (0.8, r"copy of (?:the )?{}"),
    (0.6, r"see (?:the )?{}"),
    (0.5, r"{}"),
)
#: phrases whose every place is counted, by their first word, and their labels
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Between words once A-Z are folded, and before.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A bare `mit` after any of the words that phrasings have right before a name.
_LED_UP_TO = rf"(?:under|of|the|an?|to|identifier|licensed?|is|by){_BETWEEN_WORDS}mit(?![a-z])"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _whole(pattern: str) -> str:
    """Only between the blanks around words."""
    return f"(?<= )(?:{pattern})(?= )"


def rules() -> list[dict[str, object]]:
    """All signature rules, in order."""
    pairs = [(phrasing, license) for phrasing in PHRASINGS for license in LICENSES if (phrasing[1], license[2]) != ("{}", AFTER_PHRASING)]
    named = [(label, keyword, words.format(f"(?:{name})"), proof) for (proof, words), (label, keyword, name) in pairs]
    return [{"rule": k, "label": label, "keyword": keyword, "pattern": _whole(pattern), "proof": proof} for k, (label, keyword, pattern, proof) in enumerate([(*text, 1.0) for text in TEXTS] + named)]


def _starts(words: Column, pattern: Column) -> Column:
    """The first words (from 0) of all matches of a pattern in single-spaced words with a blank at both ends."""
    marked = F.split(F.btrim(F.regexp_replace(words, pattern, F.lit("\x01$0"))), " ")
    return F.filter(F.transform(marked, lambda word, at: F.when(F.startswith(word, F.lit("\x01")), at)), lambda at: at.isNotNull())


def _places(words: Column, phrase: str, label: str) -> Column:
    """Where a phrase stands, with its label."""
    return F.transform(_starts(words, F.lit(_whole(phrase))), lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))


def _spans(words: Column, rule: Column) -> Column:
    """All matches of a rule as ranges of words."""
    lengths = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda m: F.size(F.split(m, " ")))
    return F.zip_with(_starts(words, rule["pattern"]), lengths, lambda at, n: F.struct(at.alias("begin"), (-(at + n)).alias("minus_end"), rule["rule"].alias("rule"), rule["label"].alias("label"), rule["proof"].alias("proof")))


def _outermost(spans: Column) -> Column:
    """Drop spans inside others; sorted by begin, longest and first rule first, those end no later than one before."""
    kind = "array<struct<begin:int,end:int,label:string,proof:double>>"
    start = F.struct(F.lit(0).alias("end"), F.array().cast(kind).alias("kept"))
    own = lambda s: F.array(F.struct(s["begin"], (-s["minus_end"]).alias("end"), s["label"], s["proof"])).cast(kind)
    step = lambda a, s: F.struct(F.greatest(a["end"], -s["minus_end"]).alias("end"), F.when(-s["minus_end"] > a["end"], F.concat(a["kept"], own(s))).otherwise(a["kept"]).alias("kept"))
    return F.aggregate(F.array_sort(spans), start, step)["kept"]


def _word_count(text: Column) -> Column:
    """Words of a text; with one put at either end, no piece is empty."""
    return (F.size(F.split(F.concat(F.lit("a "), text, F.lit(" a")), _BETWEEN_WORDS)) - 2).cast("long")


def _once(column: Column, name: str) -> Column:
    """A column that is worked out once per row, however often later steps use it.

    Spark would otherwise put its expression in each place where it is used.
    """
    return F.explode(F.array(column)).alias(name)


def detect_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the places of the counted phrases, and license detections with their word ranges.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z folded. NULL and empty
    texts have no words and no detections. Repeated rows each get their own result.
    """
    known = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in rule.items())) for rule in rules()))
    needed = sorted({k for _, k, name in TEXTS + LICENSES if name != AFTER_PHRASING} | {" license", " cc ", " reserved "})
    some_word = "(?i)" + "|".join([*(k.strip() + "(?![a-z])" * k.endswith(" ") for k in needed), _LED_UP_TO])
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    gated = own.select("id", _word_count(F.col("text")).alias("n_words"), F.when(F.col("text").rlike(some_word), F.col("text")).alias("text"))
    folded = F.btrim(F.regexp_replace(F.translate("text", _UPPER, _LOWER), _SEPARATORS, " "))
    words = gated.select("id", "n_words", _once(F.concat(F.lit(" "), folded, F.lit(" ")), "words"))
    tried = F.filter(known, lambda r: F.contains(F.col("words"), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: _spans(F.col("words"), r)))
    places = [_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()]
    given = F.col("words").isNotNull()
    none = lambda column, kind: F.coalesce(F.when(given, column), F.array().cast(kind))
    result = F.struct(
        none(F.array_sort(F.concat(*places)), "array<struct<at:int,label:string>>").alias("places"),
        none(_outermost(found), "array<struct<begin:int,end:int,label:string,proof:double>>").alias("detections"),
    )
    return words.select(F.col("id").alias(key), "n_words", _once(result, "found")).select(key, "n_words", "found.*")
