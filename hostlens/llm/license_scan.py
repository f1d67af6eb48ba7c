"""Find licence statements with ordered signature rules.

A text is reduced to its words. Each rule has a keyword that all its matches
hold, and only texts with one of them are searched. Rules are anchored
at words that can begin one, so a hit is an interval of words. At equal places
the longer and then the higher-ranked rule wins, and a hit that lies within
another one is dropped: "gnu general public license" gives way to the full
statement with its version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import text_of

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# BSL 1.1 is the Business Source License, other versions are Boost's.
ONE_ONE = r"(v(er(sion)?)? ?)?1 1"

# Label: its names in words as regular expressions, each under a keyword that stands in all it matches.
FAMILIES = {
    "gpl": {"general public licen": r"(gnu )?general public licen[cs]e", "gpl": r"(gnu )?gpl"},
    "lgpl": {"general public licen": r"(gnu )?(lesser|library) general public licen[cs]e", "lgpl": r"lgpl"},
    "agpl": {"affero general public licen": r"(gnu )?affero general public licen[cs]e", "agpl": r"agpl"},
    "gfdl": {"free documentation licen": r"(gnu )?free documentation licen[cs]e", "gfdl": r"gfdl"},
    "apache": {"apache": r"apache( software)? licen[cs]ed?"},
    "mit": {"mit licen": r"mit licen[cs]ed?", "expat licen": r"expat licen[cs]e"},
    "x11": {"x11 licen": r"x11 licen[cs]e", "mit x11": r"mit x11"},
    "bsd": {"bsd": r"(simplified |modified |new |revised )?bsd( [0-4] clause)? licen[cs]ed?|bsd [0-4] clause"},
    "isc": {"isc licen": r"isc licen[cs]e", "consortium licen": r"internet systems consortium licen[cs]e"},
    "mpl": {"mozilla public licen": r"mozilla public licen[cs]e", "mpl": r"mpl"},
    "epl": {"eclipse public licen": r"eclipse public licen[cs]e", "epl": r"epl"},
    "cddl": {"distribution licen": r"common development and distribution licen[cs]e", "cddl": r"cddl"},
    "cpl": {"common public licen": r"common public licen[cs]e"},
    "eupl": {"union public licen": r"european union public licen[cs]e", "eupl": r"eupl"},
    "artistic": {"artistic licen": r"artistic licen[cs]e"},
    "boost": {"boost software licen": r"boost software licen[cs]e", "bsl": rf"bsl(?! {ONE_ONE})"},
    "zlib": {"zlib licen": r"zlib licen[cs]e", "libpng licen": r"zlib libpng licen[cs]e"},
    "unlicense": {"unlicense": r"unlicense"},
    "wtfpl": {"want to public licen": r"do what the fuck you want to public licen[cs]e", "wtfpl": r"wtfpl"},
    "psf": {"software foundation licen": r"python software foundation licen[cs]e", "psf licen": r"psf licen[cs]e"},
    "php": {"php licen": r"php licen[cs]e"},
    "ruby": {"ruby licen": r"ruby licen[cs]e"},
    "openssl": {"openssl licen": r"openssl licen[cs]e"},
    "ofl": {"open font licen": r"(sil )?open font licen[cs]e", "ofl": r"ofl"},
    "odbl": {"open database licen": r"open database licen[cs]e", "odbl": r"odbl"},
    "odc-by": {"commons attribution licen": r"open data commons attribution licen[cs]e", "odc by": r"odc by"},
    "pddl": {"dedication and licen": r"public domain dedication and licen[cs]e", "pddl": r"pddl"},
    "cc0": {"cc0": r"cc0", "creative commons": r"creative commons zero"},
    **{label: {"cc by": f"cc {short}", "cc attribution": f"cc {long}", "creative commons": f"creative commons ({short}|{long})"}
       for label, short, long in (
           ("cc-by-nc-nd", "by nc nd", r"attribution non ?commercial no ?deriv(s|ative[s]?( works)?)"),
           ("cc-by-nc-sa", "by nc sa", r"attribution non ?commercial share ?alike"),
           ("cc-by-nc", "by nc", r"attribution non ?commercial"),
           ("cc-by-nd", "by nd", r"attribution no ?deriv(s|ative[s]?( works)?)"),
           ("cc-by-sa", "by sa", r"attribution share ?alike"),
           ("cc-by", "by", r"attribution"))},
    "ms-pl": {"microsoft public licen": r"microsoft public licen[cs]e", "ms pl": r"ms pl"},
    "ms-rl": {"microsoft reciprocal licen": r"microsoft reciprocal licen[cs]e", "ms rl": r"ms rl"},
    "afl": {"academic free licen": r"academic free licen[cs]e"},
    "osl": {"open software licen": r"open software licen[cs]e"},
    "upl": {"universal permissive licen": r"universal permissive licen[cs]e"},
    "bsl-1.1": {"business source licen": r"business source licen[cs]e", "bsl": f"bsl {ONE_ONE}", "busl": r"busl"},
    "sspl": {"side public licen": r"server side public licen[cs]e", "sspl": r"sspl"},
    "elastic": {"elastic licen": r"elastic licen[cs]e"},
    "llama": {"community licen": r"llama( [0-9]+)? community licen[cs]e"},
    "openrail": {f"open{gap}rail": rf"(creativeml |bigscience )?open{gap}rail( m)?( licen[cs]e)?" for gap in ("", " ")},
    "ogl": {"open government licen": r"open government licen[cs]e"},
    "etalab": {"licence ouverte": r"(etalab )?licence ouverte", "etalab": r"etalab( open)? licen[cs]e"},
}
VERSION = r"( international| unported)?(,? v(er(sion)?)? ?| )[0-9]+( [0-9]+)?( only| or( any)? later( version)?)?( international| unported)?"
GRANTED = r"(re)?licensed|released|distributed|available|published|provided|covered"
TERMS = r"(the )?(terms of )?(the )?"
GRANT = rf"({GRANTED}) (under|by) {TERMS}"
# What is published or provided by Apache or MIT need not be under their licences.
OWNER_GRANT = rf"(({GRANTED}) under|((re)?licensed|covered) by) {TERMS}"
# Apache 2.4 is a server.
APACHE_VERSION = r" (v(er(sion)?)? ?)?(1 [01]|2 0|2(?! [0-9]))"

# Short names that versions are written onto, as in "GPLv3" and "LGPLv2.1".
JOINED = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "eupl")
JOINED_VERSION = r"v?[0-9]+( [0-9]+)?( only| or( any)? later( version)?)?"
# Short names that mean other things as well, and count only with a version or grant.
AMBIGUOUS = ("epl",)

# Statements that name no licence family: label, keyword and words.
STATEMENTS = (
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
    ("all-rights-reserved", "tous droits", r"tous droits r\S+s"),
    ("all-rights-reserved", "alle rechte", r"alle rechte vorbehalten"),
    ("public-domain", "the public domain", r"(released |placed |dedicated )?(in|into|to) the public domain"),
    ("proprietary", "proprietary and", r"proprietary and confidential"),
    ("proprietary", "proprietary licen", r"proprietary licen[cs]e"),
    ("eula", "end user licen", r"end user licen[cs]e agreement"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("apache", "with the licen", r"you may not use this file except in compliance with the license"),
)


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """``(rank, label, keyword, pattern, confidence)``; a lower rank wins.

    Each name is searched as an identifier, as a grant with and without
    version, with version, and alone. Every match of a pattern holds the
    keyword, which begins where a word does.
    """
    rules = []
    for label, names in FAMILIES.items():
        for key, name in names.items():
            rules += [
                (0, label, key, rf"spdx license identifier ({name})({VERSION})?", 1.0),
                (1, label, key, rf"{GRANT}({name})({VERSION})", 1.0),
                (2, label, key, rf"{GRANT}({name})", 0.9),
                (3, label, key, rf"({name})({VERSION})", 0.8),
            ]
            if name not in AMBIGUOUS:
                rules.append((4, label, key, f"({name})", 0.6))
    for name in JOINED:
        rules += [(1, name, name, f"{GRANT}(gnu )?{name}{JOINED_VERSION}", 1.0), (3, name, name, f"(gnu )?{name}{JOINED_VERSION}", 0.8)]
    # Apache and MIT are also owners, and "mit" is a German word: alone they name no licence.
    rules += [
        (0, "apache", "apache", rf"spdx license identifier apache({VERSION})?", 1.0),
        (1, "apache", "apache", rf"{OWNER_GRANT}apache{APACHE_VERSION}", 1.0),
        (2, "apache", "apache", rf"{OWNER_GRANT}apache", 0.9),
        (3, "apache", "apache", rf"apache{APACHE_VERSION}", 0.8),
        # Alone, "apache2" is a server too.
        (1, "apache", "apache2", rf"{OWNER_GRANT}apache2( 0)?", 1.0),
        (3, "apache", "apache2", r"apache2( 0)? licen[cs]ed?", 0.8),
        (0, "mit", "identifier mit", r"spdx license identifier mit", 1.0),
    ]
    # The words that can end a grant keep the German "mit" from passing.
    rules += [(2, "mit", f"{word} mit", rf"{OWNER_GRANT}mit", 0.9) for word in ("under", "by", "the", "of")]
    return rules + [(5, label, key, f"({words})", 0.7) for label, key, words in STATEMENTS]


# Longest statement that a rule can match, in words.
REACH = 24
# First words that any rule begins with.
OPENERS = (r"^(gnu|general|gpl|lesser|library|lgpl|affero|agpl|free|gfdl|apache|mit|expat|x11|simplified|modified|new|"
           r"revised|bsd|isc|internet|mozilla|mpl|eclipse|epl|common|cddl|european|eupl|artistic|boost|bsl|zlib|"
           r"unlicense|do|wtfpl|python|psf|php|ruby|openssl|sil|open|openrail|ofl|odbl|odc|public|pddl|cc0|cc|creative|"
           r"creativeml|bigscience|microsoft|ms|academic|universal|business|server|sspl|elastic|llama|etalab|licence|"
           r"spdx|busl|apache2|([al]?g|m|e|eu)plv?[0-9]+|gfdlv?[0-9]+|(re)?licensed|released|distributed|available|published|provided|covered|placed|dedicated|in|into|to|"
           r"all|tous|alle|proprietary|end|permission|redistribution|you)$")


def _shortest(keys: set[str]) -> list[str]:
    """The keys that hold no other one at the start of a word: a text with any key has one of these."""
    return sorted(k for k in keys if not any(f" {other}" in f" {k}" for other in keys - {k}))


def _phrase_places(words: Column, phrase: str) -> Column:
    parts = phrase.split(" ")
    first = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == parts[0])
    return F.filter(first, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, places, hits`` for every row of ``docs``.

    ``places`` maps each phrase label to the starts of its phrase, counted in
    words from 0, and ``hits`` lists what the signature rules found and no
    other hit contains: ``start, end, label, confidence``. Only A-Z count as
    letters with a case. Null and empty texts, and those without a statement,
    have empty lists. Rows are judged one by one, whatever their ``doc_id``;
    other columns are ignored.
    """
    clean = F.trim(F.regexp_replace(text_of(), NOT_WORD, " "))
    # lower() would turn two signs outside A-Z into ASCII letters.
    plain = F.lower(F.translate("_clean", "Kİ", "ĸı"))
    keys = sorted({key for _, _, key, _, _ in signature_rules()})
    # Keywords begin where words do, so the text begins with a space too.
    maybe = F.lit(False)
    for key in _shortest({"licen", "unlicen", *keys, *PHRASES}):
        maybe = maybe | F.contains(F.col("_low"), F.lit(f" {key}"))
    rows = docs.select("doc_id", clean.alias("_clean")).withColumn("_low", F.concat(F.lit(" "), plain))
    rows = rows.select(
        "doc_id", F.when(F.col("_clean") == "", 0).otherwise(
            F.length("_clean") - F.length(F.replace("_clean", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.when(maybe, F.col("_low")).alias("_low"))
    # A column of its own, so that no rule splits the text again.
    rows, words = rows.withColumn("_words", F.split(F.ltrim("_low"), " ")), F.col("_words")
    none = F.expr("cast(array() as array<int>)")
    places = F.struct(*[F.when(F.contains(F.col("_low"), F.lit(p)), _phrase_places(words, p)).otherwise(none).alias(label)
                        for p, label in PHRASES.items()])

    held = F.filter(F.array(*map(F.lit, keys)), lambda key: F.contains(F.col("_low"), F.concat(F.lit(" "), key)))
    rules = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(label).alias("label"), F.lit(key).alias("key"),
                               F.lit(f"^({pattern})(?= |$)").alias("pattern"), F.lit(c).alias("confidence"))
                      for r, label, key, pattern, c in signature_rules()])
    live = F.filter(rules, lambda r: F.array_contains("_held", r["key"]))

    def best_at(i: Column) -> Column:
        near = F.array_join(F.slice(words, i + 1, REACH), " ")
        found = F.transform(F.filter(F.col("_live"), lambda r: F.contains(near, r["key"])), lambda r: F.struct(
            (-F.length(F.regexp_substr(near, r["pattern"]))).alias("chars"), r["rank"].alias("rank"), r["label"].alias("label"),
            r["confidence"].alias("confidence")))
        best = F.array_min(F.filter(found, lambda x: x["chars"] < 0))
        matched = F.substring(near, F.lit(1), -best["chars"])
        return F.when(best.isNotNull(), F.struct(
            i.alias("start"), (i + F.size(F.split(matched, " "))).alias("end"),
            best["label"].alias("label"), best["confidence"].alias("confidence")))

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).rlike(OPENERS))
    hits = F.filter(F.transform(starts, best_at), lambda h: h.isNotNull())
    # At most REACH hits begin before a place and still cover it.
    outer = F.filter("_hits", lambda h, i: ~F.exists(
        F.slice("_hits", F.greatest(i + 1 - REACH, F.lit(1)), F.least(i, F.lit(REACH))),
        lambda o: (o["start"] < h["start"]) & (o["end"] >= h["end"])))
    empty = F.expr("cast(array() as array<struct<start: int, end: int, label: string, confidence: double>>)")
    return (rows.withColumn("places", places).withColumn("_held", held).withColumn("_live", F.when(F.size("_held") > 0, live))
            .withColumn("_hits", F.when(F.size("_live") > 0, hits))
            .select("doc_id", "n_words", "places", F.coalesce(outer, empty).alias("hits")))
